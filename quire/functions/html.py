"""HTML extraction: cards of a page by an HTML parser, their fields by column expressions.

``cards`` parses whole pages in Arrow batches on the executors that hold them and gives the markup of every card in a
plain form: lower-case tags, attribute values in double quotes, no comments, scripts or style sheets, and only the
characters ``& < > " '`` written as references.  A tag's name is followed by the number of elements of that name around
it (``<div-0><div-1></div-1></div-0>``), so that a pattern finds the end tag that belongs to an element.  The other helpers read fields of such markup with regular expressions
inside the JVM, by tag name and whole class token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import strip_ws

# Character references that stand in the plain markup of cards, and the common
# ones of other fragments, with their replacement text.  '&amp;' is decoded last so '&amp;lt;' stays '&lt;'.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#34;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", " "),
    ("&#160;", " "),
    ("&amp;", "&"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_entities(c: Column | str) -> Column:
    out = _col(c)
    for ref, text in ENTITIES:
        out = F.replace(out, F.lit(ref), F.lit(text))
    return out


def remove_tags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def element_text(c: Column | str) -> Column:
    """Text content of a markup fragment: tags removed, references decoded."""
    return decode_entities(remove_tags(c))


def class_open_tag(tag: str, cls: str) -> str:
    """Regex for an opening tag ``tag`` in the markup of a card whose class attribute holds the whole token ``cls``;
    its group ``depth`` is what the end tag has after the name."""
    token = re.escape(cls)
    return rf"<{tag}(?<depth>-[0-9]+)(?=\s)[^>]*?\sclass=\"(?:[^\"]*\s)?{token}(?:\s[^\"]*)?\"[^>]*>"


PAGES = 100

# Elements without contents, which have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _CardParser(HTMLParser):
    """Collects the markup of all ``tag.cls`` elements, however deep they or their contents are nested.

    An element left open ends with the one around it.
    """

    def __init__(self, tag: str, cls: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.cls = tag, cls
        self.found: list[list[str]] = []
        self.stack: list[tuple[str, str, list[str] | None]] = []  # name, name with depth, and the markup if it is a card
        self.hidden = False

    def _add(self, markup: str) -> None:
        for _, _, card in self.stack:
            if card is not None:
                card.append(markup)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("script", "style"):
            self.hidden = True
            return
        name = f"{tag}-{sum(open_tag == tag for open_tag, _, _ in self.stack)}"
        card = [] if tag == self.tag and self.cls in (dict(attrs).get("class") or "").split() else None
        if card is not None:
            self.found.append(card)
        self.stack.append((tag, name, card))
        self._add(f"<{name}{''.join(f' {key}="{escape(value or "")}"' for key, value in attrs)}>")
        if tag in VOID:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            self.hidden = False
        elif any(open_tag == tag for open_tag, _, _ in self.stack):
            while self._end() != tag:
                pass

    def _end(self) -> str:
        """End the innermost open element; returns its name."""
        self._add(f"</{self.stack[-1][1]}>")
        return self.stack.pop()[0]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self._add(escape(data))

    def close(self) -> None:
        super().close()
        while self.stack:
            self._end()


def _page_cards(page: str | None, tag: str, cls: str) -> list[str]:
    parser = _CardParser(tag, cls)
    parser.feed(page or "")
    parser.close()
    return ["".join(parts) for parts in parser.found]


def cut_pages(batches: Iterator[pa.Array], tag: str, cls: str) -> Iterator[pa.Array]:
    """Cards of every page; those of ``PAGES`` pages at once, however many come in a batch."""
    for pages in batches:
        for low in range(0, max(len(pages), 1), PAGES):
            yield pa.array([_page_cards(page.as_py(), tag, cls) for page in pages.slice(low, PAGES)], pa.list_(pa.string()))


def cards(html: Column | str, tag: str, cls: str) -> Column:
    """Plain markup of all ``tag.cls`` elements of a page, in document order; one left open ends with the page."""

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_pages(batches, tag, cls)

    return cut(_col(html))


def element_pattern(tag: str, cls: str | None) -> str:
    """Regex for a whole element; its group 2 is the inner markup."""
    opening = class_open_tag(tag, cls) if cls else rf"<{tag}(?<depth>-[0-9]+)\b[^>]*>"
    return rf"(?s){opening}(.*?)</{tag}\k<depth>>"


def first_element_inner(card: Column | str, tag: str, cls: str | None) -> Column:
    """Inner markup of a card's first ``tag`` (with class token ``cls`` when given); NULL when absent."""
    pattern = element_pattern(tag, cls)
    return F.when(_col(card).rlike(pattern), F.regexp_extract(_col(card), pattern, 2))


def first_any_with_class_inner(card: Column | str, cls: str) -> Column:
    """Inner markup of a card's first element of any tag that has class token ``cls``."""
    pattern = rf"(?s){class_open_tag(r'([a-z][a-z0-9]*)', cls)}(.*?)</\1\k<depth>>"
    return F.when(_col(card).rlike(pattern), F.regexp_extract(_col(card), pattern, 3))


def first_open_tag_attrs(html: Column | str, tag: str, within: str | None = None) -> Column:
    """Attribute text of the first opening ``tag`` (optionally the first one after
    the opening regex ``within``); NULL when absent."""
    prefix = rf"{within}(?:(?!</?{tag}\b).)*?" if within else ""
    pattern = rf"(?s){prefix}<{tag}\b([^>]*)>"
    found = _col(html).rlike(pattern)
    return F.when(found, F.regexp_extract(_col(html), pattern, 1))


def attribute(attrs: Column | str, name: str) -> Column:
    """Value of attribute ``name`` in an attribute string, references decoded; NULL when absent."""
    pattern = rf"(?s)(?:^|\s){re.escape(name)}\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
    c = _col(attrs)
    found = c.rlike(pattern)
    dq = F.regexp_extract(c, pattern, 1)
    sq = F.regexp_extract(c, pattern, 2)
    raw = F.when(c.rlike(rf"(?s)(?:^|\s){re.escape(name)}\s*=\s*\""), dq).otherwise(sq)
    return F.when(found, decode_entities(raw))


def class_tokens(attrs: Column | str) -> Column:
    """Class tokens of an attribute string as an array (empty when no class)."""
    cls = attribute(attrs, "class")
    trimmed = F.regexp_replace(F.coalesce(cls, F.lit("")), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def stripped_text(c: Column | str) -> Column:
    """Element text with Unicode white space stripped at both ends."""
    return strip_ws(element_text(c))
