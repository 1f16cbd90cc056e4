"""Brute-force card extraction with Python's tolerant HTML parser, used only
by the tests as an independent statement of what the Spark extraction returns."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "area", "base", "col", "embed", "source", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find_all(self, tag=None, cls=None):
        return [n for n in self.iter() if (tag is None or n.tag == tag) and (cls is None or cls in n.classes)]

    def find(self, tag=None, cls=None):
        found = self.find_all(tag, cls)
        return found[0] if found else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", [], None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip:
            return
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip:
            return
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def book_rows(html):
    out = []
    for i, card in enumerate(parse(html).find_all("article", "product_pod"), start=1):
        price = card.find(None, "price_color")
        if price is None:
            continue
        h3 = card.find("h3")
        a = h3.find("a") if h3 else None
        p = card.find("p")
        rating = p.classes[1] if p is not None and len(p.classes) > 1 else None
        out.append((i, a.attrs.get("title") if a else None, price.text()[1:], rating))
    return out


def quote_rows(html):
    out = []
    for i, card in enumerate(parse(html).find_all("div", "quote"), start=1):
        t = card.find("span", "text")
        a = card.find("small", "author")
        tags = ",".join(x.text() for x in card.find_all("a", "tag"))
        out.append((i, t.text().strip() if t else None, a.text().strip() if a else None, tags))
    return out


def read_price(text):
    if text is None:
        return None
    s = text.strip().replace("$", "")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def product_rows(html):
    out = []
    for i, card in enumerate(parse(html).find_all("div", "thumbnail"), start=1):
        title = card.find("a", "title")
        desc = card.find("p", "description")
        price = card.find(None, "price")
        caption = card.find("div", "caption")
        link = caption.find("a") if caption else None
        href = link.attrs.get("href") if link is not None else None
        out.append((i, title.text().strip() if title else None, read_price(price.text() if price else None),
                    desc.text().strip() if desc else None, href.rsplit("/", 1)[-1] if href is not None else None,
                    price.text() if price else None))
    return out


def has_quote(html):
    return bool(parse(html).find_all("div", "quote"))
