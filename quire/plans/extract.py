"""Bronze extraction from landed payloads: fetched catalogue pages and geocoder replies.

Pages are extracted on the executors that hold them: the card elements of
each page are found with an HTML parser, exploded one row per card with
their position, and their fields read with column expressions.  No shuffle
is needed, except to apply the per-crawl stop rule of the quote site, which
only moves page metadata.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import html as H
from quire.functions.text import drop_first_char, last_path_segment, parse_money, strip_ws

BOOKS_SITE, QUOTES_SITE, SHOP_SITE = "books", "quotes", "shop"
BOOK_PAGES = (1, 50)
BOOKS_SOURCE = "books_catalogue"
SHOP_SOURCE = "shop_demo"


def _at(at: dt.datetime | str | None) -> Column:
    """The load time shared by all rows of one load, given in UTC."""
    if at is None:
        return F.current_timestamp()
    return F.lit(f"{at}Z").cast("timestamp")


def _fetched_ok(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def _has_quote_card(html: Column) -> Column:
    return F.size(H.cards(html, "div", "quote")) > 0


# ------------------------------------------------------------------ page policy
def select_usable_pages(crawl_pages: DataFrame) -> DataFrame:
    """Fetches each site's load policy accepts.

    books: status 200 with a page, page_no 1..50 (a failed fetch is skipped,
    its successful retry accepted).  quotes: pages below the crawl's first bad
    page (failed fetch, no page, or no quote card).  shop: page 1, status 200.
    """
    pages = crawl_pages.select("fetch_id", "crawl_id", "site", "page_no", "status", "html")
    books = pages.filter((F.col("site") == BOOKS_SITE) & _fetched_ok(pages)
                         & F.col("page_no").between(*BOOK_PAGES))
    shop = pages.filter((F.col("site") == SHOP_SITE) & (F.col("page_no") == 1) & _fetched_ok(pages))
    quotes = accepted_quote_pages(pages)
    cols = ["fetch_id", "crawl_id", "site", "page_no"]
    return books.select(*cols).unionByName(quotes.select(*cols)).unionByName(shop.select(*cols))


def accepted_quote_pages(pages: DataFrame) -> DataFrame:
    """Quote fetches whose page_no is below the first bad page of their crawl."""
    quotes = pages.filter(F.col("site") == QUOTES_SITE)
    bad = ~(_fetched_ok(quotes) & F.coalesce(_has_quote_card(F.col("html")), F.lit(False)))
    first_bad = (quotes.filter(bad).groupBy("crawl_id")
                 .agg(F.min("page_no").alias("_first_bad")))
    return (quotes.join(first_bad, "crawl_id", "left")
            .filter(F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad")))
            .drop("_first_bad"))


# ------------------------------------------------------------------ books
def _cards(pages: DataFrame, tag: str, cls: str) -> DataFrame:
    """One row per card of each page: ``fetch_id``, 1-based ``card_no`` and the card markup."""
    return pages.select("fetch_id", F.posexplode(H.cards("html", tag, cls)).alias("_pos", "card")).select(
        "fetch_id", (F.col("_pos") + 1).cast("int").alias("card_no"), "card")


def book_cards(book_pages: DataFrame) -> DataFrame:
    """Fields of every ``article.product_pod`` card of the given book pages."""
    cards = _cards(book_pages, "article", "product_pod")
    price_inner = H.first_any_with_class_inner("card", "price_color")
    title_link = H.first_open_tag_attrs("card", "a", within=r"<h3\b[^>]*>")
    return cards.select(
        "fetch_id", "card_no",
        H.attribute(title_link, "title").alias("title"),
        F.when(price_inner.isNotNull(), drop_first_char(H.element_text(price_inner))).alias("price"),
        F.get(H.class_tokens(H.first_open_tag_attrs("card", "p")), 1).alias("rating"),
        price_inner.isNotNull().alias("_has_price"))


def extract_books(crawl_pages: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Bronze book rows from the usable book pages; a card without a price gives no row."""
    pages = crawl_pages.filter((F.col("site") == BOOKS_SITE) & _fetched_ok(crawl_pages)
                               & F.col("page_no").between(*BOOK_PAGES))
    cards = book_cards(pages.select("fetch_id", "html")).filter(F.col("_has_price"))
    return cards.select("fetch_id", "card_no", "title", "price", "rating",
                        F.lit("Books").alias("category"), F.lit(BOOKS_SOURCE).alias("source"),
                        _at(at).alias("ingestion_date"))


# ------------------------------------------------------------------ quotes
def quote_cards(quote_pages: DataFrame) -> DataFrame:
    """Fields of every ``div.quote`` card of the given quote pages."""
    cards = _cards(quote_pages, "div", "quote")
    tags = F.transform(F.regexp_extract_all("card", F.lit(H.element_pattern("a", "tag")), 2), lambda t: H.element_text(t))
    return cards.select(
        "fetch_id", "card_no",
        H.stripped_text(H.first_element_inner("card", "span", "text")).alias("quote"),
        H.stripped_text(H.first_element_inner("card", "small", "author")).alias("author"),
        F.array_join(tags, ",").alias("tags"))


def extract_quotes(crawl_pages: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Bronze quote rows from the quote pages before each crawl's first bad page."""
    pages = accepted_quote_pages(crawl_pages.select("fetch_id", "crawl_id", "site", "page_no", "status", "html"))
    return quote_cards(pages.select("fetch_id", "html")).select(
        "fetch_id", "card_no", "quote", "author", "tags", _at(at).alias("ingestion_date"))


# ------------------------------------------------------------------ products
def product_cards(shop_pages: DataFrame) -> DataFrame:
    """Fields of every ``div.thumbnail`` card, with the raw price text and its reading."""
    cards = _cards(shop_pages, "div", "thumbnail")
    price_inner = H.first_any_with_class_inner("card", "price")
    raw_price = H.element_text(price_inner)
    caption = H.first_element_inner("card", "div", "caption")
    href = H.attribute(H.first_open_tag_attrs(caption, "a"), "href")
    return cards.select(
        "fetch_id", "card_no",
        H.stripped_text(H.first_element_inner("card", "a", "title")).alias("product_name"),
        parse_money(F.replace(strip_ws(raw_price), F.lit("$"), F.lit(""))).alias("price"),
        H.stripped_text(H.first_element_inner("card", "p", "description")).alias("description"),
        last_path_segment(href).alias("category"),
        raw_price.alias("raw_price"))


def _shop_pages(crawl_pages: DataFrame) -> DataFrame:
    return crawl_pages.filter((F.col("site") == SHOP_SITE) & (F.col("page_no") == 1)
                              & _fetched_ok(crawl_pages)).select("fetch_id", "html")


def extract_products(crawl_pages: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Bronze product rows: cards of the shop page whose price reads."""
    cards = product_cards(_shop_pages(crawl_pages)).filter(F.col("price").isNotNull())
    return cards.select("fetch_id", "card_no", "product_name", "price", "description", "category",
                        F.lit(SHOP_SOURCE).alias("source"), _at(at).alias("ingestion_date"))


def reject_product_cards(crawl_pages: DataFrame) -> DataFrame:
    """Shop cards the product load skips: price missing or unreadable."""
    cards = product_cards(_shop_pages(crawl_pages))
    reason = F.when(F.col("raw_price").isNull(), "price_missing").when(F.col("price").isNull(), "price_unreadable")
    return (cards.select("fetch_id", "card_no", reason.alias("reason"), "raw_price")
            .filter(F.col("reason").isNotNull()))


# ------------------------------------------------------------------ geocodes
def geocode_fields(replies: DataFrame) -> DataFrame:
    v = F.try_parse_json("body")
    first = F.try_variant_get(v, "$.features[0]", "variant")
    coords = F.try_variant_get(v, "$.features[0].geometry.coordinates", "array<double>")
    n_features = F.size(F.try_variant_get(v, "$.features", "array<variant>"))
    reason = (F.when(F.col("status") != 200, "http_status")
              .when(v.isNull(), "bad_json")
              .when(first.isNull() | (F.coalesce(n_features, F.lit(0)) <= 0), "no_feature")
              .when(coords.isNull() | (F.size(coords) <= 0), "no_geometry"))
    return replies.select(
        "request_id", "address", reason.alias("reason"),
        F.try_variant_get(v, "$.features[0].properties.city", "string").alias("city"),
        F.try_variant_get(v, "$.features[0].properties.postcode", "string").alias("postal_code"),
        F.get(coords, 1).alias("latitude"), F.get(coords, 0).alias("longitude"))


def extract_geocodes(geocoder_replies: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Bronze geocode rows from each loadable reply's first feature
    (latitude = coordinates[1], longitude = coordinates[0])."""
    fields = geocode_fields(geocoder_replies.select("request_id", "address", "status", "body"))
    return fields.filter(F.col("reason").isNull()).select(
        "request_id", "address", "city", "postal_code", "latitude", "longitude", _at(at).alias("ingestion_date"))


def reject_geocoder_replies(geocoder_replies: DataFrame) -> DataFrame:
    """Replies that give no geocode row, with the first failing reason."""
    fields = geocode_fields(geocoder_replies.select("request_id", "address", "status", "body"))
    return fields.filter(F.col("reason").isNotNull()).select("request_id", "address", "reason")
