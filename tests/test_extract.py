"""Page and reply extraction against a brute-force parse with Python's HTML parser."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import html_oracle as O
from conftest import assert_same_rows
from quire.functions import html as H
from quire.plans import extract, gold, layers
from quire.sources.tables import Warehouse, read_input
from quire.streaming.bronze import CRAWL_PAGES_SCHEMA, GEOCODER_REPLIES_SCHEMA, file_stream, stream_load_bronze_books


def _pages(path):
    pdf = pq.read_table(f"{path}/crawl_pages.parquet").to_pandas()
    return pdf[(pdf.status == 200) & pdf.html.notna()], pdf


def test_book_cards(spark, tables):
    path, _ = tables
    ok, _ = _pages(path)
    expected = [(r.fetch_id, *b) for r in ok[(ok.site == "books") & ok.page_no.between(1, 50)].itertuples()
                for b in O.book_rows(r.html)]
    got = extract.extract_books(read_input(spark, path, "crawl_pages"), "2026-01-01 00:00:00").select(
        "fetch_id", "card_no", "title", "price", "rating").collect()
    assert_same_rows(got, expected)


def test_quote_pages_and_cards(spark, tables):
    path, _ = tables
    ok, pdf = _pages(path)
    quotes = pdf[pdf.site == "quotes"]
    accepted = []
    for crawl, pages in quotes.groupby("crawl_id"):
        bad = [p.page_no for p in pages.itertuples()
               if p.status != 200 or p.html is None or not O.has_quote(p.html)]
        first_bad = min(bad) if bad else None
        accepted += [p for p in pages.itertuples() if first_bad is None or p.page_no < first_bad]
    expected = [(p.fetch_id, *q) for p in accepted for q in O.quote_rows(p.html)]
    got = extract.extract_quotes(read_input(spark, path, "crawl_pages")).select(
        "fetch_id", "card_no", "quote", "author", "tags").collect()
    assert_same_rows(got, expected)


def test_product_cards_and_rejects(spark, tables):
    path, _ = tables
    ok, _ = _pages(path)
    shop = ok[(ok.site == "shop") & (ok.page_no == 1)]
    cards = [(r.fetch_id, *c) for r in shop.itertuples() for c in O.product_rows(r.html)]
    pages = read_input(spark, path, "crawl_pages")
    loaded = extract.extract_products(pages).select(
        "fetch_id", "card_no", "product_name", "price", "description", "category").collect()
    assert_same_rows(loaded, [c[:6] for c in cards if c[3] is not None])
    rejected = extract.reject_product_cards(pages).collect()
    expected = [(c[0], c[1], "price_missing" if c[6] is None else "price_unreadable", c[6])
                for c in cards if c[3] is None]
    assert_same_rows(rejected, expected)


def _reply_reason(status, body):
    if status != 200:
        return "http_status"
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_json"
    feats = doc.get("features")
    if not isinstance(feats, list) or not feats:
        return "no_feature"
    coords = ((feats[0] or {}).get("geometry") or {}).get("coordinates")
    if not coords:
        return "no_geometry"
    return None


def test_geocodes_and_rejects(spark, tables):
    path, _ = tables
    pdf = pq.read_table(f"{path}/geocoder_replies.parquet").to_pandas()
    loaded, rejected = [], []
    for r in pdf.itertuples():
        reason = _reply_reason(r.status, r.body)
        if reason:
            rejected.append((r.request_id, r.address, reason))
            continue
        f = json.loads(r.body)["features"][0]
        props = f.get("properties") or {}
        c = f["geometry"]["coordinates"]
        loaded.append((r.request_id, r.address, props.get("city"), props.get("postcode"),
                       c[1] if len(c) > 1 else None, c[0]))
    replies = read_input(spark, path, "geocoder_replies")
    got = extract.extract_geocodes(replies).drop("ingestion_date").collect()
    assert_same_rows(got, loaded)
    assert_same_rows(extract.reject_geocoder_replies(replies).collect(), rejected)


def test_usable_pages(spark, tables):
    path, _ = tables
    got = extract.select_usable_pages(read_input(spark, path, "crawl_pages"))
    sites = {r["site"] for r in got.select("site").distinct().collect()}
    assert sites <= {"books", "quotes", "shop"}
    assert got.filter((F.col("site") == "books") & ~F.col("page_no").between(1, 50)).count() == 0
    assert got.groupBy("fetch_id").count().filter("count > 1").count() == 0


def test_cards_inside_comments_and_scripts_do_not_count(spark):
    # Made-up page for the test: one real card, and card markup in a comment and a script.
    page = ('<html><script>var t = "<article class=\\"product_pod\\"><p class=\\"price_color\\">£1</p>'
            '</article>";</script><!-- <article class="product_pod"><p class="price_color">£2</p></article> -->'
            '<article class="product_pod big"><p class="star-rating Two x"></p><h3><a href="#" '
            'title="Tom &amp; Jerry&#39;s">Tom</a></h3><p class="price_color_old">£9</p>'
            '<p class="price_color">Â£3.50</p></article></html>')
    df = spark.createDataFrame([(1, 1, "books", 1, 200, page)], "fetch_id long, crawl_id long, site string, "
                               "page_no long, status int, html string")
    rows = extract.extract_books(df, "2026-01-01 00:00:00").collect()
    assert [(r.card_no, r.title, r.price, r.rating) for r in rows] == [(1, "Tom & Jerry's", "£3.50", "Two")]


def _page(spark, site, page):
    return spark.createDataFrame([(1, 1, site, 1, 200, page)], "fetch_id long, crawl_id long, site string, "
                                 "page_no long, status int, html string")


def test_cards_are_found_at_any_depth(spark):
    # Made-up shop page for the test: cards with one to six levels of inner divs, the even ones without a readable price.
    cards = "".join(f'<div class="thumbnail">{"<div>" * n}<h4 class="price">{"$" + str(n) if n % 2 else "soon"}</h4>'
                    f'<a class="title" href="#">Item {n}</a>{"</div>" * n}</div>' for n in range(1, 7))
    pages = _page(spark, "shop", f'<div class="row">{cards}</div><h4 class="price">$99</h4>')
    loaded = extract.extract_products(pages).collect()
    assert [(r.card_no, r.product_name, float(r.price)) for r in loaded] == [(n, f"Item {n}", n) for n in (1, 3, 5)]
    rejected = extract.reject_product_cards(pages).collect()
    assert [(r.card_no, r.reason) for r in rejected] == [(n, "price_unreadable") for n in (2, 4, 6)]


def test_references_quoted_brackets_and_upper_case_tags(spark):
    # Made-up catalogue page for the test.
    page = ('<ARTICLE CLASS="product_pod"><P class="star-rating One"></P><H3><A href="?a=1" title="A > B &eacute;t&#233; '
            '&amp;lt;">A</A></H3><P class="price_color">&Acirc;&pound;9.00</P></ARTICLE>')
    rows = extract.extract_books(_page(spark, "books", page)).collect()
    assert [(r.title, r.price, r.rating) for r in rows] == [("A > B été &lt;", "£9.00", "One")]


def test_nested_and_unquoted_markup(spark):
    # Made-up pages: elements of one name inside each other, classes without quotes, a paragraph left open.
    quote = """<div class=quote><span class=text>One <span class="x">two</span> three</span><small class='author'>A</small>
        <div class=tags><a class=tag>t<a class="x"></a>u</a></div></div>"""
    shop = """<div class=thumbnail><div class=caption><div><p class="price">$5</div><h4><a class=title href="/x/p/12">Pad</a></h4>
        <p class=description>d</p></div></div>"""
    rows = [(1, 1, "quotes", 1, "u", 200, None, quote), (2, 2, "shop", 1, "u", 200, None, shop)]
    pages = spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
    assert [tuple(r)[2:5] for r in extract.extract_quotes(pages).collect()] == [("One two three", "A", "tu")]
    assert [(r.product_name, r.price, r.category) for r in extract.extract_products(pages).collect()] == [("Pad", 5, "12")]
    assert extract.select_usable_pages(pages).count() == 2


def test_synthetic_fact_with_geography(spark):
    dims = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(1, D("2.00")), (2, D("3.00"))], "book_key long, price decimal(18,2)"), ([(1,), (2,)], "author_key long"), ([(1,), (2,), (3,)], "geo_key long"))]
    fact = gold.fact_sales_books(dims[0], dims[1], limit=8, dim_geo=dims[2]).collect()
    triples = [(b, a, g) for b in (1, 2) for a in (1, 2) for g in (1, 2, 3)]
    assert sorted((r.book_key, r.author_key, r.geo_key) for r in fact) == triples[:8]
    assert gold.fact_sales_books(dims[0], dims[1], dim_geo=dims[2].limit(0)).count() == 0


def test_cards_of_a_large_batch_come_in_parts():
    pages = [None, "", *[f'<article class="product_pod">{k}</article>' * 2 for k in range(2 * H.PAGES)]]
    parts = [part.to_pylist() for part in H.cut_pages(iter([pa.array(pages), pa.array([], pa.string())]), "article", "product_pod")]
    assert max(map(len, parts)) == H.PAGES
    assert [len(found) for part in parts for found in part] == [0, 0] + [2] * (2 * H.PAGES)


CARDS = {"books": '<article class="product_pod"><h3><a title="T">T</a></h3><p class="price_color">£1.00</p></article>',
         "quotes": '<div class="quote"><span class="text">Q</span></div>',
         "shop": '<div class="thumbnail"><h4 class="price">$1.00</h4><a class="title">P</a></div>'}


def _many_pages(spark, sites):
    """Made-up pages of one card each, more than a task cuts at once."""
    rows = [(k, k, sites[k % len(sites)], 1, "u", 200, dt.datetime(2024, 5, 1), CARDS[sites[k % len(sites)]]) for k in range(len(sites) * (H.PAGES + 50))]
    return spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA).coalesce(1)


def test_all_loads_keep_every_card_of_many_pages(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layers-", dir="/tmp"))
    replies, workbooks = spark.createDataFrame([], GEOCODER_REPLIES_SCHEMA), spark.createDataFrame([], "file_id long, content binary")
    found = layers.load_bronze_all(wh, _many_pages(spark, list(CARDS)), replies, workbooks).collect()
    each = H.PAGES + 50
    assert dict(map(tuple, found)) == {"books": each, "quotes": each, "products": each, "geocodes": 0, "partners": 0}


def test_book_stream_keeps_every_card_of_many_pages(spark):
    path = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    _many_pages(spark, ["books"]).write.parquet(f"{path}/crawl_pages.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="layers-", dir="/tmp"))
    got = stream_load_bronze_books(wh, file_stream(spark, path, CRAWL_PAGES_SCHEMA, table="crawl_pages"), f"{wh.root}/_ckpt")
    assert sorted(r.fetch_id for r in got.collect()) == list(range(H.PAGES + 50))
