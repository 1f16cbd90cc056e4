"""Incremental merges, streams across restarts, workbooks, approximations and the sales fact."""

from __future__ import annotations

import io
import math
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from quire import jobs
from quire.plans import extract, incremental, sales, silver
from quire.sources.tables import Warehouse, read_input
from quire.sources.workbooks import partner_rows, workbook_partner_rows
from quire.streaming import bronze as stream_bronze


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def test_merge_silver_books_survives_a_crash_and_equals_rebuild(spark):
    path = folder("odd")
    books = read_input(spark, path, "books_raw")
    wh = _wh(spark)
    assert incremental.merge_silver_books(wh, books, max_loads=1) == 1
    with pytest.raises(RuntimeError):
        incremental.merge_silver_books(wh, books, max_loads=2, fail_before_commit=True)
    while incremental.merge_silver_books(wh, books, max_loads=2):
        pass
    assert_same_rows(incremental.merged_silver_books(wh).collect(), silver.silver_books(books).collect())


def test_upsert_keeps_earlier_keys(spark):
    path = folder("sf0.01")
    wh = _wh(spark)
    books = read_input(spark, path, "books_raw")
    merged = incremental.upsert_dim_books(wh, books).collect()
    earlier = {(r.title, r.category, r.price): r.book_key for r in
               jobs.gold.dim_books(silver.silver_books(books.filter("ingestion_date < '2025-01-01'"))).collect()}
    got = {(r.title, r.category, r.price): r.book_key for r in merged}
    assert all(got[m] == k for m, k in earlier.items())
    assert sorted(got.values()) == list(range(1, len(got) + 1))
    current = {(r.title, r.category, r.price) for r in silver.silver_books(books).collect()}
    assert {m for m, r in zip(got, merged)} >= current
    assert all(r.in_current == ((r.title, r.category, r.price) in current) for r in merged)


def _split_pages(path, parts):
    """Copy crawl_pages into ``parts`` files in shuffled order, as fetches arriving over time."""
    out = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    table = pq.read_table(f"{path}/crawl_pages.parquet").to_pandas().sample(frac=1.0, random_state=7)
    size = math.ceil(len(table) / parts)
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        chunk.to_parquet(os.path.join(out, f"part-{i:03d}.parquet"), index=False)
    return out


def test_quote_stream_with_restarts_equals_batch_load(spark):
    path = folder("odd")
    landing = _split_pages(path, 6)
    wh = _wh(spark)
    ckpt = wh.root + "/_ckpt"
    for _ in range(3):
        pages = stream_bronze.file_stream(spark, landing, stream_bronze.CRAWL_PAGES_SCHEMA, max_files=1)
        got = stream_bronze.stream_load_bronze_quotes(wh, pages, ckpt)
    expected = extract.extract_quotes(read_input(spark, path, "crawl_pages"))
    cols = ["fetch_id", "card_no", "quote", "author", "tags"]
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect())
    assert wh.read("bronze", "quotes_raw").count() == expected.count()


def test_book_stream_restart_adds_nothing(spark):
    path = folder("sf0.01")
    landing = _split_pages(path, 3)
    wh = _wh(spark)
    ckpt = wh.root + "/_ckpt"
    for _ in range(2):
        pages = stream_bronze.file_stream(spark, landing, stream_bronze.CRAWL_PAGES_SCHEMA, max_files=1)
        got = stream_bronze.stream_load_bronze_books(wh, pages, ckpt)
    expected = extract.extract_books(read_input(spark, path, "crawl_pages"))
    cols = ["fetch_id", "card_no", "title", "price", "rating"]
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect())
    seqs = wh.read("bronze", "books_raw").select("_seq").collect()
    assert len({r[0] for r in seqs}) == len(seqs) == expected.count()


def test_stream_daily_revenue_equals_batch(spark):
    path = folder("odd")
    got = jobs.stream_daily_revenue(spark, path).collect()
    assert_same_rows(got, jobs.daily_book_revenue(spark, path).collect())


def _xlsx(rows):
    """A minimal workbook with inline strings and numbers (made up for the test)."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
                   + "</row>" for i, r in enumerate(rows))
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             f"{body}</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbook_rows(spark):
    content = _xlsx([["nom_librairie", "code_postal", "ca_annuel", "date_partenariat", "remarques"],
                     ["Librairie A", 1234, 100.5, 44019, "x"], [None, None, None, None, None],
                     ["Librairie B", "05000", None, "n/a", None]])
    rows = partner_rows(7, content)
    assert [(r["row_no"], r["nom_librairie"], r["code_postal"], r["ca_annuel"], r["date_partenariat"],
             r["contact_email"]) for r in rows] == [(1, "Librairie A", "01234", 100.5, "2020-07-07", None),
                                                    (3, "Librairie B", "05000", None, "n/a", None)]
    df = spark.createDataFrame([(7, content)], "file_id long, content binary")
    assert workbook_partner_rows(df).count() == 2


def test_workbooks_of_the_tables(spark, tables):
    path, _ = tables
    got = workbook_partner_rows(read_input(spark, path, "partner_workbooks"))
    assert got.count() > 0
    assert got.filter(F.col("nom_librairie").isNull() & F.col("adresse").isNull()).count() == 0


def test_approximations_within_bounds(spark, tables):
    path, con = tables
    ws = sales.DUCK_WS
    exact = dict(con.sql(f"""SELECT coalesce(category, 'Unknown'), count(DISTINCT regexp_replace(book_title,
        '^{ws}+|{ws}+$', '', 'g')) FROM purchase_lines GROUP BY 1""").fetchall())
    approx = {r.category: r.titles for r in jobs.approx_distinct_titles_by_category(spark, path).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    q = {r.category: r for r in jobs.approx_price_quantiles(spark, path).collect()}
    prices = con.sql("""SELECT coalesce(category, 'Unknown') AS c, list(unit_price ORDER BY unit_price) FROM
        (SELECT DISTINCT ON (line_id) * FROM purchase_lines) WHERE unit_price IS NOT NULL GROUP BY 1""").fetchall()
    for cat, ps in prices:
        n = len(ps)
        assert q[cat].lines == n
        for value, share in ((q[cat].p50, 0.5), (q[cat].p90, 0.9)):
            positions = [i + 1 for i, p in enumerate(ps) if p == value]
            assert min(abs(p - math.ceil(share * n)) for p in positions) <= max(1, 0.01 * n)


def test_fact_sales_lookups(spark, tables):
    path, con = tables
    fact = jobs.fact_sales(spark, path)
    n = con.sql("SELECT count(DISTINCT line_id) FROM purchase_lines").fetchall()[0][0]
    assert fact.count() == n == fact.select("line_id").distinct().count()
    dims = jobs.dim_books(spark, path).select("book_key", F.col("price").alias("member_price"))
    joined = fact.filter("book_key IS NOT NULL").join(dims, "book_key")
    assert joined.filter(F.col("price") != F.col("member_price")).count() == 0
