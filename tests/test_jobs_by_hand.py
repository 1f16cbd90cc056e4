"""Jobs over a few rows made up for the tests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

import pytest

from quire import jobs
from quire.plans import catalogue, gold, quality
from quire.sources.tables import BRONZE_SCHEMAS, Warehouse
from quire.sources.versions import TableChanged
from quire.streaming.sales import PURCHASE_LINES_SCHEMA

ONE, TWO, THREE = (dt.datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(spark):
    """A folder of input tables: names, addresses and sales are invented."""
    root = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
    rows = {
        "books_raw": [
            (1, " Ants ", "£5.00", "One", "Nature", ONE, "s"), (2, "Bees", "7.00", "Two", None, ONE, "s"),
            (3, "Ants", "£6.00", "One", "Nature", TWO, "s"), (4, "Ants", "£5.00", "One", "Nature", THREE, "s"),
            (5, "Bees", "7.00", "Two", None, THREE, "s"), (6, None, "1.00", "Two", None, THREE, "s"),
            (7, "Crows", "N/A", "Two", "Nature", THREE, "s")],
        "quotes_raw": [(1, "q1", " Ann", "life,art", ONE), (2, "q2", "Ann", "life", ONE), (3, "q3", None, "", ONE),
                       (4, "q1", "Bob", "other", TWO), (5, "q4", "Bob", "", TWO)],
        "ecommerce_raw": [(1, "Pad", D("100.00"), "d", "Tablets", ONE, "s"), (2, "Pad", D("90.00"), "d", "TABLETS", TWO, "s"),
                          (3, "Mouse", D("10.00"), "d", None, ONE, "s"), (4, "Lost", None, "d", "Tablets", ONE, "s")],
        "geocoding_raw": [(1, "1 rue A", "Lille", "59000", 1.0, 2.0, ONE), (2, "1 rue A", "Lille", "59000", 1.0, 2.0, TWO),
                          (3, "2 rue B", "Brest", None, 1.0, 2.0, ONE), (4, "9 rue Z", "Nice", "06000", 1.0, 2.0, ONE)],
        "librairies_raw": [
            (1, "Page ", "1 rue A", "59000", "Lille", "Ann Example", "ann@example.com", "000", 50.0, "2020-05-01", None, ONE, "s"),
            (2, "Page", "1 rue A", "59000", "Lille", "Ann Example", "ann@example.com", "000", None, "2021-03-02", "Art", TWO, "s"),
            (3, "Ink", "2 rue B", "29200", "Brest", None, None, None, 80.0, "n/a", "Art", ONE, "s"),
            (4, None, "3 rue C", None, None, "Bob Example", None, None, None, None, None, TWO, "s")],
        "purchase_lines": [
            (1, 1, "Page", "Lille", "59000", "Ants", "Ann", "Nature", D("5.00"), 2, TWO, TWO),
            (1, 1, "Page", "Lille", "59000", "Ants", "Ann", "Nature", D("5.00"), 2, TWO, TWO),
            (2, 1, "Page", "Lille", "59000", "Bees ", "Bob", None, D("7.00"), 1, TWO, TWO),
            (3, 2, "Ink", "Brest", None, "Ants", "Eve", "Nature", D("9.00"), 1, ONE - dt.timedelta(days=1), TWO),
            (4, 2, "Ink", "Brest", None, "Dust", None, None, None, 1, TWO, TWO)],
    }
    for name, values in rows.items():
        schema = BRONZE_SCHEMAS.get(name, PURCHASE_LINES_SCHEMA)
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_dimensions_and_fact_keys(spark, shop):
    assert _rows(jobs.dim_authors(spark, shop), "author_key", "author_name") == [(1, "Ann"), (2, "Bob")]
    assert _rows(jobs.dim_geo(spark, shop), "geo_key", "city", "postal_code") == [(1, "Brest", None), (2, "Lille", "59000")]
    # Members: (Ants, 5.00) and (Ants, 6.00) of Nature, then (Bees, 7.00) of Unknown.
    assert _rows(jobs.fact_sales(spark, shop), "line_id", "book_key", "author_key", "geo_key", "sales_amount") == [
        (1, 1, 1, 2, D("10.00")), (2, 3, 2, 2, D("7.00")), (3, None, None, None, D("9.00")), (4, None, None, None, None)]
    assert _rows(jobs.unresolved_sales_lines(spark, shop), "line_id", "title_known") == [(3, True), (4, False)]


def _plan_run(df) -> str:
    """The physical plan with which the rows of ``df`` were collected."""
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(scope="module")
def odd_lines(spark):
    """Made-up sales lines with missing values and repeats, and the silver books Ants (5.00) and Bees (7.00)."""
    lines = [(1, "Ants", "Nature", D("5.00")), (1, "Ants", "Nature", D("5.00")), (2, "\tAnts ", "Nature", D("9.00")), (2, "\tAnts ", "Nature", D("9.00")),
             (3, None, None, None), (4, "Dust", None, D("1.00")), (4, "Dust ", None, D("1.00")), (5, " Bees", None, D("7.00")),
             (6, "Ants", "Nature", None), (7, "Ants", None, D("5.00")), (8, "", "Nature", D("5.00")), (9, "ants", "Nature", D("5.00"))]
    books = [("Ants", "Nature", D("5.00")), ("Ants", "Nature", D("5.00")), ("Bees", "Unknown", D("7.00"))]
    return (spark.createDataFrame(lines, "line_id long, book_title string, category string, unit_price decimal(18,2)"),
            spark.createDataFrame(books, "title string, category string, price decimal(18,2)"))


def test_unresolved_lines_with_missing_values_and_repeats(odd_lines):
    assert _rows(gold.unresolved_sales_lines(*odd_lines), "*") == sorted([
        (2, "\tAnts ", "Nature", D("9.00"), True), (3, None, None, None, False), (4, "Dust", None, D("1.00"), False),
        (4, "Dust ", None, D("1.00"), False), (6, "Ants", "Nature", None, True), (7, "Ants", None, D("5.00"), True),
        (8, "", "Nature", D("5.00"), False), (9, "ants", "Nature", D("5.00"), False)], key=repr)


def test_copies_are_removed_only_from_unresolved_lines(spark, odd_lines):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a catalogue too large to broadcast
    try:
        unresolved = gold.unresolved_sales_lines(*odd_lines)
        unresolved.collect()
        assert "keys=[line_id" not in _plan_run(unresolved).split("LeftAnti")[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)


def test_likeliest_books_read_sales_lines_once(spark, odd_lines):
    books = spark.createDataFrame([(1, "Ants", "Nature", D("5.00")), (2, "ANTS", "Art", D("8.00")), (3, None, "Art", D("1.00"))],
                                  "book_key long, title string, category string, price decimal(18,2)")
    found = catalogue.match_unresolved_sales(gold.unresolved_sales_lines(*odd_lines), books)
    ants = (1, "Ants", "Nature", D("5.00"))
    none = (None,) * 5
    assert _rows(found, "*") == sorted([(2, *ants, D("4.00")), (3, *none), (4, *none), (4, *none), (6, *ants, None), (7, *ants, D("0.00")),
                                        (8, *none), (9, *ants, D("0.00"))], key=repr)
    found.collect()
    assert _plan_run(found).count("ExistingRDD[line_id") == 1


def test_catalogue_prices(spark, shop):
    assert _rows(jobs.book_price_history(spark, shop), "title", "valid_from", "valid_to", "price", "loads") == sorted([
        ("Ants", ONE, TWO, D("5.00"), 1), ("Ants", TWO, THREE, D("6.00"), 1), ("Ants", THREE, None, D("5.00"), 1),
        ("Bees", ONE, None, D("7.00"), 2)], key=repr)
    assert _rows(jobs.sales_vs_list_price(spark, shop), "line_id", "title", "list_price", "price_gap") == [
        (1, "Ants", D("6.00"), D("-1.00")), (2, "Bees", D("7.00"), D("0.00")), (3, "Ants", None, None), (4, "Dust", None, None)]
    assert _rows(jobs.approx_top_titles(spark, shop), "title", "lines") == [("Ants", 2), ("Bees", 1), ("Dust", 1)]
    assert _rows(jobs.books_bought_together(spark, shop), "*") == [("Ants", "Bees", 1, 2, 1, 1.0), ("Ants", "Dust", 1, 2, 1, 1.0)]


def test_pairs_with_missing_values_and_repeats(spark):
    lines = spark.createDataFrame(
        [(1, "Ants", 1), (1, "Ants ", 2), (1, "Bees", 1), (1, "Bees", -1), (1, "", 1), (2, "Ants", 1), (2, None, 1), (3, "Dust", -1), (4, None, 1),
         (None, "Ants", 1), (None, "Bees", 1), (None, "Ants", 1)], "receipt_id long, book_title string, quantity long")
    # Receipts 1, 2 and 4 count; lines without a receipt count as one more for their titles.
    assert _rows(catalogue.books_bought_together(lines), "*") == [
        ("", "Ants", 1, 1, 3, 1.0), ("", "Bees", 1, 1, 2, 1.5), ("Ants", "Bees", 1, 3, 2, 0.5)]


def test_pairs_gather_receipts_once(spark, shop):
    pairs = jobs.books_bought_together(spark, shop)
    pairs.collect()
    assert len(re.findall(r"FileScan parquet \[receipt_id#\d+L?,book_title", _plan_run(pairs))) == 1


def test_partners(spark, shop):
    latest = jobs.silver_partners_latest(spark, shop)
    assert _rows(latest, "_seq", "nom_librairie", "ca_annuel", "date_partenariat") == [
        (2, "Page", None, dt.date(2021, 3, 2)), (3, "Ink", 80.0, None)]
    assert "Ann Example" not in str(latest.collect())
    assert _rows(jobs.partners_by_start_year(spark, shop), "start_year", "shops", "revenue") == [
        (2020, 1, 50.0), (2021, 1, None), (None, 1, 80.0)]
    sold = {r.shop: r.sales_revenue for r in jobs.partner_revenue_vs_sales(spark, shop).collect()}
    assert (sold["Page"], sold["Ink"]) == (D("17.00"), D("9.00"))


def test_leaked_contact_is_found(spark, shop):
    raw = spark.read.parquet(f"{shop}/librairies_raw.parquet")
    assert jobs.privacy_leak_check(spark, shop).isEmpty()
    leaking = raw.selectExpr("_seq", "contact_nom as specialite")
    found = quality.privacy_leak_check(raw, {"leaking": leaking}).collect()
    assert found and all(r.table_name == "leaking" and r.column_name == "specialite" for r in found)


def test_quotes_and_products(spark, shop):
    assert _rows(jobs.quote_tag_counts(spark, shop), "tag", "quotes") == [("art", 1), ("life", 2)]
    assert _rows(jobs.quotes_per_author(spark, shop), "author", "quotes", "tags") == [("Ann", 2, 2), ("Bob", 1, 0)]
    prices = {r[0]: tuple(r)[1:] for r in jobs.product_price_by_category(spark, shop).collect()}
    assert prices.keys() == {None, "tablets"} and {D("90.00"), D("100.00")} <= set(prices["tablets"])


def test_every_name_in_one_bucket_collides(spark, shop):
    raw = spark.read.parquet(f"{shop}/librairies_raw.parquet")
    assert len(quality.pseudonym_collisions(raw, "key", buckets=1).collect()) == 1


def test_sales_by_source(spark, shop):
    # Each of the three products sells twice: 2 * (100 + 90 + 10).
    assert _rows(jobs.sales_by_source(spark, shop), "source", "total_sales") == [("Books", D("26.00")), ("E-commerce", D("400.00"))]


def test_stored_layers_serve_later_runs(spark, shop):
    root = tempfile.mkdtemp(prefix="layers-", dir="/tmp")
    spark.conf.set("spark.quire.warehouse.dir", root)
    try:
        jobs.refresh_gold(spark, shop)
        # The reports must come from the stored tables: this folder has no inputs to rebuild them from.
        got = jobs.gold_sql_reports(spark, f"{root}/none")
        rows = {(r.report, r.item, r.author_name): (r.quantity, r.amount, r.sales_rank) for r in got.collect()}
    finally:
        spark.conf.unset("spark.quire.warehouse.dir")
    assert rows["total", None, None] == (5, D("26.00"), 1)
    assert rows["source", "E-commerce", None][1:] == (D("400.00"), 1) and rows["source", "Books", None][2] == 2
    assert rows["book", "Ants", None] == (2, D("10.00"), 1) and rows["book_author", "Bees", "Bob"] == (1, D("7.00"), 2)
    assert spark.sql("select title from gold.dim_books where book_key = 3").first().title == "Bees"


def test_readers_and_writers_of_a_table(spark):
    root = tempfile.mkdtemp(prefix="layers-", dir="/tmp")
    Warehouse(spark, root).overwrite("gold", "t", spark.range(3))
    again = Warehouse(spark, root)
    earlier, base = again.read("gold", "t"), again.files("gold", "t").current()
    again.overwrite("gold", "t", again.read("gold", "t").unionByName(spark.range(5)))
    assert again.count_rows("gold", "t") == 8 and earlier.count() == 3
    assert [spark.read.parquet(path).count() for path in again.files("gold", "t").unused()] == [3]
    # A writer that began before the last change fails and changes nothing; one that only adds rows doesn't.
    with pytest.raises(TableChanged):
        again.merge("gold", "t", "id", spark.range(3), spark.range(0), base)
    assert again.count_rows("gold", "t") == 8
    for _ in range(2):
        again.append("gold", "t", spark.range(10, 12), "load")
    assert again.count_rows("gold", "t") == 10
    again.merge("gold", "t", "id", spark.range(4, 11), spark.range(20, 21), again.files("gold", "t").current())
    assert sorted(r.id for r in again.read("gold", "t").collect()) == [0, 0, 1, 1, 2, 2, 3, 11, 20]
