"""Job entry points: each takes a Spark session and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that write layer tables keep them in ``spark.quire.warehouse.dir``
from run to run, or in a fresh folder when that is unset.
"""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import catalogue, extract, gold, incremental, layers, partners, quality, reports, sales, silver, star
from quire.streaming import bronze as stream_bronze
from quire.streaming import sales as stream_sales
from quire.session import layers_root
from quire.sources import workbooks
from quire.sources.tables import BRONZE_SCHEMAS, Warehouse, read_input


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "purchase_lines")


# ------------------------------------------------------------------ sales lines
def daily_book_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_book_revenue(_lines(spark, folder))


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_by_category(_lines(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_city(_lines(spark, folder))


def author_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sales.author_sales_rank(_lines(spark, folder))


def top_books_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_books_per_category(_lines(spark, folder))


def receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.receipt_totals(_lines(spark, folder))


def partner_shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.partner_shop_revenue(_lines(spark, folder))


def late_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales.late_sales_lines(_lines(spark, folder))


def redelivered_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales.redelivered_sales_lines(_lines(spark, folder))


def approx_distinct_titles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_titles_by_category(_lines(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_price_quantiles(_lines(spark, folder))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_top_titles(_lines(spark, folder))


# ------------------------------------------------------------------ settings
# Pseudonymisation key of local runs and tests, which keeps them reproducible.  A cluster never uses it: with a known
# key anyone could find the names again.
DEV_PSEUDONYM_KEY = "quire-development-key"


@cache
def _passing_key() -> str:
    """A secret that ends with this process."""
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """``spark.quire.pseudonym.key``.  Without it, a cluster's runs that keep no layer tables get a secret of their own;
    kept tables need a key that lasts, as a name has to get the same pseudonym in every run."""
    if key := spark.conf.get("spark.quire.pseudonym.key", None):
        return key
    if spark.sparkContext.master.startswith("local"):
        return DEV_PSEUDONYM_KEY
    if spark.conf.get("spark.quire.warehouse.dir", None):
        raise ValueError("set spark.quire.pseudonym.key to a secret that lasts as long as spark.quire.warehouse.dir")
    return _passing_key()


def silver_config(spark: SparkSession) -> layers.SilverConfig:
    return layers.SilverConfig(pseudonym_key(spark), int(spark.conf.get("spark.quire.pseudonym.buckets", "10000")))


def run_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """The stored layers, or a fresh warehouse; its bronze history is the input folder's bronze tables."""
    return Warehouse(spark, layers_root(spark, label), history=folder)


def _in(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


# ------------------------------------------------------------------ reports
def sales_by_book_author(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_book_author(_lines(spark, folder))


def book_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_sales_rank(_lines(spark, folder))


def top5_books(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top5_books(_lines(spark, folder))


def total_book_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_book_revenue(_lines(spark, folder))


def top10_books(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top10_books(_lines(spark, folder))


def book_ranking_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_ranking_preview(_lines(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_lines(spark, folder))


def _product_star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    dim = gold.dim_products(silver.silver_products(_in(spark, folder, "ecommerce_raw")))
    return gold.fact_sales_products(dim), dim


def sales_by_source(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = _product_star(spark, folder)
    return reports.sales_by_source(_lines(spark, folder), fact)


def top10_products(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim = _product_star(spark, folder)
    return reports.top10_products(fact, dim)


# ------------------------------------------------------------------ silver
def _written(wh: Warehouse, layer: str, table: str, df: DataFrame) -> DataFrame:
    wh.overwrite(layer, table, df)
    return wh.read(layer, table)


def silver_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_books")
    return _written(wh, "silver", "books", silver.silver_books(wh.read("bronze", "books_raw")))


def silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_quotes")
    return _written(wh, "silver", "quotes", silver.silver_quotes(wh.read("bronze", "quotes_raw")))


def silver_partners(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_partners")
    cfg = silver_config(spark)
    return _written(wh, "silver", "librairies_clean",
                    silver.silver_partners(wh.read("bronze", "librairies_raw"), cfg.pseudonym_key, cfg.buckets))


def silver_partners_geo(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_partners_geo")
    cfg = silver_config(spark)
    clean = _written(wh, "silver", "librairies_clean",
                     silver.silver_partners(wh.read("bronze", "librairies_raw"), cfg.pseudonym_key, cfg.buckets))
    return _written(wh, "silver", "librairies_geo", silver.silver_partners_geo(clean, wh.read("bronze", "geocoding_raw")))


def silver_partners_latest(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_partners_latest")
    cfg = silver_config(spark)
    clean = silver.silver_partners(wh.read("bronze", "librairies_raw"), cfg.pseudonym_key, cfg.buckets)
    return _written(wh, "silver", "librairies_latest", silver.silver_partners_latest(clean))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_products")
    return _written(wh, "silver", "products_clean", silver.silver_products(wh.read("bronze", "ecommerce_raw")))


def silver_books_rejects(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "silver_books_rejects")
    return _written(wh, "quarantine", "books_raw", silver.silver_books_rejects(wh.read("bronze", "books_raw")))


def refresh_silver(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "refresh_silver")
    return layers.refresh_silver(wh, silver_config(spark))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_quality_report(run_warehouse(spark, folder, "silver_quality_report"))


# ------------------------------------------------------------------ quality and catalogue
def book_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.book_price_conflicts(_in(spark, folder, "books_raw"))


def bronze_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_load_audit({t: _in(spark, folder, t) for t in BRONZE_SCHEMAS})


def geocode_coverage_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return quality.geocode_coverage_by_city(_in(spark, folder, "librairies_raw"), _in(spark, folder, "geocoding_raw"))


def partner_geo_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partner_geo_fanout(_in(spark, folder, "librairies_raw"), _in(spark, folder, "geocoding_raw"))


def privacy_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = _in(spark, folder, "librairies_raw")
    cfg = silver_config(spark)
    clean = silver.silver_partners(raw, cfg.pseudonym_key, cfg.buckets)
    geo = silver.silver_partners_geo(clean, _in(spark, folder, "geocoding_raw"))
    return quality.privacy_leak_check(raw, {"librairies_clean": clean, "librairies_geo": geo})


def pseudonym_collisions(spark: SparkSession, folder: str) -> DataFrame:
    cfg = silver_config(spark)
    return quality.pseudonym_collisions(_in(spark, folder, "librairies_raw"), cfg.pseudonym_key, cfg.buckets)


def partners_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    cfg = silver_config(spark)
    return quality.partners_by_start_year(
        silver.silver_partners(_in(spark, folder, "librairies_raw"), cfg.pseudonym_key, cfg.buckets))


def partner_revenue_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    lines = sales.sales_lines(_lines(spark, folder), ["shop_name", "quantity", "unit_price"])
    return quality.partner_revenue_vs_sales(_in(spark, folder, "librairies_raw"), lines)


def quote_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_tag_counts(silver.silver_quotes(_in(spark, folder, "quotes_raw")))


def quotes_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quotes_per_author(silver.silver_quotes(_in(spark, folder, "quotes_raw")))


def product_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_price_by_category(silver.silver_products(_in(spark, folder, "ecommerce_raw")))


# ------------------------------------------------------------------ gold
def _silver(wh: Warehouse, table: str) -> DataFrame:
    """Silver rows from all of bronze, what earlier runs appended included."""
    bronze = lambda name: wh.read("bronze", name)
    if table == "books":
        return silver.silver_books(bronze("books_raw"))
    if table == "quotes":
        return silver.silver_quotes(bronze("quotes_raw"))
    if table == "products_clean":
        return silver.silver_products(bronze("ecommerce_raw"))
    cfg = silver_config(wh.spark)
    clean = silver.silver_partners(bronze("librairies_raw"), cfg.pseudonym_key, cfg.buckets)
    return silver.silver_partners_geo(clean, bronze("geocoding_raw"))


DIMENSION_SOURCES = {"dim_books": "books", "dim_authors": "quotes", "dim_geo": "librairies_geo", "dim_products": "products_clean"}


def _dim(wh: Warehouse, table: str) -> DataFrame:
    """Rebuild and return a stored dimension, members keeping their keys; without members an older table stays in place."""
    source = _silver(wh, DIMENSION_SOURCES[table])
    if not source.isEmpty():
        return star.store_dimension(wh, table, source)
    return wh.read("gold", table, star.SCHEMAS[table])


def _fact_dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {table: _dim(wh, table) for table in star.FACT_DIMENSIONS}


def dim_books(spark: SparkSession, folder: str) -> DataFrame:
    return _dim(run_warehouse(spark, folder, "dim_books"), "dim_books")


def dim_authors(spark: SparkSession, folder: str) -> DataFrame:
    return _dim(run_warehouse(spark, folder, "dim_authors"), "dim_authors")


def dim_geo(spark: SparkSession, folder: str) -> DataFrame:
    return _dim(run_warehouse(spark, folder, "dim_geo"), "dim_geo")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _dim(run_warehouse(spark, folder, "dim_products"), "dim_products")


def fact_sales_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "fact_sales_books")
    books, authors = _dim(wh, "dim_books"), _dim(wh, "dim_authors")
    if books.isEmpty() or authors.isEmpty():
        return spark.createDataFrame([], star.SCHEMAS["fact_sales_books"])
    return _written(wh, "gold", "fact_sales_books", gold.fact_sales_books(books, authors))


def fact_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "fact_sales_products")
    dim = _dim(wh, "dim_products")
    if dim.isEmpty():  # an older table stays in place
        return gold.fact_sales_products(dim)
    return _written(wh, "gold", "fact_sales_products", gold.fact_sales_products(dim))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "fact_sales")
    return _written(wh, "gold", "fact_sales", gold.fact_sales(_lines(spark, folder), *_fact_dims(wh).values()))


def merge_fact_sales(spark: SparkSession, folder: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """The stored sales fact after new loads were merged into it; without one, it is first built from what came before ``cutoff`` (UTC)."""
    wh, lines, cfg = run_warehouse(spark, folder, "merge_fact_sales"), _lines(spark, folder), silver_config(spark)
    bronze = {table: wh.read("bronze", table) for table in BRONZE_SCHEMAS}
    if not wh.exists("gold", "fact_sales"):
        before = lambda column: F.col(column) < F.lit(f"{cutoff}Z").cast("timestamp")
        earlier = {table: rows.filter(before("ingestion_date")) for table, rows in bronze.items()}
        star.merge_fact_sales(wh, lines.filter(before("received_at")), star.store_fact_dimensions(wh, earlier, cfg.pseudonym_key, cfg.buckets))
    star.merge_fact_sales(wh, lines, star.store_fact_dimensions(wh, bronze, cfg.pseudonym_key, cfg.buckets))
    return wh.read("gold", "fact_sales")


def unresolved_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return gold.unresolved_sales_lines(_lines(spark, folder), silver.silver_books(_in(spark, folder, "books_raw")))


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "refresh_gold")
    layers.refresh_silver(wh, silver_config(spark))
    return layers.refresh_gold(wh, _lines(spark, folder))


def gold_sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports from the stored gold tables, which are built only where none are stored yet."""
    wh = run_warehouse(spark, folder, "gold_sql_reports")
    if not any(wh.exists("gold", table) for table in star.SCHEMAS if table.startswith("fact")):
        layers.refresh_silver(wh, silver_config(spark))
        layers.refresh_gold(wh, _lines(spark, folder))
    return reports.gold_sql_reports(wh)


# ------------------------------------------------------------------ catalogue
def book_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.book_price_history(_in(spark, folder, "books_raw"))


def sales_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.sales_vs_list_price(_lines(spark, folder), book_price_history(spark, folder))


def books_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.books_bought_together(_lines(spark, folder))


def match_unresolved_sales(spark: SparkSession, folder: str) -> DataFrame:
    books = _dim(run_warehouse(spark, folder, "match_unresolved_sales"), "dim_books")
    return catalogue.match_unresolved_sales(unresolved_sales_lines(spark, folder), books)


# ------------------------------------------------------------------ partners
def _shops(spark: SparkSession, folder: str) -> DataFrame:
    cfg = silver_config(spark)
    return silver.silver_partners_latest(silver.silver_partners(_in(spark, folder, "librairies_raw"), cfg.pseudonym_key, cfg.buckets))


def partner_locations(spark: SparkSession, folder: str) -> DataFrame:
    return partners.partner_locations(_shops(spark, folder), _in(spark, folder, "geocoding_raw"))


def geocoder_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return partners.geocoder_worklist(_shops(spark, folder), _in(spark, folder, "geocoder_replies"))


def partner_identities(spark: SparkSession, folder: str) -> DataFrame:
    return partners.partner_identities(_in(spark, folder, "librairies_raw"))


def expire_partner_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return partners.expire_partner_contacts(run_warehouse(spark, folder, "expire_partner_contacts"))


def workbook_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.workbook_column_audit(_in(spark, folder, "partner_workbooks"))


def load_bronze_partner_extras(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_partner_extras(run_warehouse(spark, folder, "load_bronze_partner_extras"),
                                             _in(spark, folder, "partner_workbooks"))


# ------------------------------------------------------------------ bronze loads
def select_usable_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract.select_usable_pages(_in(spark, folder, "crawl_pages"))


def reject_product_cards(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "reject_product_cards")
    return _written(wh, "quarantine", "product_cards", extract.reject_product_cards(_in(spark, folder, "crawl_pages")))


def reject_geocoder_replies(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "reject_geocoder_replies")
    return _written(wh, "quarantine", "geocoder_replies",
                    extract.reject_geocoder_replies(_in(spark, folder, "geocoder_replies")))


def load_bronze_books(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_books(run_warehouse(spark, folder, "load_bronze_books"), _in(spark, folder, "crawl_pages"))


def load_bronze_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_quotes(run_warehouse(spark, folder, "load_bronze_quotes"),
                                     _in(spark, folder, "crawl_pages"))


def load_bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_products(run_warehouse(spark, folder, "load_bronze_products"),
                                       _in(spark, folder, "crawl_pages"))


def load_bronze_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_geocodes(run_warehouse(spark, folder, "load_bronze_geocodes"),
                                       _in(spark, folder, "geocoder_replies"))


def load_bronze_partners(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_partners(run_warehouse(spark, folder, "load_bronze_partners"),
                                       _in(spark, folder, "partner_workbooks"))


def load_bronze_all(spark: SparkSession, folder: str) -> DataFrame:
    return layers.load_bronze_all(run_warehouse(spark, folder, "load_bronze_all"), _in(spark, folder, "crawl_pages"),
                                  _in(spark, folder, "geocoder_replies"), _in(spark, folder, "partner_workbooks"))


def ensure_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    return layers.ensure_layer_tables(run_warehouse(spark, folder, "ensure_layer_tables"))


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "run_all_layers")
    return layers.run_all_layers(wh, _in(spark, folder, "crawl_pages"), _in(spark, folder, "geocoder_replies"),
                                 _in(spark, folder, "partner_workbooks"), _lines(spark, folder), silver_config(spark))


# ------------------------------------------------------------------ incremental
def merge_silver_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "merge_silver_books")
    books = _in(spark, folder, "books_raw")
    while incremental.merge_silver_books(wh, books):
        pass
    return incremental.merged_silver_books(wh)


def upsert_dim_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "upsert_dim_books")
    return incremental.upsert_dim_books(wh, wh.read("bronze", "books_raw"))


def withdraw_book_loads(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.withdraw_book_loads(run_warehouse(spark, folder, "withdraw_book_loads"))


# ------------------------------------------------------------------ streaming
def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def stream_load_bronze_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_load_bronze_books")
    pages = stream_bronze.file_stream(spark, folder, stream_bronze.CRAWL_PAGES_SCHEMA, table="crawl_pages")
    return stream_bronze.stream_load_bronze_books(wh, pages, _checkpoint(wh, "books"))


def stream_load_bronze_quotes(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_load_bronze_quotes")
    pages = stream_bronze.file_stream(spark, folder, stream_bronze.CRAWL_PAGES_SCHEMA, table="crawl_pages")
    return stream_bronze.stream_load_bronze_quotes(wh, pages, _checkpoint(wh, "quotes"))


def stream_load_bronze_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_load_bronze_geocodes")
    replies = stream_bronze.file_stream(spark, folder, stream_bronze.GEOCODER_REPLIES_SCHEMA,
                                        table="geocoder_replies")
    return stream_bronze.stream_load_bronze_geocodes(wh, replies, _checkpoint(wh, "geocodes"))


def stream_silver_books(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_silver_books")
    books = stream_bronze.file_stream(spark, folder, BRONZE_SCHEMAS["books_raw"], table="books_raw")
    return incremental.stream_silver_books(wh, books, _checkpoint(wh, "silver_books"))


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_fact_sales")
    lines = stream_bronze.file_stream(spark, folder, stream_sales.PURCHASE_LINES_SCHEMA, table="purchase_lines")
    return stream_sales.stream_fact_sales(wh, lines, _fact_dims(wh), _checkpoint(wh, "fact_sales"))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_warehouse(spark, folder, "stream_daily_revenue")
    lines = stream_bronze.file_stream(spark, folder, stream_sales.PURCHASE_LINES_SCHEMA, table="purchase_lines")
    return stream_sales.stream_daily_revenue(lines, f"{wh.root}/streams/sales_lines_once",
                                             wh.path("gold", "daily_book_revenue"), _checkpoint(wh, "daily"))
