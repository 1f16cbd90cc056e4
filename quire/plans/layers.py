"""Layer refresh jobs: bronze loads, silver and gold rebuilds, and the run of all three.

Bronze only grows: every load appends its rows with new ``_seq`` values after
the table's largest one, and writes a JSON-lines snapshot of the load.
Silver and gold are rebuilt from the whole history and replace their tables.
A load's rows are written once (the snapshot) and every later step reads
that written copy, which cuts the lineage and fixes the load time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.numbering import global_positions
from quire.plans import extract, gold, silver, star
from quire.sources.tables import BRONZE_SCHEMAS, Warehouse
from quire.sources.workbooks import WORKBOOK_ROWS, extra_cells, unreadable_workbooks, workbook_partner_rows

PARTNER_SOURCE = "partner_workbook"
# Snapshot timestamps keep microseconds so that a load read back is unchanged.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

BOOK_LOAD = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("card_no", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("price", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("ingestion_date", T.TimestampType())])
QUOTE_LOAD = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("card_no", T.IntegerType()),
    T.StructField("quote", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("ingestion_date", T.TimestampType())])
PRODUCT_LOAD = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("card_no", T.IntegerType()),
    T.StructField("product_name", T.StringType()), T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("description", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("ingestion_date", T.TimestampType())])
GEOCODE_LOAD = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("ingestion_date", T.TimestampType())])
PARTNER_LOAD = T.StructType([*WORKBOOK_ROWS.fields, T.StructField("ingestion_date", T.TimestampType()),
                             T.StructField("source", T.StringType())])


def load_time(at: dt.datetime | str | None = None) -> dt.datetime:
    """One load time for all rows of a load: ``at``, or now in UTC."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(at, str):
        return dt.datetime.fromisoformat(at)
    return at


# ------------------------------------------------------------------ bronze sinks
def write_snapshot(wh: Warehouse, name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Replace the snapshot ``<root>/snapshots/<name>/<name>_raw`` by this load's rows as
    JSON lines (NULL fields kept) and return them read back with ``schema``."""
    replace_snapshot(wh, name, rows)
    return read_snapshot(wh, name, schema)


def replace_snapshot(wh: Warehouse, name: str, rows: DataFrame) -> None:
    """Make ``rows``, which may come from the old snapshot, the new one."""
    files = wh.files(f"snapshots/{name}", f"{name}_raw")
    base = files.current()
    files.commit(base, {"load": files.write(rows, "load", "json", ignoreNullFields="false", timestampFormat=SNAPSHOT_TIME_FORMAT)})


def read_snapshot(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """The rows of the last load as its snapshot has them."""
    files = wh.files(f"snapshots/{name}", f"{name}_raw")
    paths = files.paths(files.current())
    if not paths:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).option("timestampFormat", SNAPSHOT_TIME_FORMAT).json(paths)


def append_bronze(wh: Warehouse, table: str, rows: DataFrame, order: list[str], write_id: str) -> None:
    """Append ``rows`` to a bronze table with new ``_seq`` values after its
    largest one, numbered in ``order``, as the part ``write_id`` (a retry of the
    same load replaces it).  Of two loads at the same time, one fails without a change."""
    schema = BRONZE_SCHEMAS[table]
    base_version = wh.files("bronze", table).current()
    current = wh.read("bronze", table, version=base_version).agg(F.max("_seq")).first()[0]
    base = -1 if current is None else int(current)
    numbered = global_positions(rows, [F.col(c).asc() for c in order])
    out = numbered.withColumn("_seq", F.col("_gpos") + F.lit(base + 1))
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    wh.append("bronze", table, out, write_id, base_version)


# ------------------------------------------------------------------ bronze loads
def load_bronze_books(wh: Warehouse, crawl_pages: DataFrame, at=None) -> DataFrame:
    wh.ensure_layers()
    rows = write_snapshot(wh, "books", extract.extract_books(crawl_pages, load_time(at)), BOOK_LOAD)
    append_bronze(wh, "books_raw", rows, ["fetch_id", "card_no"], write_id=_load_id("books", at))
    return rows


def load_bronze_quotes(wh: Warehouse, crawl_pages: DataFrame, at=None) -> DataFrame:
    wh.ensure_layers()
    rows = write_snapshot(wh, "quotes", extract.extract_quotes(crawl_pages, load_time(at)), QUOTE_LOAD)
    append_bronze(wh, "quotes_raw", rows, ["fetch_id", "card_no"], write_id=_load_id("quotes", at))
    return rows


def load_bronze_products(wh: Warehouse, crawl_pages: DataFrame, at=None) -> DataFrame:
    """Accepted product cards go to bronze; rejected ones to ``quarantine/product_cards``."""
    wh.ensure_layers()
    rows = write_snapshot(wh, "products", extract.extract_products(crawl_pages, load_time(at)), PRODUCT_LOAD)
    append_bronze(wh, "ecommerce_raw", rows, ["fetch_id", "card_no"], write_id=_load_id("products", at))
    wh.overwrite("quarantine", "product_cards", extract.reject_product_cards(crawl_pages))
    return rows


def load_bronze_geocodes(wh: Warehouse, geocoder_replies: DataFrame, at=None) -> DataFrame:
    """Loadable replies go to bronze; the others to ``quarantine/geocoder_replies``."""
    wh.ensure_layers()
    rows = write_snapshot(wh, "geocodes", extract.extract_geocodes(geocoder_replies, load_time(at)), GEOCODE_LOAD)
    append_bronze(wh, "geocoding_raw", rows, ["request_id"], write_id=_load_id("geocodes", at))
    wh.overwrite("quarantine", "geocoder_replies", extract.reject_geocoder_replies(geocoder_replies))
    return rows


def load_bronze_partners(wh: Warehouse, partner_workbooks: DataFrame, at=None) -> DataFrame:
    """First-sheet rows of every workbook, parsed in parallel, stamped and appended; unreadable files go to
    ``quarantine/partner_workbooks``."""
    wh.ensure_layers()
    parsed = workbook_partner_rows(partner_workbooks).select(
        "*", F.lit(f"{load_time(at)}Z").cast("timestamp").alias("ingestion_date"), F.lit(PARTNER_SOURCE).alias("source"))
    rows = write_snapshot(wh, "partners", parsed, PARTNER_LOAD)
    append_bronze(wh, "librairies_raw", rows, ["file_id", "row_no"], write_id=_load_id("partners", at))
    wh.overwrite("quarantine", "partner_workbooks", unreadable_workbooks(partner_workbooks))
    return rows


def load_bronze_partner_extras(wh: Warehouse, partner_workbooks: DataFrame, at=None) -> DataFrame:
    """Append what workbooks hold in columns beyond the known ones to ``bronze/partner_extras``, one row for each cell.

    Unreadable files go to ``quarantine/partner_workbooks``; all others are loaded.
    """
    stamped = extra_cells(partner_workbooks).select(
        "*", F.lit(f"{load_time(at)}Z").cast("timestamp").alias("ingestion_date"), F.lit(PARTNER_SOURCE).alias("source"))
    path = wh.append("bronze", "partner_extras", stamped, _load_id("partner-extras", at))
    wh.overwrite("quarantine", "partner_workbooks", unreadable_workbooks(partner_workbooks))
    return wh.spark.read.parquet(path).drop("ingestion_date", "source")


def _load_id(source: str, at) -> str:
    return f"load-{source}-{load_time(at).strftime('%Y%m%dT%H%M%S%f')}"


def load_bronze_all(wh: Warehouse, crawl_pages: DataFrame, geocoder_replies: DataFrame,
                    partner_workbooks: DataFrame, at=None) -> DataFrame:
    """All five bronze loads with one load time per source; one row per source
    with the number of rows it appended (0 when it yields nothing)."""
    when = load_time(at)
    counts = [
        ("books", load_bronze_books(wh, crawl_pages, when).count()),
        ("quotes", load_bronze_quotes(wh, crawl_pages, when).count()),
        ("products", load_bronze_products(wh, crawl_pages, when).count()),
        ("geocodes", load_bronze_geocodes(wh, geocoder_replies, when).count()),
        ("partners", load_bronze_partners(wh, partner_workbooks, when).count()),
    ]
    return wh.spark.createDataFrame(counts, "source string, appended_rows bigint")


def ensure_layer_tables(wh: Warehouse) -> DataFrame:
    """Create the layers and the five bronze tables when absent; report each table."""
    created = set(wh.ensure_layers())
    rows = [("bronze", t, f"bronze.{t}" in created) for t in BRONZE_SCHEMAS]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, created boolean")


# ------------------------------------------------------------------ silver
@dataclass
class SilverConfig:
    pseudonym_key: str
    buckets: int = 10000


def refresh_silver(wh: Warehouse, cfg: SilverConfig) -> DataFrame:
    """Rebuild the five silver tables from all bronze rows; one row per table with its size.

    ``librairies_geo`` is built from the ``librairies_clean`` just written.
    """
    b = partial(wh.read, "bronze")
    sizes = []
    wh.overwrite("silver", "books", silver.silver_books(b("books_raw")))
    sizes.append(("books", wh.count_rows("silver", "books")))
    wh.overwrite("silver", "quotes", silver.silver_quotes(b("quotes_raw")))
    sizes.append(("quotes", wh.count_rows("silver", "quotes")))
    wh.overwrite("silver", "librairies_clean", silver.silver_partners(b("librairies_raw"), cfg.pseudonym_key, cfg.buckets))
    sizes.append(("librairies_clean", wh.count_rows("silver", "librairies_clean")))
    wh.overwrite("silver", "librairies_geo",
                 silver.silver_partners_geo(wh.read("silver", "librairies_clean"), b("geocoding_raw")))
    sizes.append(("librairies_geo", wh.count_rows("silver", "librairies_geo")))
    wh.overwrite("silver", "products_clean", silver.silver_products(b("ecommerce_raw")))
    sizes.append(("products_clean", wh.count_rows("silver", "products_clean")))
    return wh.spark.createDataFrame(sizes, "table_name string, row_count bigint")


# ------------------------------------------------------------------ gold
def _usable(wh: Warehouse, layer: str, table: str) -> bool:
    return wh.exists(layer, table) and not wh.read(layer, table).isEmpty()


def refresh_gold(wh: Warehouse, purchase_lines: DataFrame | None, as_of=None) -> DataFrame:
    """Rebuild dimensions, then facts from the dimensions as written.

    Members keep the keys of earlier runs.  A table whose input is empty or
    missing is skipped and keeps any older contents; it is reported with
    ``skipped`` true and a NULL ``row_count``.
    """
    report = []

    def build(table: str, ready: bool, write) -> None:
        if ready:
            write(table)
        report.append((table, wh.count_rows("gold", table) if ready else None, not ready))

    g = lambda table: wh.read("gold", table, star.SCHEMAS[table])
    for table, source in (("dim_books", "books"), ("dim_authors", "quotes"), ("dim_geo", "librairies_geo"), ("dim_products", "products_clean")):
        build(table, _usable(wh, "silver", source), lambda t: star.store_dimension(wh, t, wh.read("silver", source)))
    build("fact_sales_books", _usable(wh, "gold", "dim_books") and _usable(wh, "gold", "dim_authors"),
          lambda t: wh.overwrite("gold", t, gold.fact_sales_books(g("dim_books"), g("dim_authors"), as_of=as_of)))
    build("fact_sales_products", _usable(wh, "gold", "dim_products"),
          lambda t: wh.overwrite("gold", t, gold.fact_sales_products(g("dim_products"), as_of=as_of)))
    build("fact_sales", purchase_lines is not None and not purchase_lines.isEmpty(),
          lambda t: wh.overwrite("gold", t, gold.fact_sales(purchase_lines, g("dim_books"), g("dim_authors"), g("dim_geo"))))
    return wh.spark.createDataFrame(report, "table_name string, row_count bigint, skipped boolean")


# ------------------------------------------------------------------ all layers
def run_all_layers(wh: Warehouse, crawl_pages: DataFrame, geocoder_replies: DataFrame,
                   partner_workbooks: DataFrame, purchase_lines: DataFrame, cfg: SilverConfig,
                   at=None, as_of=None, steps: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """Bronze loads, then the silver rebuild over all bronze rows, then gold.

    Each step starts only after the previous one succeeded; an exception
    stops the run and leaves the tables already written in place.
    """
    spark: SparkSession = wh.spark
    parts = []
    if "bronze" in steps:
        b = load_bronze_all(wh, crawl_pages, geocoder_replies, partner_workbooks, at)
        parts.append(b.select(F.lit("bronze").alias("step"), F.col("source").alias("table_name"),
                              F.col("appended_rows").alias("row_count")))
    if "silver" in steps:
        s = refresh_silver(wh, cfg)
        parts.append(s.select(F.lit("silver").alias("step"), "table_name", "row_count"))
    if "gold" in steps:
        g = refresh_gold(wh, purchase_lines, as_of)
        parts.append(g.select(F.lit("gold").alias("step"), "table_name", "row_count"))
    rows = [tuple(r) for p in parts for r in p.collect()]
    return spark.createDataFrame(rows, "step string, table_name string, row_count bigint")
