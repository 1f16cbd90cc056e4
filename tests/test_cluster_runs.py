"""Jobs that protect or join partner data, run as on a cluster where no pseudonymisation key is set."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from quire import jobs
from quire.sources.tables import BRONZE_SCHEMAS
from quire.streaming.bronze import CRAWL_PAGES_SCHEMA, GEOCODER_REPLIES_SCHEMA
from quire.streaming.sales import PURCHASE_LINES_SCHEMA
from test_jobs_state import _xlsx

DAY = dt.datetime(2024, 5, 1, 12)
JOBS = [
    "dim_authors",
    "dim_geo",
    "dim_books",
    "fact_sales",
    "dim_products",
    "fact_sales_books",
    "fact_sales_products",
    "gold_sql_reports",
    "geocoder_worklist",
    "match_unresolved_sales",
    "merge_fact_sales",
    "partner_locations",
    "partners_by_start_year",
    "privacy_leak_check",
    "pseudonym_collisions",
    "refresh_gold",
    "refresh_silver",
    "silver_partners",
    "silver_partners_geo",
    "run_all_layers",
    "silver_partners_latest",
    "stream_fact_sales",
]


@pytest.fixture(scope="module")
def shop_folder(spark):
    """One made-up row in each table; the book, its author and the shop's town are those of the sale."""
    path = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
    price = Decimal("9.50")
    rows = {
        "books_raw": (0, "Alpha", "£9.50", "One", "Books", DAY, "s"),
        "quotes_raw": (0, "So it is.", "Ann", "life", DAY),
        "ecommerce_raw": (0, "Pad", price, "A pad", "Tablets", DAY, "s"),
        "geocoding_raw": (0, "1 rue A", "Lyon", "69001", 45.7, 4.8, DAY),
        "librairies_raw": (0, "Librairie A", "1 rue A", "69001", "Lyon", "Zoé Test", "zoe@example.org", "0100000000", 5.0, "2020-02-03", "BD", DAY, "s"),
    }
    tables = {name: (row, BRONZE_SCHEMAS[name]) for name, row in rows.items()} | {
        "crawl_pages": ((1, 1, "quotes", 1, "u", 200, DAY, '<div class="quote"><span class="text">Q</span></div>'), CRAWL_PAGES_SCHEMA),
        "geocoder_replies": ((1, "2 rue B", DAY, 500, None), GEOCODER_REPLIES_SCHEMA),
        "partner_workbooks": ((1, "a.xlsx", _xlsx([["nom_librairie"], ["Librairie B"]]), DAY), "file_id long, file_name string, content binary, received_at timestamp"),
    }
    sale = {"line_id": 1, "receipt_id": 1, "book_title": "Alpha", "author_name": "Ann", "category": "Books", "city": "Lyon", "postal_code": "69001",
            "unit_price": price, "quantity": 2, "sold_at": DAY, "received_at": DAY}
    tables["purchase_lines"] = tuple(sale.get(name) for name in PURCHASE_LINES_SCHEMA.names), PURCHASE_LINES_SCHEMA
    for name, (row, schema) in tables.items():
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


@pytest.mark.parametrize("job", JOBS)
def test_runs_without_a_key(cluster, shop_folder, job):
    found = getattr(jobs, job)(cluster, shop_folder)
    assert isinstance(found, DataFrame)
    found.collect()


def test_key_of_a_cluster(cluster):
    key = jobs.pseudonym_key(cluster)
    assert key == jobs.pseudonym_key(cluster) != jobs.DEV_PSEUDONYM_KEY and len(key) == 64
    cluster.conf.set("spark.quire.warehouse.dir", "/tmp/kept")
    try:
        with pytest.raises(ValueError):
            jobs.pseudonym_key(cluster)
    finally:
        cluster.conf.unset("spark.quire.warehouse.dir")
