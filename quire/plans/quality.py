"""Data-quality and catalogue reports over bronze and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import parse_date
from quire.functions.privacy import pseudonym
from quire.functions.text import money_sum, strip_ws
from quire.operators.dedup import first_flags
from quire.plans.silver import book_price, book_reason
from quire.sources.tables import BRONZE_NATURAL_KEYS, Warehouse


# ------------------------------------------------------------------ bronze loads
def load_audit(table_name: str, bronze: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and repeated rows per load (ingestion_date) of one bronze table.

    A row is repeated when its natural key (NULL equal to NULL) occurred in an
    earlier row.  repeated = rows - keys first seen in the load; the first
    sighting of each key is found with a partially aggregated ``min_by``, so
    hot keys never gather in one task.
    """
    rows = bronze.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("row_count"))
    first_load = (bronze.groupBy(*keys)
                  .agg(F.min_by("ingestion_date", "_seq").alias("ingestion_date"))
                  .groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("_new")))
    out = rows.join(first_load, "ingestion_date", "left")
    return out.select(F.lit(table_name).alias("table_name"), "ingestion_date", "row_count",
                      (F.col("row_count") - F.coalesce(F.col("_new"), F.lit(0))).alias("repeated"))


def bronze_load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``load_audit`` of every bronze table, stacked."""
    parts = [load_audit(name, df, BRONZE_NATURAL_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


BRONZE_LOAD_AUDIT_SQL = """
SELECT 'books_raw' AS table_name, ingestion_date, count(*) AS row_count,
       count(*) FILTER (WHERE rn > 1) AS repeated
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY _seq) AS rn FROM books_raw) GROUP BY ALL
UNION ALL
SELECT 'quotes_raw', ingestion_date, count(*), count(*) FILTER (WHERE rn > 1)
FROM (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY _seq) AS rn FROM quotes_raw) GROUP BY ALL
UNION ALL
SELECT 'ecommerce_raw', ingestion_date, count(*), count(*) FILTER (WHERE rn > 1)
FROM (SELECT *, row_number() OVER (PARTITION BY product_name, category, price ORDER BY _seq) AS rn
      FROM ecommerce_raw) GROUP BY ALL
UNION ALL
SELECT 'geocoding_raw', ingestion_date, count(*), count(*) FILTER (WHERE rn > 1)
FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY _seq) AS rn FROM geocoding_raw) GROUP BY ALL
UNION ALL
SELECT 'librairies_raw', ingestion_date, count(*), count(*) FILTER (WHERE rn > 1)
FROM (SELECT *, row_number() OVER (PARTITION BY nom_librairie ORDER BY _seq) AS rn FROM librairies_raw)
GROUP BY ALL"""


def book_price_conflicts(books_raw: DataFrame) -> DataFrame:
    """Stripped titles scraped at two or more readable prices across all loads."""
    priced = (books_raw.filter(F.col("title").isNotNull())
              .select("_seq", strip_ws("title").alias("title"), book_price().alias("price"))
              .filter(F.col("price").isNotNull()))
    per_title = priced.groupBy("title").agg(
        F.countDistinct("price").alias("prices"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.min_by("price", "_seq").alias("first_price"))
    return per_title.filter(F.col("prices") >= 2)


BOOK_PRICE_CONFLICTS_SQL = r"""
WITH p AS (
  SELECT _seq,
         regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
         replace(replace(replace(price, '£', ''), '$', ''), '€', '') AS p
  FROM books_raw WHERE title IS NOT NULL),
q AS (SELECT _seq, title, CAST(p AS DECIMAL(18,2)) AS price FROM p
      WHERE regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT title, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price,
       arg_min(price, _seq) AS first_price
FROM q GROUP BY title HAVING count(DISTINCT price) >= 2"""


# ------------------------------------------------------------------ partners
def geocode_coverage_by_city(librairies_raw: DataFrame, geocoding_raw: DataFrame) -> DataFrame:
    """Share of partner rows per town whose address has at least one geocode."""
    addresses = geocoding_raw.filter(F.col("address").isNotNull()).select(F.col("address").alias("_a")).distinct()
    joined = librairies_raw.select("ville", "adresse").join(
        addresses, F.col("adresse") == F.col("_a"), "left")
    per_town = joined.groupBy("ville").agg(
        F.count(F.lit(1)).alias("partners"), F.count("_a").alias("matched"))
    return per_town.withColumn("coverage", F.col("matched") / F.col("partners"))


GEOCODE_COVERAGE_BY_CITY_SQL = """
WITH a AS (SELECT DISTINCT address FROM geocoding_raw WHERE address IS NOT NULL)
SELECT ville, count(*) AS partners, count(a.address) AS matched, count(a.address) / count(*) AS coverage
FROM librairies_raw l LEFT JOIN a ON l.adresse = a.address GROUP BY ville"""


def partner_geo_fanout(librairies_raw: DataFrame, geocoding_raw: DataFrame) -> DataFrame:
    """Partner rows that the address enrichment multiplies (two or more geocodes)."""
    per_address = geocoding_raw.groupBy("address").agg(
        F.count(F.lit(1)).alias("matches"),
        F.countDistinct(F.struct("city", "postal_code")).alias("distinct_places"))
    multi = per_address.filter(F.col("matches") >= 2)
    joined = librairies_raw.select("_seq", "adresse").join(
        multi, F.col("adresse").eqNullSafe(F.col("address")))
    return joined.select("_seq", "adresse", "matches", "distinct_places")


PARTNER_GEO_FANOUT_SQL = """
WITH g AS (SELECT address, count(*) AS matches, count(DISTINCT (city, postal_code)) AS distinct_places
           FROM geocoding_raw GROUP BY address)
SELECT l._seq, l.adresse, g.matches, g.distinct_places
FROM librairies_raw l JOIN g ON l.adresse IS NOT DISTINCT FROM g.address WHERE g.matches >= 2"""


def privacy_leak_check(librairies_raw: DataFrame, silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Silver partner columns holding a clear contact name, e-mail or telephone.

    Text columns of every silver table are unpivoted to (table, column, value)
    and matched against the distinct clear values of bronze; a compliant
    silver layer gives no rows.
    """
    personal = [c for c in ("contact_nom", "contact_email", "contact_telephone") if c in librairies_raw.columns]
    clear = reduce(DataFrame.union, [librairies_raw.select(F.col(c).alias("_v")) for c in personal])
    clear = clear.filter(F.col("_v").isNotNull()).distinct()
    cells = []
    for table, df in silver_tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])).alias("_c"))
        cells.append(stacked.select(F.lit(table).alias("table_name"), "_c.column_name", "_c.value"))
    values = reduce(DataFrame.unionByName, cells).filter(F.col("value").isNotNull())
    leaks = values.join(clear, F.col("value") == F.col("_v"), "left_semi")
    return (leaks.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("leaked_rows"))
            .filter(F.col("leaked_rows") > 0))


def pseudonym_collisions(librairies_raw: DataFrame, key: str, buckets: int = 10000) -> DataFrame:
    """Pseudonyms that two or more distinct contact names receive."""
    names = librairies_raw.filter(F.col("contact_nom").isNotNull()).select("contact_nom").distinct()
    per = names.groupBy(pseudonym("contact_nom", key, buckets).alias("pseudonym")).agg(
        F.count(F.lit(1)).alias("names"))
    return per.filter(F.col("names") >= 2)


def partners_by_start_year(silver_partners: DataFrame) -> DataFrame:
    """Distinct shops and their revenue per partnership start year.

    Revenue counts one row per (shop, year): the shop's earliest row that year.
    """
    rows = silver_partners.select(
        F.year("date_partenariat").alias("start_year"), strip_ws("nom_librairie").alias("shop"),
        "ca_annuel", "_seq")
    per_shop = rows.groupBy("start_year", "shop").agg(F.min_by("ca_annuel", "_seq").alias("ca"))
    return per_shop.groupBy("start_year").agg(
        F.count("shop").alias("shops"),
        F.sum(F.when(F.col("shop").isNotNull(), F.col("ca"))).alias("revenue"))


def partner_revenue_vs_sales(librairies_raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Declared annual revenue of each partner shop beside its recorded book sales.

    ``sales`` is the deduplicated sales lines with an ``amount`` column.
    """
    shops = (librairies_raw.select(strip_ws("nom_librairie").alias("shop"), "ca_annuel", "_seq")
             .filter(F.col("shop").isNotNull()))
    declared = shops.groupBy("shop").agg(
        F.max_by(F.col("ca_annuel"), F.when(F.col("ca_annuel").isNotNull(), F.col("_seq"))).alias("declared_revenue"))
    sold = (sales.select(strip_ws("shop_name").alias("shop"), "amount").filter(F.col("shop").isNotNull())
            .groupBy("shop").agg(money_sum("amount").alias("sales_revenue")))
    return declared.join(sold, "shop", "left").select("shop", "declared_revenue", "sales_revenue")


# ------------------------------------------------------------------ catalogue
def _tag_array(tags: str = "tags"):
    return F.filter(F.split(F.col(tags), ","), lambda t: t != "")


def quote_tag_counts(silver_quotes: DataFrame) -> DataFrame:
    """Number of silver quotes carrying each tag (a quote counts once per tag)."""
    tags = silver_quotes.select(F.explode(F.array_distinct(_tag_array())).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("quotes"))


def quotes_per_author(silver_quotes: DataFrame) -> DataFrame:
    """Quotes and distinct tags per named author."""
    named = silver_quotes.filter(F.col("author").isNotNull())
    quotes = named.groupBy("author").agg(F.count("quote").alias("quotes"))
    tags = (named.select("author", F.explode(_tag_array()).alias("tag")).distinct()
            .groupBy("author").agg(F.count(F.lit(1)).alias("tags")))
    return (quotes.join(tags, "author", "left")
            .select("author", "quotes", F.coalesce(F.col("tags"), F.lit(0)).cast("long").alias("tags")))


def product_price_by_category(silver_products: DataFrame) -> DataFrame:
    """Products, rows and price range and mean per (lower-cased) category."""
    return silver_products.groupBy("category").agg(
        F.countDistinct("product_name").alias("products"), F.count(F.lit(1)).alias("silver_rows"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"))


# ------------------------------------------------------------------ silver refresh
def dropped_rows(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    """For each silver table the bronze table behind it and the bronze rows that it loses, whole, with the reason."""
    books, quotes, products = (wh.read("bronze", table) for table in ("books_raw", "quotes_raw", "ecommerce_raw"))
    missing = F.when(F.col("product_name").isNull(), "missing_name").when(F.col("price").isNull(), "missing_price")
    valid = first_flags(products.filter(missing.isNull()), ["product_name", "category", "price"])
    repeated = valid.filter("not _is_first").drop("_is_first").withColumn("reason", F.lit("duplicate_product"))
    lost = {
        "books": ("books_raw", first_flags(books, ["title"]).withColumn("reason", book_reason()).drop("_is_first")),
        "quotes": ("quotes_raw", first_flags(quotes, ["quote"]).withColumn("reason", F.when(~F.col("_is_first"), "duplicate_quote")).drop("_is_first")),
        "products_clean": ("ecommerce_raw", products.withColumn("reason", missing).filter("reason is not null").unionByName(repeated)),
    }
    return {table: (source, rows.filter("reason is not null")) for table, (source, rows) in lost.items()}


def silver_quality_report(wh: Warehouse) -> DataFrame:
    """What became of the bronze rows of each silver table: table_name, outcome, row_count and share of the bronze rows.

    Dropped rows are written to ``quarantine/silver_<table>`` with their reason and counted there; all others are kept.
    """
    counts = []
    for table, (source, rows) in dropped_rows(wh).items():
        wh.overwrite("quarantine", f"silver_{table}", rows)
        reasons = [tuple(r) for r in wh.read("quarantine", f"silver_{table}").groupBy("reason").count().collect()]
        total = wh.count_rows("bronze", source)
        counts += [(table, *found, total) for found in [("kept", total - sum(n for _, n in reasons)), *reasons]]
    dates = wh.read("bronze", "librairies_raw").select("date_partenariat")
    total, undated = dates.agg(F.count("*"), F.count_if(F.col("date_partenariat").isNotNull() & parse_date("date_partenariat").isNull())).first()
    counts += [("librairies_clean", "kept", total - undated, total), ("librairies_clean", "kept_without_date", undated, total)]
    rows = [(table, outcome, n, n / total) for table, outcome, n, total in counts if n]
    return wh.spark.createDataFrame(rows, "table_name string, outcome string, row_count bigint, share double")
