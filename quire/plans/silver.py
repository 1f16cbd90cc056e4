"""Silver jobs: clean, deduplicate and protect bronze tables.

Steps run in a fixed order and the order changes the result: books and
products are deduplicated on their raw text before values are stripped or
lower-cased, so ' A' and 'A' can both survive as 'A', and a title whose first
row is invalid disappears even if a later row is valid.  "First" is the row
with the smallest ``_seq`` (arrival order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import parse_date
from quire.functions.privacy import pseudonym
from quire.functions.text import parse_money, strip_currency, strip_ws
from quire.operators.dedup import first_flags, keep_first
from quire.operators.joins import left_join_suffixed

BOOKS_COLUMNS = ["_seq", "title", "price", "rating", "category", "ingestion_date", "source"]
QUOTES_COLUMNS = ["_seq", "quote", "author", "tags", "ingestion_date"]
PRODUCTS_COLUMNS = ["_seq", "product_name", "price", "description", "category", "ingestion_date", "source"]
PARTNER_COLUMNS = ["_seq", "nom_librairie", "adresse", "code_postal", "ville", "contact_nom", "ca_annuel",
                   "date_partenariat", "specialite", "ingestion_date", "source"]
PERSONAL_COLUMNS = ["contact_email", "contact_telephone"]
GEO_COLUMNS = ["address", "city", "postal_code", "latitude", "longitude", "ingestion_date"]


def book_price(raw_price: str = "price"):
    """Scraped book price as decimal(18,2): currency symbols removed, plain numerals only."""
    return parse_money(strip_currency(raw_price))


def silver_books(books_raw: DataFrame) -> DataFrame:
    """First row per raw title -> title and price present -> price readable ->
    title stripped -> missing category becomes 'Unknown'."""
    return clean_first_books(keep_first(books_raw.select(*BOOKS_COLUMNS), ["title"]))


def clean_first_books(first: DataFrame) -> DataFrame:
    """The steps of ``silver_books`` after keep-first, for rows already first per raw title."""
    present = first.filter(F.col("title").isNotNull() & F.col("price").isNotNull())
    priced = present.withColumn("price", book_price()).filter(F.col("price").isNotNull())
    return priced.select(
        "_seq", strip_ws("title").alias("title"), "price", "rating",
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"), "ingestion_date", "source")


SILVER_BOOKS_SQL = r"""
WITH first AS (
  SELECT * FROM books_raw QUALIFY row_number() OVER (PARTITION BY title ORDER BY _seq) = 1),
priced AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(replace(price, '£', ''), '$', ''), '€', ''),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(replace(replace(price, '£', ''), '$', ''), '€', '') AS DECIMAL(18,2)) END AS p
  FROM first WHERE title IS NOT NULL AND price IS NOT NULL)
SELECT _seq, regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
       p AS price, rating, coalesce(category, 'Unknown') AS category, ingestion_date, source
FROM priced WHERE p IS NOT NULL"""


def book_reason() -> Column:
    """Why silver drops a book row flagged by ``first_flags``: the first reason in silver's step order; NULL if it stays."""
    return (F.when(~F.col("_is_first"), "duplicate_title")
            .when(F.col("title").isNull(), "missing_title")
            .when(F.col("price").isNull(), "missing_price")
            .when(book_price().isNull(), "bad_price"))


def silver_books_rejects(books_raw: DataFrame) -> DataFrame:
    """Bronze book rows that silver drops, with the first reason in silver's step order."""
    flagged = first_flags(books_raw.select("_seq", "title", "price"), ["title"])
    return (flagged.select("_seq", book_reason().alias("reason"), F.col("title").alias("raw_title"),
                           F.col("price").alias("raw_price"))
            .filter(F.col("reason").isNotNull()))


SILVER_BOOKS_REJECTS_SQL = r"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY _seq) = 1 AS is_first FROM books_raw),
r AS (
  SELECT _seq, CASE
      WHEN NOT is_first THEN 'duplicate_title'
      WHEN title IS NULL THEN 'missing_title'
      WHEN price IS NULL THEN 'missing_price'
      WHEN NOT regexp_full_match(replace(replace(replace(price, '£', ''), '$', ''), '€', ''),
                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_price' END AS reason,
    title AS raw_title, price AS raw_price
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL"""


def silver_quotes(quotes_raw: DataFrame) -> DataFrame:
    """First row per exact quote text (NULL quotes form one group), author stripped."""
    first = keep_first(quotes_raw.select(*QUOTES_COLUMNS), ["quote"])
    return first.select("_seq", "quote", strip_ws("author").alias("author"), "tags", "ingestion_date")


SILVER_QUOTES_SQL = r"""
SELECT _seq, quote,
       regexp_replace(author, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS author,
       tags, ingestion_date
FROM quotes_raw QUALIFY row_number() OVER (PARTITION BY quote ORDER BY _seq) = 1"""


def silver_partners(librairies_raw: DataFrame, key: str, buckets: int = 10000) -> DataFrame:
    """Partner rows with personal data protected: e-mail and telephone dropped
    (when present), contact name pseudonymised, partnership date parsed.

    No deduplication.  Columns the workbook adds beyond the known ones pass
    through after them.
    """
    df = librairies_raw.drop(*PERSONAL_COLUMNS)
    rules = {
        "contact_nom": lambda c: pseudonym(c, key, buckets),
        "date_partenariat": parse_date,
    }
    df = df.withColumns({name: rule(F.col(name)) for name, rule in rules.items() if name in df.columns})
    known = [c for c in PARTNER_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in known]
    return df.select(*known, *extra)


def silver_partners_latest(silver_partners: DataFrame) -> DataFrame:
    """The last row to arrive of each partner bookshop, whole; shops go by their name without outer white space."""
    shops = silver_partners.select(*PARTNER_COLUMNS).filter("nom_librairie is not null").withColumn(
        "nom_librairie", strip_ws("nom_librairie"))
    return shops.groupBy("nom_librairie").agg(F.max_by(F.struct("*"), "_seq").alias("last")).select("last.*")


def silver_partners_geo(partners: DataFrame, geocoding_raw: DataFrame) -> DataFrame:
    """Left join of cleaned partners to every bronze geocode with the same
    address (NULL matches NULL).  Repeated geocodes multiply partner rows;
    the clashing ``ingestion_date`` becomes ``ingestion_date_x`` / ``_y``."""
    geo = geocoding_raw.select(*GEO_COLUMNS)
    return left_join_suffixed(partners, geo, "adresse", "address")


def silver_products(ecommerce_raw: DataFrame) -> DataFrame:
    """Name and price present -> first row per raw (name, category, price) ->
    name stripped -> category lower-cased."""
    present = ecommerce_raw.select(*PRODUCTS_COLUMNS).filter(
        F.col("product_name").isNotNull() & F.col("price").isNotNull())
    first = keep_first(present, ["product_name", "category", "price"])
    return first.select("_seq", strip_ws("product_name").alias("product_name"), "price", "description",
                        F.lower("category").alias("category"), "ingestion_date", "source")


SILVER_PRODUCTS_SQL = r"""
SELECT _seq,
       regexp_replace(product_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_name,
       price, description, lower(category) AS category, ingestion_date, source
FROM ecommerce_raw WHERE product_name IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name, category, price ORDER BY _seq) = 1"""
