"""Gold star schema: dimensions with dense surrogate keys and the sales facts.

Keys number the distinct members 1..N in ascending natural-key order (text by
code point, NULLs last) with the range-partitioned numbering of
``quire.operators.numbering``, so no step gathers a dimension in one task.
The keys of a dimension built anew move when members change; ``quire.plans.star``
stores dimensions whose keys last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_amount, strip_ws, utc_date
from quire.operators.dedup import drop_copies
from quire.operators.joins import lookup_key
from quire.operators.numbering import dense_keys


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def book_members(silver_books: DataFrame) -> DataFrame:
    return silver_books.select("title", "category", "price").distinct()


def author_members(silver_quotes: DataFrame) -> DataFrame:
    return silver_quotes.filter(F.col("author").isNotNull()).select(F.col("author").alias("author_name")).distinct()


def geo_members(partners_geo: DataFrame) -> DataFrame:
    return partners_geo.filter(F.col("city").isNotNull()).select("city", "postal_code").distinct()


def product_members(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("product_name", "category", "price").distinct()


def dim_books(silver_books: DataFrame) -> DataFrame:
    """Distinct (title, category, price) keyed by ``book_key``."""
    return dense_keys(book_members(silver_books), _asc("title", "category", "price"), "book_key")


def dim_authors(silver_quotes: DataFrame) -> DataFrame:
    """Distinct non-NULL authors as ``author_name`` keyed by ``author_key``."""
    return dense_keys(author_members(silver_quotes), _asc("author_name"), "author_key")


def dim_geo(partners_geo: DataFrame) -> DataFrame:
    """Distinct geocoded (city, postal_code) with a city, keyed by ``geo_key``."""
    return dense_keys(geo_members(partners_geo), _asc("city", "postal_code"), "geo_key")


def dim_products(silver_products: DataFrame) -> DataFrame:
    """Distinct (product_name, category, price) keyed by ``product_key``."""
    return dense_keys(product_members(silver_products), _asc("product_name", "category", "price"), "product_key")


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def fact_sales_books(dim_books: DataFrame, dim_authors: DataFrame, limit: int = 100,
                     as_of: dt.date | str | None = None, dim_geo: DataFrame | None = None) -> DataFrame:
    """The first ``limit`` (book, author) pairs in (book_key, author_key) order,
    quantity 1, dated ``as_of``; ``geo_key`` is NULL without a geography dimension.

    Keys are dense, so pair i is (i div A + 1, i mod A + 1) for A authors: the
    pairs are generated directly from ``limit`` numbers and resolved by
    equi-joins, never by enumerating the product of the dimensions.
    """
    n_authors = dim_authors.select(F.count(F.lit(1))).scalar()
    n_books = dim_books.select(F.count(F.lit(1))).scalar()
    pairs = (dim_books.sparkSession.range(limit)
             .filter(F.col("id") < n_authors * n_books)
             .select((F.floor(F.col("id") / n_authors) + 1).cast("long").alias("book_key"),
                     (F.pmod(F.col("id"), n_authors) + 1).cast("long").alias("author_key")))
    books = dim_books.filter(F.col("book_key") <= limit).select("book_key", "price")
    authors = dim_authors.filter(F.col("author_key") <= limit).select("author_key")
    fact = pairs.join(books, "book_key").join(authors, "author_key")
    if dim_geo is not None:
        # With geography the order is (book, author, geo); only the first
        # ``limit`` geo members can take part in the first ``limit`` triples.
        n_geo = dim_geo.select(F.count(F.lit(1))).scalar()
        triples = (dim_books.sparkSession.range(limit)
                   .filter(F.col("id") < n_authors * n_books * n_geo)
                   .select((F.floor(F.col("id") / (n_authors * n_geo)) + 1).cast("long").alias("book_key"),
                           (F.pmod(F.floor(F.col("id") / n_geo), n_authors) + 1).cast("long").alias("author_key"),
                           (F.pmod(F.col("id"), n_geo) + 1).cast("long").alias("geo_key")))
        geo = dim_geo.filter(F.col("geo_key") <= limit).select("geo_key")
        fact = triples.join(books, "book_key").join(authors, "author_key").join(geo, "geo_key")
    else:
        fact = fact.withColumn("geo_key", F.lit(None).cast("long"))
    return fact.select(
        "book_key", "price", "author_key", "geo_key", _as_of(as_of).alias("sales_date"),
        F.lit(1).cast("long").alias("quantity"), line_amount(F.lit(1), F.col("price")).alias("sales_amount"))


def fact_sales_products(dim_products: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per product member: quantity 2 at the member's price, dated ``as_of``."""
    return dim_products.select(
        "product_key", _as_of(as_of).alias("sales_date"), F.lit(2).cast("long").alias("quantity"), "price",
        line_amount(F.lit(2), F.col("price")).alias("sales_amount"))


def fact_sales(purchase_lines: DataFrame, dim_books: DataFrame, dim_authors: DataFrame,
               dim_geo: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Book sales fact from real sales lines: one row per line, dimension keys
    looked up by natural key (NULL when no member matches).

    Pass ``deduplicate=False`` when the lines are already one per ``line_id``.
    """
    lines = purchase_lines.select(
        "line_id", "book_title", "author_name", "category", "city", "postal_code", "unit_price", "quantity",
        "sold_at")
    if deduplicate:
        lines = drop_copies(lines)
    keyed = lines.select(
        "line_id", strip_ws("book_title").alias("_title"),
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("_category"),
        "author_name", "city", "postal_code", "unit_price", "quantity", "sold_at")
    keyed = lookup_key(keyed, dim_books, [("_title", "title"), ("_category", "category"), ("unit_price", "price")],
                       "book_key")
    keyed = lookup_key(keyed, dim_authors, [("author_name", "author_name")], "author_key")
    keyed = lookup_key(keyed, dim_geo, [("city", "city"), ("postal_code", "postal_code")], "geo_key")
    return keyed.select(
        "line_id", "book_key", "author_key", "geo_key", utc_date("sold_at").alias("sales_date"), "quantity",
        F.col("unit_price").alias("price"), line_amount("quantity", "unit_price").alias("sales_amount"))


def unresolved_sales_lines(purchase_lines: DataFrame, silver_books: DataFrame) -> DataFrame:
    """Sales lines whose title, category and price match no silver book, and so no
    dimension member, and whether the stripped title is known under others.

    Lines that match are dropped first, so only the others are sent on to remove copies.  Lines travel with one title:
    ``_written`` keeps that of the line only where stripping changes it.
    """
    title = strip_ws("book_title")
    lines = purchase_lines.select("line_id", title.alias("_title"), F.when(F.col("book_title") != title, F.col("book_title")).alias("_written"),
                                  "category", "unit_price")
    members = silver_books.select(F.col("title").alias("_t"), F.col("category").alias("_c"), F.col("price").alias("_p")).distinct()
    unresolved = lines.join(members, (F.col("_title") == F.col("_t")) & (F.coalesce("category", F.lit("Unknown")) == F.col("_c"))
                            & (F.col("unit_price") == F.col("_p")), "left_anti")
    # Copies share their line_id: once sent by it, they are removed without a hash table beside the join's sort buffers.
    once = drop_copies(unresolved.repartition("line_id"))
    titles = silver_books.select(F.col("title").alias("_known")).distinct()
    return once.join(titles, F.col("_title") == F.col("_known"), "left").select(
        "line_id", F.coalesce("_written", "_title").alias("book_title"), "category", "unit_price", F.col("_known").isNotNull().alias("title_known"))
