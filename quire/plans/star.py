"""Stored dimensions whose keys last, and the sales fact merged from new loads.

Every dimension has an append-only table of keys (``keys/<dimension>``).  A member keeps the key that it got first, whatever
later loads bring, so stored facts go on referring to the same book, author or place; new members are numbered after
the largest key, in the dimension's own order.  All jobs that store dimensions go through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.numbering import dense_keys
from quire.plans import gold, silver
from quire.session import ensure_checkpoint_dir
from quire.sources.tables import Warehouse

# Key and natural-key columns of each dimension, in the order that numbers new members.
DIMENSIONS = {
    "dim_books": ("book_key", ["title", "category", "price"]),
    "dim_authors": ("author_key", ["author_name"]),
    "dim_geo": ("geo_key", ["city", "postal_code"]),
    "dim_products": ("product_key", ["product_name", "category", "price"]),
}
SCHEMAS = {
    "dim_books": "book_key bigint, title string, category string, price decimal(18,2)",
    "dim_authors": "author_key bigint, author_name string",
    "dim_geo": "geo_key bigint, city string, postal_code string",
    "dim_products": "product_key bigint, product_name string, category string, price decimal(18,2)",
    "fact_sales_books": ("book_key bigint, price decimal(18,2), author_key bigint, geo_key bigint, sales_date date, "
                         "quantity bigint, sales_amount decimal(38,2)"),
    "fact_sales_products": "product_key bigint, sales_date date, quantity bigint, price decimal(18,2), sales_amount decimal(38,2)",
    "fact_sales": ("line_id bigint, book_key bigint, author_key bigint, geo_key bigint, sales_date date, quantity bigint, "
                   "price decimal(18,2), sales_amount decimal(38,2)"),
}


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def with_lasting_keys(wh: Warehouse, table: str, members: DataFrame) -> DataFrame:
    """The distinct ``members`` of a dimension with their keys; those met for the first time get the next ones.

    Numbers are stored before they are used.  If another job numbers members at the same time, this one fails
    without a change.
    """
    key, columns = DIMENSIONS[table]
    base = wh.files("keys", table).current()
    known = wh.read("keys", table, SCHEMAS[table], base)
    new = members.join(known, _same(members, known, columns), "left_anti") if base.number else members
    top = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = dense_keys(new.select(columns), [F.col(c).asc_nulls_last() for c in columns], key).withColumn(key, F.col(key) + top)
    if base.number and numbered.isEmpty():
        return members.join(known, _same(members, known, columns)).select(known[key], *[members[c] for c in columns])
    wh.append("keys", table, numbered.select(key, *columns), f"from-{top + 1}", base)
    known = wh.read("keys", table, SCHEMAS[table])
    if not base.number:  # all keys are those of the members
        return known
    return members.join(known, _same(members, known, columns)).select(known[key], *[members[c] for c in columns])


def members_of(table: str, source: DataFrame) -> DataFrame:
    """The distinct members that a silver table gives a dimension."""
    return {"dim_books": gold.book_members, "dim_authors": gold.author_members, "dim_geo": gold.geo_members,
            "dim_products": gold.product_members}[table](source)


def store_dimension(wh: Warehouse, table: str, source: DataFrame) -> DataFrame:
    """Replace a gold dimension by the members that ``source`` (silver rows) has now, under their lasting keys."""
    wh.overwrite("gold", table, with_lasting_keys(wh, table, members_of(table, source)))
    return wh.read("gold", table)


# ------------------------------------------------------------------ merged fact
FACT_DIMENSIONS = ("dim_books", "dim_authors", "dim_geo")


def store_fact_dimensions(wh: Warehouse, bronze: dict[str, DataFrame], key: str, buckets: int) -> dict[str, DataFrame]:
    """The three dimensions of the sales fact from the given bronze rows."""
    partners = silver.silver_partners(bronze["librairies_raw"], key, buckets)
    return {
        "dim_books": store_dimension(wh, "dim_books", silver.silver_books(bronze["books_raw"])),
        "dim_authors": store_dimension(wh, "dim_authors", silver.silver_quotes(bronze["quotes_raw"])),
        "dim_geo": store_dimension(wh, "dim_geo", silver.silver_partners_geo(partners, bronze["geocoding_raw"])),
    }


def _unresolved(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """line_id of fact rows that lack a key, or whose key no dimension member has."""
    for table, dim in dims.items():
        key = DIMENSIONS[table][0]
        fact = fact.join(dim.select(F.col(key).alias(f"_{key}")), F.col(key) == F.col(f"_{key}"), "left")
    return fact.filter(" or ".join(f"_{DIMENSIONS[table][0]} is null" for table in dims)).select("line_id")


def _state(dims: dict[str, DataFrame]) -> list[str]:
    """What the members of the dimensions add up to; equal for equal members."""
    totals = [dim.agg(F.count("*"), F.sum(F.xxhash64(*dim.columns).cast("decimal(20,0)"))).first() for dim in dims.values()]
    return [f"{rows} {total}" for rows, total in totals]


def merge_fact_sales(wh: Warehouse, purchase_lines: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Bring the stored sales fact up to date with ``dims``, the stored dimensions, and with lines that arrived since.

    Lines received before the last merge are read again only if a dimension has changed, and then only those without a
    key for each of their dimensions are looked up anew; parts of the fact without such a change stay as they are.
    The fact changes in one step, which also notes how far the lines have been merged, so a run that was stopped is
    simply run again.
    """
    files = wh.files("gold", "fact_sales")
    version = files.current()
    stored = wh.read("gold", "fact_sales", SCHEMAS["fact_sales"], version)
    state, received = _state(dims), F.unix_micros("received_at")
    upto = purchase_lines.agg(F.max(received)).first()[0]
    fresh = purchase_lines
    if version.notes.get("received") is not None:
        fresh = purchase_lines.filter(received >= version.notes["received"])
    if version.number:
        fresh = fresh.join(stored.select("line_id"), "line_id", "left_anti")
    added = gold.fact_sales(fresh, *dims.values())
    changed = stored.limit(0)
    if version.number and version.notes.get("dimensions") != state:
        again = gold.fact_sales(purchase_lines.join(_unresolved(stored, dims), "line_id", "left_semi"), *dims.values()).alias("now")
        keys = [DIMENSIONS[table][0] for table in dims]
        differs = reduce(lambda a, b: a | b, [~F.col(f"now.{k}").eqNullSafe(F.col(f"before.{k}")) for k in keys])
        changed = again.join(stored.alias("before"), F.col("now.line_id") == F.col("before.line_id")).filter(differs).select("now.*")
    elif version.number and fresh.isEmpty():
        return
    ensure_checkpoint_dir(wh.spark)
    rows = added.unionByName(changed).checkpoint()
    check_keys(rows, dims)
    wh.merge("gold", "fact_sales", "line_id", rows, rows, version, {"received": upto, "dimensions": state})


def check_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Fail if a key of the fact belongs to no member."""
    for table, dim in dims.items():
        key = DIMENSIONS[table][0]
        if not fact.filter(F.col(key).isNotNull()).join(dim, key, "left_anti").isEmpty():
            raise ValueError(f"fact_sales has a {key} that {table} lacks")
