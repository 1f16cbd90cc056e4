"""What the catalogue charged and what customers bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import comparable, strip_ws
from quire.plans.silver import book_price


def book_price_history(books_raw: DataFrame) -> DataFrame:
    """One row per title and period of an unchanged price, over all loads.

    A title's price in a load is that of its last row there.  Loads without the title change nothing.  ``valid_to`` is
    NULL for the price in force; ``loads`` counts the loads that showed the price in its period.
    """
    rows = books_raw.select(strip_ws("title").alias("title"), book_price().alias("price"), "ingestion_date", "_seq")
    loads = (rows.filter("title is not null and price is not null")
             .groupBy("title", "ingestion_date").agg(F.max_by("price", "_seq").alias("price")))
    by_load = Window.partitionBy("title").orderBy("ingestion_date")
    changed = F.coalesce(F.col("price") != F.lag("price").over(by_load), F.lit(True))
    versions = (loads.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_load))
                .groupBy("title", "version")
                .agg(F.min("ingestion_date").alias("valid_from"), F.first("price").alias("price"), F.count("*").alias("loads")))
    until = F.lead("valid_from").over(Window.partitionBy("title").orderBy("valid_from"))
    return versions.select("title", "valid_from", until.alias("valid_to"), "price", "loads")


def sales_vs_list_price(purchase_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each sales line once, with the catalogue price in force when it was sold and the difference to it.

    A title has few prices, so the join looks through all of them and keeps at most one for each line.
    """
    lines = purchase_lines.select("line_id", strip_ws("book_title").alias("title"), "sold_at", "unit_price").distinct()
    prices = history.select(F.col("title").alias("_title"), "valid_from", "valid_to", F.col("price").alias("list_price"))
    in_force = ((F.col("title") == F.col("_title")) & (F.col("valid_from") <= F.col("sold_at"))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sold_at"))))
    return lines.join(prices, in_force, "left").select(
        "line_id", "title", "sold_at", "unit_price", "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("decimal(19,2)").alias("price_gap"))


def books_bought_together(purchase_lines: DataFrame) -> DataFrame:
    """Pairs of titles on the same receipt, with the receipts of both and of each, returns left out.

    ``lift`` above 1 means that they are bought together more often than by chance.  Sales lines are gathered to receipts
    once; lines without a receipt count as one more receipt of their titles, but give no pairs.
    """
    sold = purchase_lines.filter("quantity > 0").select("receipt_id", strip_ws("book_title").alias("title"))
    receipts = sold.groupBy("receipt_id").agg(F.sort_array(F.collect_set("title")).alias("titles"))
    # Not a filter, which would reach down to the sales lines and make Spark gather them again for the pairs.
    held = F.when(F.col("receipt_id").isNotNull(), F.col("titles"))
    later = F.slice("titles", F.col("place") + 2, F.size("titles"))  # slice counts from 1, place from 0
    pairs = (receipts.select("titles", F.posexplode(held).alias("place", "title_a")).select("title_a", F.explode(later).alias("title_b"))
             .groupBy("title_a", "title_b").agg(F.count("*").alias("receipts")))
    each = receipts.select(F.explode("titles").alias("title")).groupBy("title").agg(F.count("*").alias("n"))
    a, b = (each.select(F.col("title").alias(f"title_{x}"), F.col("n").alias(f"receipts_{x}")) for x in "ab")
    every = receipts.select(F.count("receipt_id")).scalar()
    lift = F.col("receipts").cast("double") * every / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.join(a, "title_a").join(b, "title_b").select(
        "title_a", "title_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))


def match_unresolved_sales(unresolved: DataFrame, dim_books: DataFrame) -> DataFrame:
    """The most likely book of each sales line that resolves to none: one of the same title, by category, then price.

    ``unresolved`` has line_id, book_title, category and unit_price.  Titles are compared without regard to case and white
    space.  Lines alike in title, category and price get the same book, so each such combination is looked up once.
    Combinations without a title or a candidate are kept until the end: a filter on them would reach down into
    ``unresolved``, which Spark would then work out twice, with and without the filter.
    """
    wanted = unresolved.select("line_id", comparable("book_title").alias("name"), F.coalesce("category", F.lit("Unknown")).alias("wanted"), "unit_price")
    members = dim_books.select(comparable("title").alias("name"), F.struct("book_key", "title", "category", "price").alias("book"))
    distance = F.coalesce(F.abs(F.col("unit_price") - F.col("book.price")), F.lit(0))
    order = F.struct(~F.col("book.category").eqNullSafe(F.col("wanted")), distance, F.col("book.book_key"))
    best = (wanted.select("name", "wanted", "unit_price").distinct().join(members, "name", "left")
            .groupBy("name", "wanted", "unit_price").agg(F.min_by("book", order).alias("book"))
            .select(F.col("name").alias("_name"), F.col("wanted").alias("_wanted"), F.col("unit_price").alias("_price"), "book"))
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("wanted").eqNullSafe(F.col("_wanted")) & F.col("unit_price").eqNullSafe(F.col("_price"))
    return wanted.join(best, same, "left").select("line_id", "book.*", (F.col("unit_price") - F.col("book.price")).cast("decimal(19,2)").alias("price_gap"))
