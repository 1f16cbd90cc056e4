"""Reports over real book sales lines (``purchase_lines``).

A sales line can be delivered twice; copies are identical rows sharing a
``line_id``, so every report first keeps one row per ``line_id``.  That
deduplication is the one full shuffle of the sales table; the reports then
aggregate with map-side combining, so a hot title or author only ever ships
partial sums.

Each report has a DuckDB statement (``*_SQL``) over the same tables that states
its result independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_amount, money_sum, strip_ws, utc_date
from quire.operators.dedup import drop_copies
from quire.operators.numbering import global_rank
from quire.operators.topk import top_k_per_group

# DuckDB expressions shared by the statements below: Unicode white-space strip
# (as Python's str.strip) and the UTC calendar date of a timestamp.
DUCK_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DUCK_SALES = f"""
WITH sales AS (
  SELECT DISTINCT ON (line_id) *,
         regexp_replace(book_title, '^{DUCK_WS}+|{DUCK_WS}+$', '', 'g') AS title,
         coalesce(category, 'Unknown') AS cat,
         CAST(quantity AS DECIMAL(20,0)) * unit_price AS amount,
         CAST(timezone('UTC', sold_at) AS DATE) AS sales_date
  FROM purchase_lines
)"""


def sales_lines(purchase_lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``line_id`` with the listed sales columns and what derives from them: stripped ``title``,
    ``category_or_unknown``, ``amount`` and UTC ``sales_date``.

    Copies of a line are found over all columns kept here, so callers list exactly those they use: only these
    are read and shuffled.
    """
    lines = drop_copies(purchase_lines.select("line_id", *columns))
    derived = {
        "title": (["book_title"], lambda: strip_ws("book_title")),
        "category_or_unknown": (["category"], lambda: F.coalesce(F.col("category"), F.lit("Unknown"))),
        "amount": (["quantity", "unit_price"], lambda: line_amount("quantity", "unit_price")),
        "sales_date": (["sold_at"], lambda: utc_date("sold_at")),
    }
    return lines.withColumns({name: make() for name, (used, make) in derived.items() if set(used) <= set(columns)})


# --------------------------------------------------------------------------- daily
def daily_book_revenue(purchase_lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per UTC sale day; late arrival does not move a line."""
    s = sales_lines(purchase_lines, ["quantity", "unit_price", "sold_at"])
    return (s.groupBy("sales_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 money_sum("amount").alias("revenue")))


DAILY_BOOK_REVENUE_SQL = DUCK_SALES + """
SELECT sales_date, count(*) AS lines, sum(quantity) AS quantity, sum(amount) AS revenue
FROM sales GROUP BY sales_date"""


def monthly_revenue_by_category(purchase_lines: DataFrame) -> DataFrame:
    """Quantity and revenue per first-of-month and category (NULL read as 'Unknown')."""
    s = sales_lines(purchase_lines, ["category", "quantity", "unit_price", "sold_at"])
    return (s.groupBy(F.trunc("sales_date", "month").alias("sales_month"),
                      F.col("category_or_unknown").alias("category"))
            .agg(F.sum("quantity").alias("quantity"), money_sum("amount").alias("revenue")))


MONTHLY_REVENUE_BY_CATEGORY_SQL = DUCK_SALES + """
SELECT date_trunc('month', sales_date)::DATE AS sales_month, cat AS category,
       sum(quantity) AS quantity, sum(amount) AS revenue
FROM sales GROUP BY 1, 2"""


def revenue_by_city(purchase_lines: DataFrame) -> DataFrame:
    """Shops, quantity and revenue per (city, postal_code) of the selling shop."""
    s = sales_lines(purchase_lines, ["city", "postal_code", "shop_name", "quantity", "unit_price"])
    return (s.groupBy("city", "postal_code")
            .agg(F.countDistinct("shop_name").alias("shops"), F.sum("quantity").alias("quantity"),
                 money_sum("amount").alias("revenue")))


REVENUE_BY_CITY_SQL = DUCK_SALES + """
SELECT city, postal_code, count(DISTINCT shop_name) AS shops, sum(quantity) AS quantity,
       sum(amount) AS revenue
FROM sales GROUP BY city, postal_code"""


def author_sales_rank(purchase_lines: DataFrame) -> DataFrame:
    """Titles, revenue and revenue rank (ties share, gaps follow) per named author."""
    s = sales_lines(purchase_lines, ["author_name", "book_title", "quantity", "unit_price"]).filter(F.col("author_name").isNotNull())
    per_author = (s.groupBy("author_name")
                  .agg(F.countDistinct("title").alias("titles"), money_sum("amount").alias("revenue")))
    ranked = global_rank(per_author, "revenue", "sales_rank", tiebreak=[F.col("author_name").asc()])
    return ranked.select("author_name", "titles", "revenue", "sales_rank")


AUTHOR_SALES_RANK_SQL = DUCK_SALES + """,
per_author AS (
  SELECT author_name, count(DISTINCT title) AS titles, sum(amount) AS revenue
  FROM sales WHERE author_name IS NOT NULL GROUP BY author_name)
SELECT author_name, titles, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM per_author"""


def top_books_per_category(purchase_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` titles with the highest revenue in each category, placed 1..k."""
    s = sales_lines(purchase_lines, ["category", "book_title", "quantity", "unit_price"])
    per_title = (s.groupBy(F.col("category_or_unknown").alias("category"), "title")
                 .agg(money_sum("amount").alias("revenue")))
    top = top_k_per_group(per_title, ["category"], [F.col("revenue").desc_nulls_first(), F.col("title").asc()], k)
    return top.select("category", F.col("place").cast("int").alias("place"), "title", "revenue")


TOP_BOOKS_PER_CATEGORY_SQL = DUCK_SALES + """,
per_title AS (SELECT cat AS category, title, sum(amount) AS revenue FROM sales GROUP BY 1, 2),
placed AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category
           ORDER BY revenue DESC NULLS FIRST, title COLLATE "C" ASC) AS INTEGER) AS place, title, revenue
  FROM per_title)
SELECT * FROM placed WHERE place <= 3"""


def receipt_totals(purchase_lines: DataFrame) -> DataFrame:
    """Shop, lines, items, amount and first sale time per receipt."""
    s = sales_lines(purchase_lines, ["receipt_id", "shop_name", "quantity", "unit_price", "sold_at"])
    return (s.groupBy("receipt_id")
            .agg(F.min("shop_name").alias("shop_name"), F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("items"), money_sum("amount").alias("amount"),
                 F.min("sold_at").alias("first_sold_at")))


RECEIPT_TOTALS_SQL = DUCK_SALES + """
SELECT receipt_id, min(shop_name COLLATE "C") AS shop_name, count(*) AS lines, sum(quantity) AS items,
       sum(amount) AS amount, min(sold_at) AS first_sold_at
FROM sales GROUP BY receipt_id"""


def partner_shop_revenue(purchase_lines: DataFrame) -> DataFrame:
    """Receipts, lines, revenue and return lines per shop name (exact text)."""
    s = sales_lines(purchase_lines, ["receipt_id", "shop_name", "quantity", "unit_price"])
    return (s.groupBy("shop_name")
            .agg(F.countDistinct("receipt_id").alias("receipts"), F.count(F.lit(1)).alias("lines"),
                 money_sum("amount").alias("revenue"),
                 F.count(F.when(F.col("quantity") < 0, True)).alias("return_lines")))


PARTNER_SHOP_REVENUE_SQL = DUCK_SALES + """
SELECT shop_name, count(DISTINCT receipt_id) AS receipts, count(*) AS lines, sum(amount) AS revenue,
       count(*) FILTER (WHERE quantity < 0) AS return_lines
FROM sales GROUP BY shop_name"""


def late_sales_lines(purchase_lines: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Lines received more than ``threshold_hours`` after the sale, with the delay in hours."""
    lines = drop_copies(purchase_lines.select("line_id", "sold_at", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("sold_at")
    return (lines.filter(delay_us > F.lit(int(threshold_hours * 3_600_000_000)))
            .select("line_id", "sold_at", "received_at", (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")))


LATE_SALES_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, sold_at, received_at,
       (epoch_us(received_at) - epoch_us(sold_at)) / 3600000000.0 AS delay_hours
FROM purchase_lines
WHERE epoch_us(received_at) - epoch_us(sold_at) > 86400000000"""


def redelivered_sales_lines(purchase_lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once: number of copies and whether all copies are equal.

    Rows are hash-partitioned once by ``line_id``; both aggregations below
    reuse that partitioning, so the table crosses the network once.
    """
    cols = [c for c in purchase_lines.columns if c != "line_id"]
    by_line = purchase_lines.repartition("line_id")
    variants = by_line.groupBy("line_id", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_line = variants.groupBy("line_id").agg(F.sum("_n").alias("copies"),
                                               F.count(F.lit(1)).alias("_variants"))
    return (per_line.filter(F.col("copies") >= 2)
            .select("line_id", F.col("copies").cast("long").alias("copies"),
                    (F.col("_variants") == 1).alias("identical")))


REDELIVERED_SALES_LINES_SQL = """
SELECT line_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM (SELECT line_id, receipt_id, shop_name, city, postal_code, book_title, author_name, category,
             unit_price, quantity, sold_at, received_at, count(*) AS n
      FROM purchase_lines GROUP BY ALL)
GROUP BY line_id HAVING sum(n) >= 2"""


# ------------------------------------------------------------------ approximate
def approx_distinct_titles_by_category(purchase_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stripped titles sold per category.

    Copies of a line do not change a distinct count, so no deduplication is
    needed: each map task sends one small sketch per category.
    """
    s = purchase_lines.select(F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
                              strip_ws("book_title").alias("title"))
    return s.groupBy("category").agg(F.approx_count_distinct("title", rsd).alias("titles"))


def approx_price_quantiles(purchase_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit prices per category (each line once).

    The quantile sketch has rank error at most n / ``accuracy``.
    """
    s = (sales_lines(purchase_lines, ["category", "unit_price"])
         .filter(F.col("unit_price").isNotNull()))
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (s.groupBy(F.col("category_or_unknown").alias("category"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def approx_top_titles(purchase_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all distinct sales lines, with their line counts.

    Counts are exact (a partial-aggregated count per title); the threshold
    compares against the total number of lines, computed as a scalar subquery.
    """
    s = sales_lines(purchase_lines, ["book_title"])
    per_title = s.groupBy("title").agg(F.count(F.lit(1)).alias("lines"))
    total = s.select(F.count(F.lit(1))).scalar()
    return per_title.filter(F.col("lines") >= total * F.lit(share))
