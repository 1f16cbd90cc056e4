"""Sales reports over real book sales lines and the product sales fact.

Reports group by name, not by key, so members sharing a name merge.  Sorts
put NULL totals first under descending order and break ties by name so that
top-k cuts are deterministic; ranks never take a tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import money_sum
from quire.operators.numbering import global_rank
from quire.operators.topk import top_k
from quire.plans import star
from quire.plans.sales import DUCK_SALES, sales_lines
from quire.sources.tables import Warehouse


def _title_totals(purchase_lines: DataFrame) -> DataFrame:
    s = sales_lines(purchase_lines, ["book_title", "quantity", "unit_price"])
    return s.groupBy("title").agg(F.sum("quantity").alias("quantity"), money_sum("amount").alias("revenue"))


def sales_by_book_author(purchase_lines: DataFrame) -> DataFrame:
    """Quantity and revenue per (stripped title, author), largest revenue first."""
    s = sales_lines(purchase_lines, ["book_title", "author_name", "quantity", "unit_price"])
    agg = (s.groupBy(F.col("title").alias("book_title"), "author_name")
           .agg(F.sum("quantity").alias("total_quantity_sold"), money_sum("amount").alias("total_sales_amount")))
    return agg.orderBy(F.col("total_sales_amount").desc_nulls_first(), F.col("book_title").asc(),
                       F.col("author_name").asc_nulls_first())


SALES_BY_BOOK_AUTHOR_SQL = DUCK_SALES + """
SELECT title AS book_title, author_name, sum(quantity) AS total_quantity_sold, sum(amount) AS total_sales_amount
FROM sales GROUP BY 1, 2 ORDER BY total_sales_amount DESC NULLS FIRST"""


def book_sales_rank(purchase_lines: DataFrame) -> DataFrame:
    """Revenue and revenue rank of every title; ties share a rank and leave a gap."""
    totals = _title_totals(purchase_lines).select("title", F.col("revenue").alias("total_sales"))
    ranked = global_rank(totals, "total_sales", "sales_rank", tiebreak=[F.col("title").asc()])
    return ranked.select("title", "total_sales", "sales_rank")


BOOK_SALES_RANK_SQL = DUCK_SALES + """
SELECT title, sum(amount) AS total_sales,
       CAST(rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM sales GROUP BY title"""


def top5_books(purchase_lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` titles with the highest revenue."""
    totals = _title_totals(purchase_lines).select("title", F.col("revenue").alias("total_sales_amount"))
    return top_k(totals, [F.col("total_sales_amount").desc_nulls_first(), F.col("title").asc()], k)


TOP5_BOOKS_SQL = DUCK_SALES + """
SELECT title, sum(amount) AS total_sales_amount FROM sales GROUP BY title
ORDER BY total_sales_amount DESC NULLS FIRST, title COLLATE "C" LIMIT 5"""


def total_book_revenue(purchase_lines: DataFrame) -> DataFrame:
    """Total revenue of all book sales lines, one row."""
    s = sales_lines(purchase_lines, ["quantity", "unit_price"])
    return s.agg(money_sum("amount").alias("chiffre_affaires_total"))


TOTAL_BOOK_REVENUE_SQL = DUCK_SALES + """
SELECT sum(amount) AS chiffre_affaires_total FROM sales"""


def sales_by_source(purchase_lines: DataFrame, fact_products: DataFrame) -> DataFrame:
    """Book sales revenue beside shop product revenue; two rows, currencies not converted."""
    books = (sales_lines(purchase_lines, ["quantity", "unit_price"]).agg(money_sum("amount").alias("total_sales"))
             .select(F.lit("Books").alias("source"), "total_sales"))
    shop = (fact_products.agg(money_sum("sales_amount").alias("total_sales"))
            .select(F.lit("E-commerce").alias("source"), "total_sales"))
    return books.unionByName(shop)


def top10_books(purchase_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest revenue, with quantity sold."""
    totals = _title_totals(purchase_lines).select(
        "title", F.col("quantity").alias("total_quantite"), F.col("revenue").alias("total_ventes"))
    return top_k(totals, [F.col("total_ventes").desc_nulls_first(), F.col("title").asc()], k)


TOP10_BOOKS_SQL = DUCK_SALES + """
SELECT title, sum(quantity) AS total_quantite, sum(amount) AS total_ventes FROM sales GROUP BY title
ORDER BY total_ventes DESC NULLS FIRST, title COLLATE "C" LIMIT 10"""


def book_ranking_preview(purchase_lines: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows of the revenue ranking, by rank then title."""
    ranked = book_sales_rank(purchase_lines).select(
        "title", F.col("total_sales").alias("total_ventes"), F.col("sales_rank").alias("classement"))
    return top_k(ranked, [F.col("classement").asc(), F.col("title").asc()], k)


BOOK_RANKING_PREVIEW_SQL = DUCK_SALES + """,
r AS (SELECT title, sum(amount) AS total_ventes,
             CAST(rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS INTEGER) AS classement
      FROM sales GROUP BY title)
SELECT * FROM r ORDER BY classement, title COLLATE "C" LIMIT 10"""


def revenue_by_category(purchase_lines: DataFrame) -> DataFrame:
    """Revenue per category (NULL read as 'Unknown'), largest first."""
    s = sales_lines(purchase_lines, ["category", "quantity", "unit_price"])
    agg = (s.groupBy(F.col("category_or_unknown").alias("category"))
           .agg(money_sum("amount").alias("chiffre_affaires")))
    return agg.orderBy(F.col("chiffre_affaires").desc_nulls_first(), F.col("category").asc())


REVENUE_BY_CATEGORY_SQL = DUCK_SALES + """
SELECT cat AS category, sum(amount) AS chiffre_affaires FROM sales GROUP BY cat
ORDER BY chiffre_affaires DESC NULLS FIRST"""


def top10_products(fact_products: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue in the product fact."""
    joined = fact_products.select("product_key", "sales_amount").join(
        dim_products.select("product_key", "product_name"), "product_key")
    totals = joined.groupBy("product_name").agg(money_sum("sales_amount").alias("chiffre_affaires"))
    return top_k(totals, [F.col("chiffre_affaires").desc_nulls_first(), F.col("product_name").asc()], k)


# Six reports over the stored gold tables, which any session can query by name.
GOLD_REPORTS_SQL = """
SELECT 'book_author' AS report, title AS item, author_name, sum(quantity) AS quantity, sum(sales_amount) AS amount
FROM gold.fact_sales JOIN gold.dim_books USING (book_key) JOIN gold.dim_authors USING (author_key) GROUP BY title, author_name
UNION ALL
SELECT 'book', title, NULL, sum(quantity), sum(sales_amount)
FROM gold.fact_sales JOIN gold.dim_books USING (book_key) GROUP BY title
UNION ALL
SELECT 'category', category, NULL, sum(quantity), sum(sales_amount)
FROM gold.fact_sales JOIN gold.dim_books USING (book_key) GROUP BY category
UNION ALL
SELECT 'product', product_name, NULL, sum(quantity), sum(sales_amount)
FROM gold.fact_sales_products JOIN gold.dim_products USING (product_key) GROUP BY product_name
UNION ALL
SELECT 'source', 'Books', NULL, sum(quantity), sum(sales_amount) FROM gold.fact_sales
UNION ALL
SELECT 'source', 'E-commerce', NULL, sum(quantity), sum(sales_amount) FROM gold.fact_sales_products
UNION ALL
SELECT 'total', NULL, NULL, sum(quantity), sum(sales_amount) FROM gold.fact_sales"""


def gold_sql_reports(wh: Warehouse) -> DataFrame:
    """Quantity, revenue and revenue rank per book and author, book, category, product and source, and in total."""
    wh.open_to_sql({f"gold.{table}": schema for table, schema in star.SCHEMAS.items()})
    rows = wh.spark.sql(GOLD_REPORTS_SQL).withColumn("amount", F.col("amount").cast("decimal(38,2)"))
    return global_rank(rows, "amount", "sales_rank", tiebreak=[F.col("item"), F.col("author_name")], within="report")
