"""Each query with an SQL statement of its result must equal DuckDB's answer,
on the regular tables and on the odd ones (nulls, repeats, shuffled order)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from quire import jobs
from quire.plans import quality, reports, sales, silver

CASES = {
    "daily_book_revenue": sales.DAILY_BOOK_REVENUE_SQL,
    "monthly_revenue_by_category": sales.MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "revenue_by_city": sales.REVENUE_BY_CITY_SQL,
    "author_sales_rank": sales.AUTHOR_SALES_RANK_SQL,
    "top_books_per_category": sales.TOP_BOOKS_PER_CATEGORY_SQL,
    "receipt_totals": sales.RECEIPT_TOTALS_SQL,
    "partner_shop_revenue": sales.PARTNER_SHOP_REVENUE_SQL,
    "late_sales_lines": sales.LATE_SALES_LINES_SQL,
    "redelivered_sales_lines": sales.REDELIVERED_SALES_LINES_SQL,
    "sales_by_book_author": reports.SALES_BY_BOOK_AUTHOR_SQL,
    "book_sales_rank": reports.BOOK_SALES_RANK_SQL,
    "top5_books": reports.TOP5_BOOKS_SQL,
    "total_book_revenue": reports.TOTAL_BOOK_REVENUE_SQL,
    "top10_books": reports.TOP10_BOOKS_SQL,
    "book_ranking_preview": reports.BOOK_RANKING_PREVIEW_SQL,
    "revenue_by_category": reports.REVENUE_BY_CATEGORY_SQL,
    "silver_books": silver.SILVER_BOOKS_SQL,
    "silver_books_rejects": silver.SILVER_BOOKS_REJECTS_SQL,
    "silver_quotes": silver.SILVER_QUOTES_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "bronze_load_audit": quality.BRONZE_LOAD_AUDIT_SQL,
    "book_price_conflicts": quality.BOOK_PRICE_CONFLICTS_SQL,
    "geocode_coverage_by_city": quality.GEOCODE_COVERAGE_BY_CITY_SQL,
    "partner_geo_fanout": quality.PARTNER_GEO_FANOUT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    path, con = tables
    got = getattr(jobs, name)(spark, path).collect()
    assert_same_rows(got, con.sql(CASES[name]).fetchall())


def test_sorted_reports_keep_their_order(spark, tables):
    path, _ = tables
    rows = jobs.sales_by_book_author(spark, path).collect()
    amounts = [r["total_sales_amount"] for r in rows]
    nulls = [a is None for a in amounts]
    assert nulls == sorted(nulls, reverse=True)
    present = [a for a in amounts if a is not None]
    assert present == sorted(present, reverse=True)
