"""Golden cases of the cleaning order, keys, facts and reports on small built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

from pyspark.sql import functions as F

from quire.functions.dates import parse_date
from quire.functions.privacy import pseudonym
from quire.functions.text import parse_money, strip_ws
from quire.operators.numbering import dense_keys, global_rank
from quire.plans import gold, quality, reports, silver

T0 = dt.datetime(2025, 1, 1)


def books(spark):
    rows = [(1, "Alpha", "£10.00", "Books"), (2, "Alpha", "£99.00", "Books"), (3, " Alpha ", "10.00", "Books"),
            (4, "Beta", None, "Books"), (5, "Beta", "£7.00", "Books"), (6, "Gamma", "$10.00", None),
            (7, "Delta", "€4.50", "Books"), (8, "Epsilon", "12,50", "Books"), (9, None, "£1.00", "Books"),
            (10, "Zeta", "Â£3.00", "Books"), (11, " Eta\t", "1.005", "Books")]
    return spark.createDataFrame([(s, t, p, "One", c, T0, "src") for s, t, p, c in rows],
                                 "_seq long, title string, price string, rating string, category string, "
                                 "ingestion_date timestamp, source string")


def test_silver_books_order_of_steps(spark):
    got = sorted((r._seq, r.title, r.price, r.category) for r in silver.silver_books(books(spark)).collect())
    assert got == [(1, "Alpha", D("10.00"), "Books"), (3, "Alpha", D("10.00"), "Books"),
                   (6, "Gamma", D("10.00"), "Unknown"), (7, "Delta", D("4.50"), "Books"),
                   (11, "Eta", D("1.01"), "Books")]
    rejects = {r._seq: r.reason for r in silver.silver_books_rejects(books(spark)).collect()}
    assert rejects == {2: "duplicate_title", 4: "missing_price", 5: "duplicate_title", 8: "bad_price",
                       9: "missing_title", 10: "bad_price"}


def test_silver_quotes_and_products(spark):
    q = spark.createDataFrame([(1, "q1", " Ann "), (2, "q1", "Cy"), (3, "q2", "Bo"), (4, "q3", None),
                               (5, None, "Ann"), (6, None, "Di")], "_seq long, quote string, author string")
    q = q.select("*", F.lit("").alias("tags"), F.lit(T0).alias("ingestion_date"))
    assert sorted([(r._seq, r.quote, r.author) for r in silver.silver_quotes(q).collect()], key=str) == sorted(
        [(1, "q1", "Ann"), (3, "q2", "Bo"), (4, "q3", None), (5, None, "Ann")], key=str)
    p = spark.createDataFrame([(1, "Pad", D("100.00"), "Tablets"), (2, "Pad", D("100.00"), "Tablets"),
                               (3, " Pad", D("100.00"), "TABLETS"), (4, "Pad", D("120.00"), "Tablets"),
                               (5, "Fone", None, "Phones"), (6, "Fone", D("50.00"), None),
                               (7, None, D("5.00"), "Phones")],
                              "_seq long, product_name string, price decimal(18,2), category string")
    p = p.select("*", F.lit("d").alias("description"), F.lit(T0).alias("ingestion_date"), F.lit("s").alias("source"))
    sp = silver.silver_products(p)
    assert sorted((r._seq, r.product_name, r.price, r.category) for r in sp.collect()) == [
        (1, "Pad", D("100.00"), "tablets"), (3, "Pad", D("100.00"), "tablets"),
        (4, "Pad", D("120.00"), "tablets"), (6, "Fone", D("50.00"), None)]
    dim = gold.dim_products(sp)
    assert [tuple(r) for r in dim.orderBy("product_key").collect()] == [
        (1, "Fone", None, D("50.00")), (2, "Pad", "tablets", D("100.00")), (3, "Pad", "tablets", D("120.00"))]
    fact = gold.fact_sales_products(dim, as_of="2025-03-01")
    assert sorted(r.sales_amount for r in fact.collect()) == [D("100.00"), D("200.00"), D("240.00")]
    top = reports.top10_products(fact, dim).collect()
    assert [(r.product_name, r.chiffre_affaires) for r in top] == [("Pad", D("440.00")), ("Fone", D("100.00"))]


def test_dims_and_synthetic_fact(spark):
    sb = silver.silver_books(books(spark))
    dim = gold.dim_books(sb)
    assert [tuple(r) for r in dim.orderBy("book_key").collect()] == [
        (1, "Alpha", "Books", D("10.00")), (2, "Delta", "Books", D("4.50")), (3, "Eta", "Books", D("1.01")),
        (4, "Gamma", "Unknown", D("10.00"))]
    authors = spark.createDataFrame([(i, f"A{i}") for i in (1, 2, 3)], "author_key long, author_name string")
    fact = gold.fact_sales_books(dim, authors, limit=5, as_of="2025-03-01").collect()
    assert [(r.book_key, r.author_key) for r in sorted(fact, key=lambda r: (r.book_key, r.author_key))] == [
        (1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    assert all(r.geo_key is None and r.quantity == 1 and r.sales_date == dt.date(2025, 3, 1) for r in fact)
    empty = gold.fact_sales_books(dim, authors.limit(0), limit=5)
    assert empty.count() == 0


def test_dense_keys_are_exact_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    for parts in (1, 3, 16):
        keyed = dense_keys(df.repartition(parts), [F.col("k").asc()], "key", partitions=parts)
        rows = keyed.collect()
        assert sorted(r.key for r in rows) == list(range(1, 5001))
        assert [r.k for r in sorted(rows, key=lambda r: r.key)] == sorted(r.k for r in rows)


def test_global_rank_matches_sql_rank(spark):
    vals = [(f"t{i}", None if i % 17 == 0 else D(i % 7)) for i in range(300)]
    df = spark.createDataFrame(vals, "t string, v decimal(10,0)")
    got = {r.t: r.rk for r in global_rank(df, "v", "rk", partitions=5).collect()}
    ordered = sorted(vals, key=lambda x: (x[1] is not None, -(x[1] or 0)))
    for t, v in vals:
        before = sum(1 for _, w in ordered if (w is None and v is not None) or
                     (w is not None and v is not None and w > v))
        assert got[t] == before + 1


def test_text_functions(spark):
    # Made-up values covering Unicode blanks and malformed prices.
    df = spark.createDataFrame([("  a\tb  ",), ("12.345",), ("-1.5",), ("1e3",), ("NaN",), (".5",), ("12.",), (".",), ("1.2.3",)], "s string")
    rows = df.select(strip_ws("s").alias("w"), parse_money("s").alias("m")).collect()
    assert rows[0].w == "a\tb"
    assert [r.m for r in rows[1:]] == [D("12.35"), D("-1.50"), None, None, D("0.50"), D("12.00"), None, None]


def test_dates(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-02-30",), ("04/03/2021",), ("n/a",), (None,),
                                ("2021-03-01 10:11:12",), ("2021-3-1",)], "s string")
    assert [r.d for r in df.select(parse_date("s").alias("d")).collect()] == [
        dt.date(2021, 2, 28), None, None, None, None, dt.date(2021, 3, 1), None]


def test_pseudonym_is_keyed_sha256(spark):
    names = ["Anel Anwenullu", "Élise Ünal", ""]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = [r.p for r in df.select(pseudonym("n", "k1", 10000).alias("p")).collect()]
    want = [f"user_{int(hashlib.sha256(f'k1:{n}'.encode()).hexdigest()[:15], 16) % 10000}" for n in names] + [None]
    assert got == want


def test_partner_protection(spark, tables):
    path, _ = tables
    from quire.sources.tables import read_input
    raw = read_input(spark, path, "librairies_raw")
    clean = silver.silver_partners(raw, "k", 10000)
    assert "contact_email" not in clean.columns and "contact_telephone" not in clean.columns
    assert clean.count() == raw.count()
    geo = silver.silver_partners_geo(clean, read_input(spark, path, "geocoding_raw"))
    assert quality.privacy_leak_check(raw, {"librairies_clean": clean, "librairies_geo": geo}).count() == 0
