"""Partner jobs, quality counts and merged tables against plain computations over the collected tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from conftest import assert_same_rows, folder
from quire import jobs
from quire.plans import extract, incremental, layers, partners, quality, silver, star
from quire.sources.tables import BRONZE_SCHEMAS, Warehouse, read_input
from quire.sources.workbooks import sheet_rows
from quire.streaming import bronze as stream_bronze
from test_jobs_state import _xlsx

CUTOFF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request):
    return folder(request.param)


def rows_of(spark, path, table):
    return read_input(spark, path, table).collect()


def warehouse(spark, history=None):
    return Warehouse(spark, tempfile.mkdtemp(prefix="layers-", dir="/tmp"), history)


def plain(text):
    return " ".join((text or "").split()).lower()


def forms(shop):
    """Address texts that name the shop, and whether they name its town."""
    street, town, code = plain(shop.adresse), plain(shop.ville), plain(shop.code_postal)
    found = {street: False} if street else {}
    if street and town:
        found[f"{street} {town}"] = True
        if code:
            found |= {f"{street} {town} {code}": True, f"{street} {code} {town}": True}
    return found


def latest_shops(spark, path):
    shops = {}
    for row in sorted(rows_of(spark, path, "librairies_raw"), key=lambda r: r._seq):
        if row.nom_librairie is not None:
            shops[row.nom_librairie.strip()] = row
    return shops


# ------------------------------------------------------------------ partners
def test_partner_locations(spark, path):
    codes = [r for r in rows_of(spark, path, "geocoding_raw") if None not in (r.latitude, r.longitude, r.address)]
    expected = []
    for name, shop in latest_shops(spark, path).items():
        fits = [(forms(shop)[plain(g.address)], g._seq, g) for g in codes if plain(g.address) in forms(shop)]
        best = max(fits, key=lambda x: x[:2])[2] if fits else None
        expected.append((name, shop.adresse, shop.ville, *((best._seq, best.city, best.postal_code, best.latitude, best.longitude) if best else [None] * 5)))
    assert_same_rows(jobs.partner_locations(spark, path).collect(), expected)


def test_geocoder_worklist(spark, path):
    # Few shops are open in the tables, so half of the replies are left out.
    replies = read_input(spark, path, "geocoder_replies").filter("request_id % 4 < 2")
    loaded = {r.request_id for r in extract.extract_geocodes(replies).filter("latitude is not null and longitude is not null").collect()}
    expected = []
    for name, shop in latest_shops(spark, path).items():
        fits = [r for r in replies.collect() if r.address is not None and plain(r.address) in forms(shop)]
        if plain(shop.adresse) and plain(shop.ville) and not any(r.request_id in loaded for r in fits):
            last = max(fits, key=lambda r: (r.requested_at, r.request_id), default=None)
            expected.append((name, f"{shop.adresse.strip()} {shop.ville.strip()}", len(fits), last and last.status))
    assert expected
    assert_same_rows(partners.geocoder_worklist(jobs._shops(spark, path), replies).collect(), expected)


def test_partner_identities(spark, path):
    rows, parent = rows_of(spark, path, "librairies_raw"), {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for row in rows:
        for texts in [(row.contact_email,), (row.nom_librairie, row.ville), (row.adresse, row.code_postal)]:
            if all(map(plain, texts)):
                parent[top((len(texts), texts[-1] is row.ville, *map(plain, texts)))] = top(row._seq)
    groups = defaultdict(list)
    for row in rows:
        groups[top(row._seq)].append(row._seq)
    assert_same_rows(jobs.partner_identities(spark, path).collect(), [(s, min(group)) for group in groups.values() for s in group])


def test_expired_contacts(spark, path):
    wh, raw = warehouse(spark, path), rows_of(spark, path, "librairies_raw")
    layers.load_bronze_partners(wh, read_input(spark, path, "partner_workbooks"), dt.datetime(2024, 5, 1))
    loaded = wh.read("bronze", "librairies_raw").filter(f"_seq > {max(r._seq for r in raw)}").collect()
    expected = []
    for row in raw + loaded:
        values = row.asDict()
        if row.ingestion_date < CUTOFF:
            values |= dict.fromkeys(partners.CONTACTS)
        expected.append(tuple(values[name] for name in BRONZE_SCHEMAS["librairies_raw"].names))
    for _ in range(2):
        assert_same_rows(partners.expire_partner_contacts(wh).collect(), expected)
        version = wh.files("bronze", "librairies_raw").current().number
    assert version == wh.files("bronze", "librairies_raw").current().number
    snapshot = layers.read_snapshot(wh, "partners", layers.PARTNER_LOAD)
    assert snapshot.count() == len(loaded) and snapshot.filter("coalesce(contact_nom, contact_email, contact_telephone) is not null").isEmpty()


# ------------------------------------------------------------------ workbooks
def test_workbook_columns(spark, path):
    books = [(r.file_id, bytes(r.content)) for r in rows_of(spark, path, "partner_workbooks")[:6]]
    # Made-up sheets: a repeated and an empty header, a number, blanks; and files that are no workbooks.
    sheet = _xlsx([["nom_librairie", "Ville", "x", "x", None], ["A", " ", 5, "t", "lost"], [None, "", None, None, None], [None, "b", None, None, 7]])
    books += [(900, sheet), (901, b"no workbook"), (902, sheet[:80]), (903, b"")]
    frame = spark.createDataFrame(books, "file_id long, content binary")
    files, counts, extras = Counter(), defaultdict(lambda: [0, 0, 0]), []
    for file_id, content in books:
        if file_id > 900:
            continue
        (_, header), *others = sheet_rows(content)
        data = [(n, {k: v for k, v in cells.items() if v not in (None, "")}) for n, cells in others]
        data = [(n, cells) for n, cells in data if cells]
        for name in {v for v in header.values() if v}:
            files[name] += 1
            cells = [cells[k] for _, cells in data for k in cells if header.get(k) == name]
            counts[name] = [a + b for a, b in zip(counts[name], (len(data), len(cells), sum(isinstance(c, float) for c in cells)), strict=True)]
        shop = min((k for k, v in header.items() if v == "nom_librairie"), default=None)
        extras += [(file_id, n, k, cells.get(shop), header.get(k), *((None, v) if isinstance(v, float) else (v, None)))
                   for n, cells in data for k, v in cells.items() if header.get(k) not in silver.PARTNER_COLUMNS + silver.PERSONAL_COLUMNS]
    assert counts["x"] == [2, 2, 1]
    assert_same_rows(jobs.workbooks.workbook_column_audit(frame).select("column_name", "workbooks", "data_rows", "filled", "numbers").collect(),
                     [(name, files[name], *counts[name]) for name in files])
    wh = warehouse(spark)
    assert_same_rows(layers.load_bronze_partner_extras(wh, frame).collect(), extras)
    assert wh.count_rows("bronze", "partner_extras") == len(extras)
    assert sorted(r.file_id for r in wh.read("quarantine", "partner_workbooks").collect()) == [901, 902, 903]
    assert layers.load_bronze_partners(wh, frame).filter("file_id = 900").count() == 2


# ------------------------------------------------------------------ books and sales
def test_quality_report(spark, path):
    wh = warehouse(spark, path)
    got = {(r.table_name, r.outcome): r for r in quality.silver_quality_report(wh).collect()}
    sizes = {r.table_name: r.row_count for r in layers.refresh_silver(wh, layers.SilverConfig("k")).collect()}
    reasons = Counter(r.reason for r in silver.silver_books_rejects(wh.read("bronze", "books_raw")).collect())
    assert {outcome: r.row_count for (table, outcome), r in got.items() if table == "books"} == reasons | {"kept": sizes["books"]}
    for table, source in (("books", "books_raw"), ("quotes", "quotes_raw"), ("products_clean", "ecommerce_raw"), ("librairies_clean", "librairies_raw")):
        mine, total = {outcome: r.row_count for (t, outcome), r in got.items() if t == table}, wh.count_rows("bronze", source)
        assert sum(mine.values()) == total and all(abs(r.share - r.row_count / total) < 1e-12 for (t, _), r in got.items() if t == table)
        assert sum(n for outcome, n in mine.items() if outcome.startswith("kept")) == sizes[table]
    products = rows_of(spark, path, "ecommerce_raw")
    assert got["products_clean", "missing_name"].row_count == sum(r.product_name is None for r in products)
    assert wh.read("quarantine", "silver_products_clean").count() == len(products) - sizes["products_clean"]


def test_unresolved_sales_find_their_likeliest_book(spark, path):
    books = jobs.dim_books(spark, path).collect()
    named, expected = defaultdict(list), []
    for book in books:
        named[plain(book.title)].append(book)
    for line in jobs.unresolved_sales_lines(spark, path).collect():
        far = lambda b: abs(line.unit_price - b.price) if line.unit_price is not None else 0
        best = min(named[plain(line.book_title)], key=lambda b: (b.category != (line.category or "Unknown"), far(b), b.book_key), default=None)
        gap = line.unit_price - best.price if best and line.unit_price is not None else None
        expected.append((line.line_id, *((best.book_key, best.title, best.category, best.price) if best else [None] * 4), gap))
    assert len(expected) > 100
    assert sorted(map(tuple, jobs.match_unresolved_sales(spark, path).collect())) == sorted(expected)


def test_withdrawn_loads(spark, path):
    wh, raw = warehouse(spark, path), read_input(spark, path, "books_raw")
    gone = "ingestion_date >= '2024-06-01' and ingestion_date < '2025-01-01'"
    before, after = (set(silver.silver_books(rows).collect()) for rows in (raw, raw.filter(f"not ({gone})")))
    expected = [(r._seq, change, r.title, r.price, r.category, r.ingestion_date) for change, rows in (("removed", before - after), ("added", after - before)) for r in rows]
    incremental.merge_silver_books(wh, wh.read("bronze", "books_raw"))
    assert_same_rows(incremental.withdraw_book_loads(wh).collect(), expected)
    assert_same_rows(incremental.merged_silver_books(wh).collect(), after)
    assert wh.count_rows("quarantine", "withdrawn_books") == raw.filter(gone).count() == raw.count() - wh.count_rows("bronze", "books_raw")
    assert incremental.withdraw_book_loads(wh).isEmpty() and wh.count_rows("quarantine", "withdrawn_books") == raw.filter(gone).count()


def test_silver_books_from_rows_in_any_order(spark):
    raw = read_input(spark, folder("odd"), "books_raw")
    landing, wh = tempfile.mkdtemp(prefix="books-", dir="/tmp"), warehouse(spark)
    raw.orderBy("rating", raw._seq.desc()).coalesce(1).write.option("maxRecordsPerFile", -(-raw.count() // 4)).parquet(f"{landing}/in")
    for _ in range(2):  # the second run starts again from the checkpoint
        books = stream_bronze.file_stream(spark, f"{landing}/in", BRONZE_SCHEMAS["books_raw"], max_files=1)
        got = incremental.stream_silver_books(wh, books, f"{landing}/checkpoint")
        assert_same_rows(got.collect(), silver.silver_books(raw).collect())


def resolved(fact, dims):
    """Fact rows with the members that their keys stand for."""
    members = {key: {r[key]: tuple(r)[1:] for r in dims[table].collect()} for table, (key, _) in star.DIMENSIONS.items() if table in dims}
    return sorted(((r.line_id, *(r[key] and members[key][r[key]] for key in members), r.sales_date, r.quantity, r.price, r.sales_amount) for r in fact.collect()), key=repr)


def test_merged_fact(spark, path):
    root = tempfile.mkdtemp(prefix="layers-", dir="/tmp")
    whole = warehouse(spark, path)
    dims = jobs._fact_dims(whole)
    expected = resolved(jobs.gold.fact_sales(read_input(spark, path, "purchase_lines"), *dims.values()), dims)
    spark.conf.set("spark.quire.warehouse.dir", root)
    try:
        wh = Warehouse(spark, root, path)
        for _ in range(2):
            fact = jobs.merge_fact_sales(spark, path)
            stored = {table: wh.read("gold", table) for table in star.FACT_DIMENSIONS}
            assert resolved(fact, stored) == expected
            version = wh.files("gold", "fact_sales").current().number
        assert version == 2
        earlier = silver.silver_books(read_input(spark, path, "books_raw").filter("ingestion_date < '2025-01-01'"))
        keys = {tuple(r)[1:]: r.book_key for r in wh.read("keys", "dim_books").collect()}
        assert all(keys[tuple(r)[1:]] == r.book_key for r in jobs.gold.dim_books(earlier).collect())
        assert sorted(keys.values()) == list(range(1, len(keys) + 1))
        # A stream that starts on the merged fact finds every line known.
        assert resolved(jobs.stream_fact_sales(spark, path), stored) == expected
    finally:
        spark.conf.unset("spark.quire.warehouse.dir")


def test_appended_loads_reach_gold(spark, path):
    root = tempfile.mkdtemp(prefix="layers-", dir="/tmp")
    spark.conf.set("spark.quire.warehouse.dir", root)
    try:
        before = {tuple(r)[1:]: r.book_key for r in jobs.dim_books(spark, path).collect()}
        # A made-up book that sorts before all others.
        book = (10**9, "!", "1.", "One", None, dt.datetime(2026, 1, 1), "s")
        Warehouse(spark, root).append("bronze", "books_raw", spark.createDataFrame([book], BRONZE_SCHEMAS["books_raw"]))
        after = {tuple(r)[1:]: r.book_key for r in jobs.dim_books(spark, path).collect()}
        assert after == before | {("!", "Unknown", D("1.00")): len(before) + 1}
    finally:
        spark.conf.unset("spark.quire.warehouse.dir")
