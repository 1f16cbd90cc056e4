"""Silver books kept up to date from parts of bronze, in any order, and the withdrawal of faulty loads.

The first row of each raw title decides, also when it arrives after others of that title.  A small table
(``state/book_firsts``) knows the ``_seq`` of every title's first row so far, valid or not.  New rows that come before it
replace or withdraw what silver shows.  Silver is written first and the state after it; both steps can be repeated, so
a run that was stopped in between is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.dedup import keep_first
from quire.plans import silver, star
from quire.session import ensure_checkpoint_dir
from quire.sources.tables import BOOKS_RAW, Warehouse

SILVER_BOOKS_SCHEMA = ("_seq bigint, title string, price decimal(18,2), rating string, category string, "
                       "ingestion_date timestamp, source string")
FIRSTS_SCHEMA = "title string, _seq bigint"


def take_in_books(wh: Warehouse, rows: DataFrame, notes: dict | None = None, fail_before_commit: bool = False) -> None:
    """Bring silver books up to date with further bronze rows.

    ``fail_before_commit`` stops after silver is written and before the state is, as a crash would.
    """
    ensure_checkpoint_dir(wh.spark)
    state, shown = wh.files("state", "book_firsts").current(), wh.files("silver", "books").current()
    known = wh.read("state", "book_firsts", FIRSTS_SCHEMA, state).select(F.col("title").alias("_title"), F.col("_seq").alias("_known"))
    first = keep_first(rows.select(*silver.BOOKS_COLUMNS), ["title"])
    changed = (first.join(known, F.col("title").eqNullSafe(F.col("_title")), "left")
               .filter(F.col("_known").isNull() | (F.col("_seq") < F.col("_known"))).drop("_title").checkpoint())
    replaced = changed.filter("_known is not null").select(F.col("_known").alias("_seq"))
    # A repeated run finds its own rows in silver, so they are taken out as well.
    wh.merge("silver", "books", "_seq", replaced.unionByName(changed.select("_seq")), silver.clean_first_books(changed.drop("_known")), shown)
    if fail_before_commit:
        raise RuntimeError("stopped before committing")
    wh.merge("state", "book_firsts", "_seq", replaced, changed.select("title", "_seq"), state, notes)


def merged_silver_books(wh: Warehouse) -> DataFrame:
    """The stored silver books."""
    return wh.read("silver", "books", SILVER_BOOKS_SCHEMA)


def merge_silver_books(wh: Warehouse, books_raw: DataFrame, max_loads: int | None = None,
                       fail_before_commit: bool = False) -> int:
    """Merge up to ``max_loads`` bronze loads (``ingestion_date``) that no earlier run merged into silver books.

    Returns the number of loads merged (0 when up to date).
    """
    last = wh.files("state", "book_firsts").current().notes.get("last_load")
    # Load times are kept as microseconds since 1970, which no time zone can shift.
    load = F.unix_micros("ingestion_date")
    pending = books_raw.select(load.alias("load")).distinct()
    if last is not None:
        pending = pending.filter(F.col("load") > last)
    if max_loads:
        pending = pending.orderBy("load").limit(max_loads)
    loads, upto = pending.agg(F.count("*"), F.max("load")).first()
    if not loads:
        return 0
    rows = books_raw.filter(F.col("ingestion_date") <= F.timestamp_micros(F.lit(upto)))
    if last is not None:
        rows = rows.filter(F.col("ingestion_date") > F.timestamp_micros(F.lit(last)))
    take_in_books(wh, rows, {"last_load": upto}, fail_before_commit)
    return loads


def stream_silver_books(wh: Warehouse, books: DataFrame, checkpoint: str) -> DataFrame:
    """Take in every bronze row available in the stream, batch by batch, and return the stored silver books."""
    query = (books.writeStream.foreachBatch(lambda batch, _: take_in_books(wh, batch)).option("checkpointLocation", checkpoint)
             .queryName("silver_books").trigger(availableNow=True).start())
    query.awaitTermination()
    return merged_silver_books(wh)


# ------------------------------------------------------------------ withdrawn loads
def _utc(time: str) -> Column:
    return F.lit(f"{time}Z").cast("timestamp")


def withdraw_book_loads(wh: Warehouse, since: str = "2024-06-01 00:00:00", until: str = "2025-01-01 00:00:00") -> DataFrame:
    """Take the bronze book rows loaded at or after ``since`` and before ``until`` (UTC) out of bronze and silver.

    Returns the rows that silver loses ('removed') and those it gains ('added'), as the first row of their title is gone.
    The withdrawn rows go to ``quarantine/withdrawn_books`` first and leave bronze last; a run that was stopped is run
    again.  Silver books are built first if no earlier run stored them.
    """
    ensure_checkpoint_dir(wh.spark)
    bronze, chosen = wh.files("bronze", "books_raw").current(), (F.col("ingestion_date") >= _utc(since)) & (F.col("ingestion_date") < _utc(until))
    rows = wh.read("bronze", "books_raw", version=bronze)
    if not wh.exists("silver", "books"):
        wh.overwrite("silver", "books", silver.silver_books(rows))
    withdrawn = rows.filter(chosen)
    wh.merge("quarantine", "withdrawn_books", "_seq", withdrawn, withdrawn, wh.files("quarantine", "withdrawn_books").current())
    gone = wh.read("quarantine", "withdrawn_books", BOOKS_RAW).filter(chosen)

    shown = wh.files("silver", "books").current()
    before = wh.read("silver", "books", SILVER_BOOKS_SCHEMA, shown)
    titles = gone.filter("title is not null").select("title").distinct()
    first = keep_first(rows.filter(~chosen).join(titles, "title", "left_semi").select(*silver.BOOKS_COLUMNS), ["title"])
    removed = before.join(gone.select("_seq"), "_seq", "left_semi").withColumn("change", F.lit("removed"))
    added = silver.clean_first_books(first).join(before.select("_seq"), "_seq", "left_anti").withColumn("change", F.lit("added"))
    changes = removed.unionByName(added).checkpoint()
    wh.merge("silver", "books", "_seq", changes, changes.filter("change = 'added'").drop("change"), shown)
    state = wh.files("state", "book_firsts").current()
    if state.number:
        firsts = first.select("title", "_seq")
        wh.merge("state", "book_firsts", "_seq", gone.select("_seq").unionByName(firsts.select("_seq")), firsts, state)
    wh.merge("bronze", "books_raw", "_seq", gone, rows.limit(0), bronze)
    return changes.select("_seq", "change", "title", "price", "category", "ingestion_date")


# ------------------------------------------------------------------ book dimension
def upsert_dim_books(wh: Warehouse, books_raw: DataFrame, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Merge the members of ``books_raw`` into the stored book dimension and return every member it ever had.

    Earlier members keep their keys, new ones get those after the largest; ``in_current`` tells whether a member still
    belongs to the books.  Without stored keys, they are first given to the loads before ``cutoff`` (UTC).
    """
    if not wh.exists("keys", "dim_books"):
        star.store_dimension(wh, "dim_books", silver.silver_books(books_raw.filter(F.col("ingestion_date") < _utc(cutoff))))
    current = star.store_dimension(wh, "dim_books", silver.silver_books(books_raw)).select(F.col("book_key").alias("_key"))
    keys = wh.read("keys", "dim_books", star.SCHEMAS["dim_books"])
    return keys.join(current, F.col("book_key") == F.col("_key"), "left").select(keys["*"], F.col("_key").isNotNull().alias("in_current"))
