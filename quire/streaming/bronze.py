"""Continuous bronze loads with Structured Streaming.

Fetched pages and geocoder replies are read as file streams.  Extraction is
the same column logic as the batch loads.  Each micro-batch is written by
``foreachBatch`` into sub-folders named after the batch id, and the ``_seq``
base of a batch is recorded before its rows are written, so a batch replayed
after a failure rewrites exactly the same rows: every card lands once however
often the job stops and restarts.

The quote site's stop rule needs state: per crawl, a page is accepted only
once every lower page is known to be good.  ``applyInPandasWithState`` keeps,
per crawl, the highest page up to which all pages are good, the first bad page
seen, and the good pages still waiting for a gap below them to fill.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quire.operators.numbering import global_positions
from quire.plans import extract
from quire.plans.layers import BOOK_LOAD, GEOCODE_LOAD, QUOTE_LOAD
from quire.sources.tables import BRONZE_SCHEMAS, Warehouse

CRAWL_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("site", T.StringType()), T.StructField("page_no", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType())])

GEOCODER_REPLIES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("address", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType())])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, table: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, or in its table ``table``.

    A table is one file or a folder of part files.  Its last letter is written as a pattern, because Spark takes
    a plain path for a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder}/{table}.parque[t]" if table else folder)


class BronzeBatchWriter:
    """``foreachBatch`` sink appending a micro-batch to a bronze table, idempotently.

    The load rows (with their source keys) go to the table ``streams/<name>_rows``
    and the bronze rows, with ``_seq`` after the table's largest value, to the
    bronze table; both as parts named after the batch id.
    """

    def __init__(self, wh: Warehouse, name: str, table: str, order: list[str]):
        self.wh, self.name, self.table, self.order = wh, name, table, order

    def _seq_base(self, batch_id: int) -> int:
        """The recorded ``_seq`` base of a batch, or a new one recorded now."""
        spark = self.wh.spark
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.wh.root}/streams/{self.name}/seq_base/{batch_id:012d}")
        fs = path.getFileSystem(conf)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):  # else the write was cut short
            return int(spark.read.text(path.toString()).first()[0])
        current = self.wh.read("bronze", self.table).agg(F.max("_seq")).first()[0]
        base = 0 if current is None else int(current) + 1
        spark.createDataFrame([(str(base),)], "value string").coalesce(1).write.mode("overwrite").text(path.toString())
        return base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id:012d}"
        rows = self.wh.spark.read.parquet(self.wh.append("streams", f"{self.name}_rows", batch, folder))
        if rows.isEmpty():
            return
        base = self._seq_base(batch_id)
        numbered = global_positions(rows, [F.col(c).asc() for c in self.order])
        schema = BRONZE_SCHEMAS[self.table]
        out = numbered.withColumn("_seq", F.col("_gpos") + F.lit(base)).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        self.wh.append("bronze", self.table, out, write_id=f"stream-{self.name}-{folder}")


def _run(stream: DataFrame, writer, checkpoint: str, query_name: str) -> None:
    query = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
             .queryName(query_name).trigger(availableNow=True).start())
    query.awaitTermination()


def _stream_rows(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    return wh.read("streams", f"{name}_rows", schema)


# ------------------------------------------------------------------ books
def stream_load_bronze_books(wh: Warehouse, pages: DataFrame, checkpoint: str) -> DataFrame:
    """Run the book load over every page available in the stream and return all
    rows loaded by this stream so far (one per card)."""
    wh.ensure_layers()
    cards = extract.extract_books(pages).select(*[f.name for f in BOOK_LOAD.fields])
    _run(cards, BronzeBatchWriter(wh, "books", "books_raw", ["fetch_id", "card_no"]), checkpoint, "bronze_books")
    return _stream_rows(wh, "books", BOOK_LOAD)


# ------------------------------------------------------------------ geocodes
class GeocodeBatchWriter(BronzeBatchWriter):
    """Loads the loadable replies of a batch and quarantines the others."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejected = batch.filter(F.col("reason").isNotNull()).select("request_id", "address", "reason")
            rejected.write.mode("overwrite").parquet(
                f"{self.wh.root}/quarantine/geocoder_replies_stream/batch-{batch_id:012d}")
            loaded = batch.filter(F.col("reason").isNull()).select(*[f.name for f in GEOCODE_LOAD.fields])
            super().__call__(loaded, batch_id)
        finally:
            batch.unpersist()


def stream_load_bronze_geocodes(wh: Warehouse, replies: DataFrame, checkpoint: str) -> DataFrame:
    """Run the geocode load over every reply available in the stream; return all loaded rows."""
    wh.ensure_layers()
    fields = extract.geocode_fields(replies.select("request_id", "address", "status", "body"))
    staged = fields.select("*", F.current_timestamp().alias("ingestion_date"))
    _run(staged, GeocodeBatchWriter(wh, "geocodes", "geocoding_raw", ["request_id"]), checkpoint, "bronze_geocodes")
    return _stream_rows(wh, "geocodes", GEOCODE_LOAD)


# ------------------------------------------------------------------ quotes
_PAGE_IN = T.StructType([
    T.StructField("crawl_id", T.LongType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.LongType()), T.StructField("good", T.BooleanType()),
    T.StructField("html", T.StringType())])
_PAGE_OUT = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("html", T.StringType())])
_CRAWL_STATE = T.StructType([
    T.StructField("frontier", T.LongType()), T.StructField("bad_from", T.LongType()),
    T.StructField("pending", T.StringType())])


def accept_quote_pages(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per crawl: emit each good page once every lower page is known good and
    no bad page lies at or below it; hold the others in state."""
    if state.exists:
        frontier, bad_from, pending_json = state.get
        pending = json.loads(pending_json)
    else:
        frontier, bad_from, pending = 0, None, []
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if row.good:
                pending.append([int(row.page_no), int(row.fetch_id), row.html])
            elif bad_from is None or row.page_no < bad_from:
                bad_from = int(row.page_no)
    if bad_from is not None:
        pending = [p for p in pending if p[0] < bad_from]
    out = []
    progressed = True
    while progressed:
        progressed = False
        ready = [p for p in pending if p[0] <= frontier + 1]
        if ready:
            out.extend(ready)
            pending = [p for p in pending if p[0] > frontier + 1]
            if any(p[0] == frontier + 1 for p in ready):
                frontier += 1
                progressed = True
    state.update((frontier, bad_from, json.dumps(pending)))
    yield pd.DataFrame({"fetch_id": [p[1] for p in out], "html": [p[2] for p in out]},
                       columns=["fetch_id", "html"]).astype({"fetch_id": "int64"})


def stream_load_bronze_quotes(wh: Warehouse, pages: DataFrame, checkpoint: str) -> DataFrame:
    """Run the quote load over every page available in the stream, pages of a
    crawl arriving in any order; return all loaded rows."""
    wh.ensure_layers()
    quotes = pages.filter(F.col("site") == extract.QUOTES_SITE)
    good = (F.col("status") == 200) & F.col("html").isNotNull() & F.coalesce(
        extract._has_quote_card(F.col("html")), F.lit(False))
    staged = quotes.select("crawl_id", "fetch_id", "page_no", good.alias("good"),
                           F.when(good, F.col("html")).alias("html"))
    accepted = staged.groupBy("crawl_id").applyInPandasWithState(
        accept_quote_pages, _PAGE_OUT, _CRAWL_STATE, "append", GroupStateTimeout.NoTimeout)
    # The filter also turns the state function's rows into Spark's binary ones, which the parser's input must be.
    cards = extract.quote_cards(accepted.filter("html is not null")).select(
        "fetch_id", "card_no", "quote", "author", "tags", F.current_timestamp().alias("ingestion_date"))
    _run(cards, BronzeBatchWriter(wh, "quotes", "quotes_raw", ["fetch_id", "card_no"]), checkpoint, "bronze_quotes")
    return _stream_rows(wh, "quotes", QUOTE_LOAD)
