"""Continuous sales feeds: the book sales fact and daily revenue.

Sales lines arrive as files, some of them again much later.  The fact leaves out lines that it already holds.  Daily
revenue drops copies by ``dropDuplicates('line_id')``, whose state lives in the state store (RocksDB when the session
does not choose another provider) and is checkpointed, so restarts neither lose nor repeat a line.  No watermark bounds
that state: lines may arrive in any order, and only the full set of seen ids makes the drop exact.

The deduplicated lines are written once by a file sink (exactly-once through its commit log) and aggregated in complete
mode, one row per day; each micro-batch writes the whole table as a new snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import line_amount, money_sum, utc_date
from quire.plans import gold, star
from quire.session import stored
from quire.sources.tables import Warehouse
from quire.sources.versions import Version

PURCHASE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("receipt_id", T.LongType()),
    T.StructField("shop_name", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()), T.StructField("book_title", T.StringType()),
    T.StructField("author_name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(18, 2)), T.StructField("quantity", T.LongType()),
    T.StructField("sold_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAILY_SCHEMA = "sales_date date, lines bigint, quantity bigint, revenue decimal(38,2)"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def lines_once(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once across the whole stream."""
    return lines.dropDuplicates(["line_id"])


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str):
    return (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").queryName(name).trigger(availableNow=True).start())


def stream_fact_sales(wh: Warehouse, lines: DataFrame, dims: dict[str, DataFrame], checkpoint: str) -> DataFrame:
    """Append fact rows for every line not stored before to ``gold/fact_sales`` and return the stored fact.

    The stored fact itself tells which lines are known: a copy has the sale date of its first delivery, so each batch is
    compared with the stored lines of its own dates only.  No state grows with the stream, and a copy of any age is found.
    A batch that is run again replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"stream-{batch_id:012d}"
        base = wh.files("gold", "fact_sales").current()
        others = Version(base.number, {name: folder for name, folder in base.parts.items() if name != part})
        fact = stored(gold.fact_sales(batch, *dims.values()))
        dates = [row.sales_date for row in fact.select("sales_date").distinct().collect()]  # as many as days
        known = wh.read("gold", "fact_sales", star.SCHEMAS["fact_sales"], others).filter(F.col("sales_date").isin(dates)).select("line_id")
        wh.append("gold", "fact_sales", fact.join(known, "line_id", "left_anti").sortWithinPartitions("sales_date"), part, base)

    query = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .queryName("fact_sales_stream").trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.read("gold", "fact_sales", star.SCHEMAS["fact_sales"])


def stream_daily_revenue(lines: DataFrame, lines_path: str, daily_path: str, checkpoints: str) -> DataFrame:
    """Keep the daily revenue table current: deduplicated lines go to
    ``lines_path``; their per-day totals are rewritten to ``daily_path`` as one
    snapshot folder per micro-batch.  Returns the latest snapshot."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    once = lines_once(lines).select("line_id", "quantity", "unit_price", "sold_at")
    _start_file_sink(once, lines_path, f"{checkpoints}/lines", "sales_lines_once").awaitTermination()

    kept = spark.readStream.schema(once.schema).parquet(lines_path)
    daily = (kept.groupBy(utc_date("sold_at").alias("sales_date"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                  money_sum(line_amount("quantity", "unit_price")).alias("revenue")))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{daily_path}/snapshot-{batch_id:012d}")

    query = (daily.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", f"{checkpoints}/daily").queryName("daily_revenue")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_snapshot(spark, daily_path)


def latest_snapshot(spark: SparkSession, daily_path: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(daily_path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return spark.createDataFrame([], DAILY_SCHEMA)
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("snapshot-"))
    if not names:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{daily_path}/{names[-1]}")
