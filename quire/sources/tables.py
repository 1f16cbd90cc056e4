"""Table schemas and readers for the landed inputs and the layered warehouse.

Input tables are Parquet datasets named after the table (``<folder>/<name>.parquet``).
Layer tables (bronze, silver, gold) live under a warehouse root as versioned
folders of Parquet parts (see ``quire.sources.versions``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import ensure_checkpoint_dir
from quire.sources.versions import TableChanged, TableFolder, Version

MONEY = T.DecimalType(18, 2)

BOOKS_RAW = T.StructType([
    T.StructField("_seq", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingestion_date", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

QUOTES_RAW = T.StructType([
    T.StructField("_seq", T.LongType()),
    T.StructField("quote", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("ingestion_date", T.TimestampType()),
])

ECOMMERCE_RAW = T.StructType([
    T.StructField("_seq", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingestion_date", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

GEOCODING_RAW = T.StructType([
    T.StructField("_seq", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingestion_date", T.TimestampType()),
])

LIBRAIRIES_RAW = T.StructType([
    T.StructField("_seq", T.LongType()),
    T.StructField("nom_librairie", T.StringType()),
    T.StructField("adresse", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("contact_nom", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("contact_telephone", T.StringType()),
    T.StructField("ca_annuel", T.DoubleType()),
    T.StructField("date_partenariat", T.StringType()),
    T.StructField("specialite", T.StringType()),
    T.StructField("ingestion_date", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

BRONZE_SCHEMAS = {
    "books_raw": BOOKS_RAW,
    "quotes_raw": QUOTES_RAW,
    "ecommerce_raw": ECOMMERCE_RAW,
    "geocoding_raw": GEOCODING_RAW,
    "librairies_raw": LIBRAIRIES_RAW,
}

# Natural key of each bronze table: what makes two rows "the same record".
BRONZE_NATURAL_KEYS = {
    "books_raw": ["title"],
    "quotes_raw": ["quote"],
    "ecommerce_raw": ["product_name", "category", "price"],
    "geocoding_raw": ["address"],
    "librairies_raw": ["nom_librairie"],
}


def read_input(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the landed input table ``name`` from ``folder``.

    Passing ``columns`` prunes the scan explicitly; Catalyst prunes further
    from the plan that consumes it.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Warehouse:
    """Layer tables stored as versioned folders of Parquet parts, ``<root>/<layer>/<table>``.

    ``history`` optionally names a folder of bronze tables that were landed
    before this warehouse existed (``<history>/<table>.parquet``); reads of a
    bronze table then cover that history plus everything appended here, until
    a job rewrites the table, history included.
    """

    LAYERS = ("bronze", "silver", "gold")

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history.rstrip("/") if history else None

    # -- paths and existence -------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def files(self, layer: str, table: str) -> TableFolder:
        return TableFolder(self.spark, self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        """A table exists once it was written (it may hold no rows)."""
        return self.files(layer, table).current().number > 0

    def ensure_layers(self, bronze_schemas: dict[str, T.StructType] | None = None) -> list[str]:
        """Create the three layer folders and empty bronze tables when absent.

        Existing tables are left untouched.  Returns the tables created.
        """
        created = []
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for layer in self.LAYERS:
            folder = hadoop.Path(f"{self.root}/{layer}")
            folder.getFileSystem(conf).mkdirs(folder)
        for table, schema in (bronze_schemas or BRONZE_SCHEMAS).items():
            if not self.exists("bronze", table):
                self.append("bronze", table, self.spark.createDataFrame([], schema), "init")
                created.append(f"bronze.{table}")
        return created

    # -- reads -----------------------------------------------------------------
    def read(self, layer: str, table: str, schema: T.StructType | str | None = None, version: Version | None = None) -> DataFrame:
        """Read a layer table as of its latest (or the given) version; bronze reads include the landed history.

        A table that was never written is empty if its schema is known.
        """
        if schema is None and layer == "bronze":
            schema = BRONZE_SCHEMAS.get(table)
        files = self.files(layer, table)
        version = version or files.current()
        parts = []
        if layer == "bronze" and self.history and not version.notes.get("covers_history"):
            parts.append(self.spark.read.parquet(f"{self.history}/{table}.parquet"))
        if version.parts:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            parts.append(reader.parquet(*files.paths(version)))
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {layer}.{table} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra, allowMissingColumns=True)
        return out

    def open_to_sql(self, empty: dict[str, str] | None = None) -> None:
        """Register every stored layer table in the session's catalog as the view ``<layer>.<table>`` of its latest version.

        ``empty`` gives schemas of tables (``layer.table``) that are registered without rows if they were never written.
        """
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        views = {}
        for name, schema in (empty or {}).items():
            fields = T.StructType.fromDDL(schema).fields
            views[name] = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}' for f in fields)} WHERE false"
        for layer in self.LAYERS:
            folder = hadoop.Path(f"{self.root}/{layer}")
            fs = folder.getFileSystem(conf)
            for table in [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []:
                files = self.files(layer, table)
                if paths := files.paths(files.current()):
                    views[f"{layer}.{table}"] = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
        for name, query in views.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    # -- writes ----------------------------------------------------------------
    def append(self, layer: str, table: str, df: DataFrame, write_id: str | None = None, base: Version | None = None) -> str:
        """Add ``df`` as a part of the table and return the part's path.

        Writing again with the same ``write_id`` replaces that part, so a retried write adds nothing.  Appends by other
        writers don't get in the way, unless ``base`` names the version that the rows were made for.
        """
        files = self.files(layer, table)
        part = write_id or uuid.uuid4().hex
        folder = files.write(df, part)
        while True:
            version = base or files.current()
            try:
                files.commit(version, version.parts | {part: folder})
                return f"{files.path}/{folder}"
            except TableChanged:
                if base:
                    raise

    def overwrite(self, layer: str, table: str, df: DataFrame, notes: dict | None = None) -> None:
        """Replace the table's contents with ``df``, which may read the table itself.

        Readers see the old contents until all of the new ones are written.  The old parts stay on disk
        (``TableFolder.unused`` lists them).  Fails without a change if another writer was faster.
        """
        files = self.files(layer, table)
        base = files.current()
        files.commit(base, {"all": files.write(df)}, notes)

    def merge(self, layer: str, table: str, key: str, removed: DataFrame, added: DataFrame, base: Version, notes: dict | None = None) -> None:
        """Take the rows whose ``key`` is in ``removed`` out of the table and put those of ``added`` in, in one step.

        Both may have been read from the table, as of the version ``base``.  Only parts that hold removed rows are written
        anew.  A landed history that holds some is taken over into the table, once.
        """
        files = self.files(layer, table)
        ensure_checkpoint_dir(self.spark)
        gone = removed.select(key).distinct().checkpoint()
        parts, notes, left = dict(base.parts), dict(notes or {}), []
        if parts:
            part = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("part")
            met = self.spark.read.parquet(*files.paths(base)).select(key, part).join(gone, key, "left_semi")
            hit = {row.part for row in met.select("part").distinct().collect()}
            parts = {name: folder for name, folder in parts.items() if folder not in hit}
            if hit:
                left.append(self.spark.read.parquet(*[f"{files.path}/{folder}" for folder in hit]))
        if layer == "bronze" and self.history and not base.notes.get("covers_history"):
            history = self.spark.read.parquet(f"{self.history}/{table}.parquet")
            if not history.join(gone, key, "left_semi").isEmpty():
                left.append(history)
                notes["covers_history"] = True
        rows = added
        for old in left:
            rows = rows.unionByName(old.join(gone, key, "left_anti"), allowMissingColumns=True)
        files.commit(base, parts | {f"merge-{base.number}": files.write(rows, "merge")}, notes)

    def count_rows(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()
