"""Copy gold tables to an external relational database for reporting tools.

Each table is written with Spark's JDBC writer, in parallel from its
partitions with batched inserts; ``max_connections`` caps the partitions
writing at once so the database is not flooded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

GOLD_TABLES = ["dim_books", "dim_authors", "dim_geo", "dim_products", "fact_sales_books",
               "fact_sales_products", "fact_sales"]


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], schema: str = "gold",
                  mode: str = "overwrite", max_connections: int = 8, batch_size: int = 10000) -> dict[str, str]:
    """Write every DataFrame of ``tables`` to ``<schema>.<name>`` at ``url``; returns name -> target table."""
    written = {}
    for name, df in tables.items():
        target = f"{schema}.{name}" if schema else name
        (df.coalesce(max_connections).write.mode(mode)
         .option("batchsize", str(batch_size))
         .jdbc(url, target, properties=properties))
        written[name] = target
    return written
