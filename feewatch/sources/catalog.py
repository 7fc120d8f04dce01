"""Named tables in the session catalog, for SQL users.

A stored table is rebuilt by dropping it and writing the query result anew into a new folder under
the session's shared folder, which the catalog then names.  Every rebuild has its own folder, so a
rebuild never collides with files an earlier session left behind, and a reader of the previous
version is never handed a half-written one.  Spark has no transaction across tables: during a
rebuild a reader may find the table missing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from feewatch.session import fresh_dir

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Return ``name`` if it is a plain identifier, optionally ``namespace.table``; else fail."""
    parts = name.split(".")
    if not 1 <= len(parts) <= 2 or not all(_IDENTIFIER.match(p) for p in parts):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def materialize_table(spark: SparkSession, df: DataFrame, namespace: str, table: str,
                      fmt: str = "parquet", bucket_by: str | None = None, buckets: int = 0) -> DataFrame:
    """Store ``df`` as ``namespace.table``, dropping any earlier table of that name; return it
    read back from the catalog.

    Tables in equally many buckets of the same column are joined on it without a shuffle.
    """
    check_identifier(namespace)
    check_identifier(table)
    full = f"{namespace}.{table}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    location = fresh_dir(spark, "tables", namespace, table)
    if buckets:
        df = df.repartition(buckets, bucket_by)  # one file for each bucket, not one for each task and bucket
    writer = df.write.format(fmt).option("path", location)
    (writer.bucketBy(buckets, bucket_by).sortBy(bucket_by) if buckets else writer).saveAsTable(full)
    return spark.table(full)


def analyze_table(spark: SparkSession, full_name: str) -> None:
    """Gather table and column statistics so the optimizer can size joins from them."""
    check_identifier(full_name)
    spark.sql(f"ANALYZE TABLE {full_name} COMPUTE STATISTICS FOR ALL COLUMNS")


__all__ = ["check_identifier", "materialize_table", "analyze_table"]
