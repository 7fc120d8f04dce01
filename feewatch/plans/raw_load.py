"""Loading the six raw tables from headed CSV files under the fixed schema.

Every file is read by column position under its schema; an unparsable value fails the load.  All
six inputs are read and checked before any table is replaced, so a strict load that finds
violations leaves the earlier tables untouched.  Each table is then replaced whole and its
statistics are gathered for the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch.operators.quality import constraint_violations
from feewatch.schemas import RAW_TABLES
from feewatch.session import ensure_checkpoint_dir
from feewatch.sources.catalog import analyze_table, materialize_table
from feewatch.sources.files import read_csv_typed


class ConstraintViolation(RuntimeError):
    """Raised by a strict load when the inputs break the fixed schema's constraints."""


def load_raw_tables(spark: SparkSession, csv_dir: str, namespace: str = "raw",
                    strict: bool = False, analyze: bool = True, buckets: int = 0) -> DataFrame:
    """Replace ``namespace.<table>`` for the six raw tables from ``csv_dir/<table>.csv``.

    Returns one row per table: rows loaded and the sum of its constraint violations.  With ``buckets``,
    operations and charges are stored in as many buckets of their operation id, which saves every later
    control its largest shuffle.
    """
    ensure_checkpoint_dir(spark)
    base = csv_dir.rstrip("/")
    # Parse every file fully once (FAILFAST surfaces bad values here) and keep the parsed rows.
    parsed = {name: read_csv_typed(spark, f"{base}/{name}.csv", schema).checkpoint(eager=True)
              for name, schema in RAW_TABLES.items()}
    violations = {r["table_name"]: r["violations"] for r in
                  constraint_violations(parsed).groupBy("table_name")
                  .agg(F.sum("violations").alias("violations")).collect()}
    if strict and any(violations.values()):
        broken = {t: v for t, v in violations.items() if v}
        raise ConstraintViolation(f"constraint violations in the inputs: {broken}")
    rows = []
    for name, df in parsed.items():
        stored = materialize_table(spark, df, namespace, name, bucket_by="operation_id",
                                   buckets=buckets if name in ("operations", "actual_charges") else 0)
        if analyze:
            analyze_table(spark, f"{namespace}.{name}")
        rows.append((name, stored.count(), int(violations.get(name, 0))))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint")


__all__ = ["ConstraintViolation", "load_raw_tables"]
