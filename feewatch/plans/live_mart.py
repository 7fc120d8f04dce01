"""The mart behind views that all switch to a new version at once.

Every refresh writes its six tables to folders of its own and then adds one row to a small table of
published versions.  The views read the version named last there, so a reader finds all tables of one
refresh, and a refresh that stops midway changes nothing for anybody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feewatch.operators.control import build_whole_control
from feewatch.plans.reports import OPERATION_LEVEL, derived_reports
from feewatch.session import run_id
from feewatch.sources.catalog import check_identifier


def store_table(df: DataFrame, folder: str, name: str, version: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of a version that no reader sees yet, and return it read back."""
    path = f"{folder.rstrip('/')}/{check_identifier(name)}/version={version}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(spark: SparkSession, folder: str, namespace: str, tables: dict[str, DataFrame],
                   version: str | None = None) -> None:
    """Write all ``tables`` as a new version under ``folder`` and show it as views ``namespace.<name>``.

    With ``version``, the operation-level table is stored under it already and is not written again.
    """
    base = folder.rstrip("/")
    written = {OPERATION_LEVEL} if version else set()
    version = version or run_id()
    for name, df in tables.items():
        if name not in written:
            store_table(df, base, name, version)
    # One file, put in place by one renaming: this is the step that readers see.
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("append").parquet(f"{base}/published"))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {check_identifier(namespace)}")
    for name, df in tables.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {columns} FROM parquet.`{base}/{name}` "
                  f"WHERE version = (SELECT max(version) FROM parquet.`{base}/published`)")


def refresh_mart(spark: SparkSession, folder: str, operations: DataFrame, rules: DataFrame,
                 charges: DataFrame, namespace: str = "live_mart", top_n: int = 100) -> None:
    """Work out the six mart tables anew and replace them for all readers in one step."""
    version = run_id()
    control = store_table(build_whole_control(operations, rules, charges), folder, OPERATION_LEVEL, version)
    publish_tables(spark, folder, namespace, derived_reports(control, top_n), version)


__all__ = ["store_table", "publish_tables", "refresh_mart"]
