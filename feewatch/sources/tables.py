"""Reading the control's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the query finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feewatch.session import fresh_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as a lazy Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of the folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, so reuse costs a scan."""
    path = fresh_dir(df.sparkSession, "stored", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def control_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``operations``, ``tariff_rules`` and ``actual_charges``: the inputs of the fee control."""
    ops, rules, charges = read_tables(spark, folder, "operations", "tariff_rules",
                                      "actual_charges")
    return ops, rules, charges
