"""Reading whole tables from a relational database over JDBC.

The table name is checked to be a plain (optionally namespaced) identifier before any connection
is made.  The read is split into parallel range queries when a numeric or date partition column
and its bounds are given, so a large table is not pulled through one connection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feewatch.sources.catalog import check_identifier

DEFAULT_TABLE = "mart.expected_actual_operation_level"


def jdbc_url(host: str, port: int, database: str, driver: str = "postgresql") -> str:
    return f"jdbc:{driver}://{host}:{port}/{database}"


def read_jdbc_table(spark: SparkSession, url: str, user: str, table: str = DEFAULT_TABLE,
                    password: str | None = None, password_env: str = "PGPASSWORD",
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, extra: dict | None = None) -> DataFrame:
    """Every row of ``table``; the password comes from the argument or the environment."""
    check_identifier(table)
    options = {"url": url, "dbtable": table, "user": user,
               "password": password if password is not None else os.environ.get(password_env, "")}
    if partition_column:
        check_identifier(partition_column)
        options.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                        "upperBound": str(upper_bound),
                        "numPartitions": str(num_partitions or 8)})
    options.update(extra or {})
    return spark.read.format("jdbc").options(**options).load()


__all__ = ["DEFAULT_TABLE", "jdbc_url", "read_jdbc_table"]
