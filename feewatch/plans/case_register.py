"""A register of deviation cases over successive control runs.

An operation id that deviates becomes a case once and keeps its number from then on; the case closes
while the id no longer deviates.  The register after each run is stored as one partition, and a run
works on the register of the run before it, so repeating a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.functions.fees import zero_money
from feewatch.operators.positions import with_positions
from feewatch.schemas import MONEY
from feewatch.sources.partitioned import PartitionedTable

_REGISTER = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("operation_id", T.StringType()),
    T.StructField("opened_run", T.IntegerType()), T.StructField("is_open", T.BooleanType()),
    T.StructField("priority_amount", MONEY), T.StructField("run", T.IntegerType())])


def deviating_ids(control: DataFrame) -> DataFrame:
    """Per deviating operation id its earliest date and the most money at stake."""
    deviates = F.col("is_deviation") == 1
    return (control.groupBy("operation_id").agg(
        F.min("operation_date").alias("first_date"), F.max(deviates).alias("_deviates"),
        F.max(F.when(deviates, F.col("priority_amount"))).alias("priority_amount"))
        .where("_deviates").drop("_deviates"))


def update_register(spark: SparkSession, store: str, run: int, control: DataFrame) -> DataFrame:
    """Enter the cases of control run ``run`` (1, 2, ...) and return the register after it.

    New cases are numbered on from the last one, by the date of their operation and then by its id.
    """
    table = PartitionedTable(spark, f"{store.rstrip('/')}/cases", _REGISTER, "run")
    before = table.read().where(F.col("run") == run - 1)
    found = deviating_ids(control)
    now = found.select("operation_id", F.col("priority_amount").alias("_now"))
    kept = before.join(now, "operation_id", "left").select(
        "number", "operation_id", "opened_run", F.col("_now").isNotNull().alias("is_open"),
        F.coalesce("_now", zero_money()).alias("priority_amount"))
    last = before.agg(F.max("number")).first()[0] or 0
    new = with_positions(found.join(before, "operation_id", "left_anti"),
                         [F.asc_nulls_last("first_date"), F.asc("operation_id")], "number").select(
        (F.col("number") + last).alias("number"), "operation_id", F.lit(run).alias("opened_run"),
        F.lit(True).alias("is_open"), "priority_amount")
    table.replace(kept.unionByName(new).withColumn("run", F.lit(run)), [run], gathered=True)
    return register_after(spark, store, run)


def register_after(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The register as it stood after a run: closed cases have nothing at stake."""
    table = PartitionedTable(spark, f"{store.rstrip('/')}/cases", _REGISTER, "run")
    return table.read().where(F.col("run") == run).select(
        F.format_string("CASE_%07d", "number").alias("case_id"), "operation_id", "opened_run", "is_open",
        "priority_amount")


__all__ = ["deviating_ids", "update_register", "register_after"]
