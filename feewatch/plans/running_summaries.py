"""The four standard summaries, kept current while charges arrive in batches.

The operations are priced once.  A batch of charges then changes the summaries only by what it adds
and takes away: every charge adds a control row, and an operation's first charge takes away the row
that counted it as not charged.  These signed sums are stored per batch and are a few rows each, so the
summaries after any batch are the sum of the batches up to it, and a batch that is delivered again
replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.operators.control import control_of_priced, price_operations
from feewatch.operators.summaries import SUMMED, grouping_sets_summary, summed_rows
from feewatch.schemas import ACTUAL_CHARGES, EXPECTED_ACTUAL_COLUMNS
from feewatch.sources.partitioned import PartitionedTable

GROUPS = ["product_type", "channel", "client_segment"]
_SUMS = T.StructType([
    *(T.StructField(c, T.StringType()) for c in GROUPS),
    *(T.StructField(c, T.LongType()) for c in ("_rows", "is_deviation")),
    *(T.StructField(c, T.DecimalType(38, 2)) for c in SUMMED if c != "is_deviation"),
    T.StructField("batch", T.IntegerType())])
_BILLED = T.StructType([T.StructField("operation_id", T.StringType()), T.StructField("batch", T.IntegerType())])
_PRICED = [*EXPECTED_ACTUAL_COLUMNS[:12], "expected_fee"]


def _tables(spark: SparkSession, store: str) -> tuple[PartitionedTable, PartitionedTable, str]:
    base = store.rstrip("/")
    return (PartitionedTable(spark, f"{base}/sums", _SUMS, "batch"),
            PartitionedTable(spark, f"{base}/billed", _BILLED, "batch"), f"{base}/priced")


def _store_sums(sums: PartitionedTable, changes: DataFrame, batch: int) -> None:
    summed = summed_rows(changes, GROUPS, "_sign").withColumn("batch", F.lit(batch))
    sums.replace(summed.select(*[F.col(f.name).cast(f.dataType) for f in _SUMS]), [batch])


def start_summaries(spark: SparkSession, store: str, operations: DataFrame, rules: DataFrame) -> None:
    """Begin with batch 1: all operations, priced under the rules, and no charges."""
    sums, _, priced = _tables(spark, store)
    price_operations(operations, rules).select(*_PRICED).write.mode("overwrite").parquet(priced)
    nothing = spark.createDataFrame([], ACTUAL_CHARGES)
    control = control_of_priced(spark.read.parquet(priced), nothing)
    _store_sums(sums, control.withColumn("_sign", F.lit(1)), 1)


def add_charges(spark: SparkSession, store: str, batch: int, charges: DataFrame) -> None:
    """Add the charges of batch 2, 3, ...; batches come in order, and the same one may come again."""
    if batch < 2:
        raise ValueError("the first batch holds the operations")
    sums, billed, path = _tables(spark, store)
    ids = charges.select("operation_id").distinct()
    priced = spark.read.parquet(path).join(ids, "operation_id", "left_semi")
    earlier = billed.read().where(F.col("batch") < batch)
    added = control_of_priced(priced, charges).withColumn("_sign", F.lit(1))
    not_charged = priced.join(earlier, "operation_id", "left_anti")
    taken = control_of_priced(not_charged, charges.limit(0)).withColumn("_sign", F.lit(-1))
    _store_sums(sums, added.unionByName(taken), batch)
    billed.replace(ids.withColumn("batch", F.lit(batch)), [batch], gathered=True)


def summaries_after(spark: SparkSession, store: str, batch: int) -> DataFrame:
    """The four standard summaries as they stood after a batch."""
    sums = _tables(spark, store)[0].read().where(F.col("batch") <= batch)
    current = sums.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in ("_rows", *SUMMED)])
    return grouping_sets_summary(current, rows=F.sum("_rows"))


__all__ = ["start_summaries", "add_charges", "summaries_after"]
