"""The fee control while operations and charges both arrive as streams, in any order.

Every micro-batch stores what has arrived, operations with their price and charges with their fee, and
publishes the control rows that are new: its operations with all their charges so far, and earlier
operations with the charges that come only now.  So each operation meets each of its charges once,
however late either is.

An operation without a charge is published with fee 0.  That row no longer counts as soon as a row of the
same operation id with a charge is published; readers leave it out.

All tables have one partition per micro-batch, which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feewatch.operators.control import (DEFAULT_TOLERANCE, add_control_status, add_fee_variance, attach_charges,
                                        coerce_inputs, price_operations)
from feewatch.schemas import ACTUAL_CHARGES, EXPECTED_ACTUAL, EXPECTED_ACTUAL_COLUMNS, OPERATION_COLUMNS
from feewatch.sources.partitioned import PartitionedTable
from feewatch.streaming.control import charges_of, run_stream

_BATCH = T.StructField("batch", T.LongType())
_PRICED = T.StructType([*EXPECTED_ACTUAL.fields[:13], _BATCH])
_FEES = T.StructType([*ACTUAL_CHARGES.fields[:2], _BATCH])
_PUBLISHED = T.StructType([*EXPECTED_ACTUAL.fields, T.StructField("is_charged", T.BooleanType()), _BATCH])


def _table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> PartitionedTable:
    return PartitionedTable(spark, f"{folder.rstrip('/')}/{name}", schema, "batch")


def arrivals(operations: DataFrame, charges: DataFrame) -> DataFrame:
    """Both streams as one: each row is an ``operation`` or a ``charge``."""
    return operations.select(F.struct(*OPERATION_COLUMNS).alias("operation")).unionByName(
        coerce_inputs(charges).select(F.struct("operation_id", "actual_fee").alias("charge")), allowMissingColumns=True)


def charged_control(priced: DataFrame, fees: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """The control rows of priced operations; ``is_charged`` tells whether a charge was found."""
    rows = attach_charges(priced, fees.withColumn("is_charged", F.lit(True)), ("is_charged",))
    return add_control_status(add_fee_variance(rows, tolerance), tolerance).select(
        *EXPECTED_ACTUAL_COLUMNS, F.coalesce("is_charged", F.lit(False)).alias("is_charged"))


def start_late_charges(operations: DataFrame, charges: DataFrame, rules: DataFrame, folder: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the control of both streams to the table under ``folder``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id)
        priced, fees = _table(spark, folder, "operations", _PRICED), _table(spark, folder, "charges", _FEES)
        new = batch.where(F.col("operation").isNotNull()).select("operation.*")
        priced.replace(price_operations(new, rules).withColumn("batch", number), [batch_id], gathered=True)
        fees.replace(batch.where(F.col("charge").isNotNull()).select("charge.*", number.alias("batch")), [batch_id],
                     gathered=True)
        now, earlier = F.col("batch") == batch_id, F.col("batch") < batch_id
        arrived, billed = priced.read(), fees.read()
        new = arrived.where(now).drop("batch")
        first = charged_control(new, charges_of(new, billed.where(now | earlier).drop("batch")))
        late = charged_control(arrived.where(earlier).drop("batch"), billed.where(now).drop("batch")).where("is_charged")
        _table(spark, folder, "control", _PUBLISHED).replace(
            first.unionByName(late).withColumn("batch", number), [batch_id], gathered=True)
    return run_stream(arrivals(operations, charges), checkpoint, handle, available_now)


def corrected_control(spark: SparkSession, folder: str) -> DataFrame:
    """The published control, without the rows that a later charge has corrected."""
    published = _table(spark, folder, "control", _PUBLISHED).read()
    charged = published.where("is_charged")
    waiting = published.where("not is_charged").join(charged.select("operation_id"), "operation_id", "left_anti")
    return charged.unionByName(waiting).select(*EXPECTED_ACTUAL_COLUMNS)


__all__ = ["arrivals", "charged_control", "start_late_charges", "corrected_control"]
