"""The fee control over operations arriving as a stream.

Operations are read with the file source under their fixed schema, in arrival (file) order; tariff
rules and charges are reference tables.  Each micro-batch is handled as a small batch job:

* unless it is large, its operation ids are broadcast, and the charges are cut to those ids by a semi join
  while they are scanned, so a small micro-batch never shuffles the whole charge table;
* the control of the micro-batch is the batch control over its rows and their charges.

Exactly once.  Progress (offsets) is checkpointed by Structured Streaming in a folder on shared
storage.  The control table is partitioned by micro-batch, and a batch that is replayed after a stop
replaces its own partition, so it neither loses nor repeats rows.  Running totals are kept as versions
``totals/<n>-<attempt>``: version ``n`` is the last committed version of an earlier batch plus the
micro-batch's partial sums, so a replayed batch rebuilds the same totals.  State stays one row per
group (product, week), so late rows count however late they arrive and nothing has to be dropped
by a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feewatch.functions.dates import week_start
from feewatch.operators.control import build_expected_actual
from feewatch.operators.sizing import BROADCAST_ROW_LIMIT
from feewatch.schemas import EXPECTED_ACTUAL, MONEY_SUM, OPERATIONS, SUMMARY_MEASURES
from feewatch.session import run_id
from feewatch.sources.partitioned import PartitionedTable
from feewatch.sources.publish import latest_complete

_BATCH_NAME_WIDTH = 12


def operations_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      batch_bytes: int = 1 << 30, schema: T.StructType = OPERATIONS) -> DataFrame:
    """Operations, or rows of another ``schema``, read as a stream of the Parquet files in ``folder``
    whose names match ``file_glob``, in arrival order, about ``batch_bytes`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("pathGlobFilter", file_glob).parquet(folder))


def table_stream(spark: SparkSession, path: str, schema: T.StructType = OPERATIONS,
                 batch_bytes: int = 1 << 30) -> DataFrame:
    """Rows of one stored table as a stream: a folder of part files or a single file.

    A path without files fails here instead of giving an empty stream.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"nothing to stream: {path}")
    if fs.isFile(jvm_path):
        folder, name = path.rsplit("/", 1)
        return operations_stream(spark, folder, name, batch_bytes, schema)
    if not any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(jvm_path)):
        raise FileNotFoundError(f"no part files to stream: {path}")
    return operations_stream(spark, path, batch_bytes=batch_bytes, schema=schema)


def charges_of(operations: DataFrame, charges: DataFrame) -> DataFrame:
    """``charges`` cut to the ids of ``operations``, if these can be broadcast; else all of them."""
    if operations.count() > BROADCAST_ROW_LIMIT:
        return charges  # the join with the operations drops the others in the same shuffle
    ids = F.broadcast(operations.select("operation_id").distinct())
    return charges.join(ids, "operation_id", "left_semi")


def control_of_batch(operations: DataFrame, rules: DataFrame, charges: DataFrame) -> DataFrame:
    """The control of one micro-batch."""
    return build_expected_actual(operations, rules, charges_of(operations, charges))


def batch_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """A control table with one partition per micro-batch."""
    schema = T.StructType([*EXPECTED_ACTUAL.fields, T.StructField("batch", T.LongType())])
    return PartitionedTable(spark, folder, schema, "batch")


def _batch_name(batch_id: int) -> str:
    return str(batch_id).zfill(_BATCH_NAME_WIDTH)


def run_stream(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
               available_now: bool) -> StreamingQuery:
    """Hand every micro-batch to ``handle``, keeping progress in the folder ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_control_sink(operations: DataFrame, rules: DataFrame, charges: DataFrame, sink: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the control rows of every micro-batch to the Parquet table at ``sink``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_table(batch.sparkSession, sink).replace(
            control_of_batch(batch, rules, charges).withColumn("batch", F.lit(batch_id)), [batch_id], gathered=True)
    return run_stream(operations, checkpoint, handle, available_now)


def read_control_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The control rows that a control sink holds."""
    return batch_table(spark, sink).read().drop("batch")


def _partial_sums(control: DataFrame, group: F.Column, name: str) -> DataFrame:
    """Additive per-group sums of one micro-batch (ratios are derived from them on read)."""
    return control.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("is_deviation").cast("long").alias("deviations"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("expected_fee").cast(MONEY_SUM).alias("total_expected_fee"),
        F.sum("actual_fee").cast(MONEY_SUM).alias("total_actual_fee"),
        F.sum("fee_diff").cast(MONEY_SUM).alias("total_fee_diff"),
        F.sum("potential_loss").cast(MONEY_SUM).alias("total_potential_loss"),
        F.sum("overcharge_amount").cast(MONEY_SUM).alias("total_overcharge_amount"),
        F.sum("abs_fee_diff").cast(MONEY_SUM).alias("total_abs_fee_diff"))


_ADDITIVE = ["operations", "deviations", "total_amount", "total_expected_fee",
             "total_actual_fee", "total_fee_diff", "total_potential_loss",
             "total_overcharge_amount", "total_abs_fee_diff"]


def _merge_totals(spark: SparkSession, folder: str, batch_id: int, partial: DataFrame,
                  name: str) -> None:
    root = folder.rstrip("/")
    current = _batch_name(batch_id)
    previous = latest_complete(spark, root, before=current)
    parts = partial
    if previous is not None:
        parts = spark.read.parquet(previous).unionByName(partial)
    merged = parts.groupBy(name).agg(*[
        (F.sum(c).cast("long") if c in ("operations", "deviations") else F.sum(c).cast(MONEY_SUM))
        .alias(c) for c in _ADDITIVE])
    merged.write.parquet(f"{root}/{current}-{run_id()}")


def start_totals_sink(operations: DataFrame, rules: DataFrame, charges: DataFrame,
                      group: F.Column, name: str, folder: str, checkpoint: str,
                      keep: Callable[[DataFrame], DataFrame] | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running per-group totals of the control in versions under ``folder``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            control = control_of_batch(batch, rules, charges)
            if keep is not None:
                control = keep(control)
            _merge_totals(batch.sparkSession, folder, batch_id,
                          _partial_sums(control, group, name), name)
        finally:
            batch.unpersist()
    return run_stream(operations, checkpoint, handle, available_now)


def current_totals(spark: SparkSession, folder: str) -> DataFrame | None:
    version = latest_complete(spark, folder)
    return spark.read.parquet(version) if version else None


def product_summary(totals: DataFrame) -> DataFrame:
    """The per-product control summary from running totals."""
    rows = F.col("operations").cast("double")
    return totals.select(
        "product_type", *[c for c in SUMMARY_MEASURES[:8]],
        F.try_divide(F.col("total_abs_fee_diff").cast("double"), rows).alias("avg_abs_fee_diff"),
        F.try_divide(F.col("deviations").cast("double"), rows).alias("deviation_rate"))


def weekly_loss(totals: DataFrame) -> DataFrame:
    """Weekly loss from running totals."""
    return totals.select("week_start", "operations", "deviations",
                         F.col("total_potential_loss").alias("potential_loss"))


def start_product_summary(operations: DataFrame, rules: DataFrame, charges: DataFrame,
                          folder: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    return start_totals_sink(operations, rules, charges, F.col("product_type"), "product_type",
                             folder, checkpoint, available_now=available_now)


def start_weekly_loss(operations: DataFrame, rules: DataFrame, charges: DataFrame, folder: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Weekly totals by the Monday starting the operation date's week; null dates left out."""
    def dated(control: DataFrame) -> DataFrame:
        return control.where(F.col("operation_date").isNotNull())
    return start_totals_sink(operations, rules, charges, week_start(F.col("operation_date")),
                             "week_start", folder, checkpoint, keep=dated,
                             available_now=available_now)


__all__ = ["operations_stream", "table_stream", "charges_of", "control_of_batch", "batch_table", "run_stream", "start_control_sink", "read_control_sink",
           "start_totals_sink",
           "current_totals", "product_summary", "weekly_loss", "start_product_summary",
           "start_weekly_loss"]
