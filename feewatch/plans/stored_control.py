"""The operation-level control as a stored table, kept current instead of rebuilt.

The table is partitioned by the month of the operation.  Two things change it:

* a new tariff (``restate_tariff``): only keys and days on which another rule or other terms apply can
  change, and the stored rows hold all that is needed to price them again, so no charge is read;
* a batch of operations and charges (``apply_batch``): the rows of its operation ids are replaced.

Both rewrite only the months that hold changed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.functions.dates import month_start
from feewatch.functions.fees import calculate_fee, is_posted, zero_money
from feewatch.operators.control import (add_control_status, add_fee_variance, build_whole_control,
                                        control_of_ids)
from feewatch.operators.sizing import broadcast_if_small
from feewatch.operators.tariffs import attach_tariff_changes, tariff_changes
from feewatch.schemas import (ACTUAL_CHARGES, EXPECTED_ACTUAL, EXPECTED_ACTUAL_COLUMNS, OPERATIONS,
                              TARIFF_RULES)
from feewatch.session import run_id
from feewatch.sources.partitioned import PartitionedTable, among
from feewatch.sources.publish import latest_complete
from feewatch.sources.tables import stored

MONTH = "operation_month"


def control_store(spark: SparkSession, store: str) -> PartitionedTable:
    schema = T.StructType([*EXPECTED_ACTUAL.fields, T.StructField(MONTH, T.DateType())])
    return PartitionedTable(spark, f"{store.rstrip('/')}/control", schema, MONTH)


def current_control(spark: SparkSession, store: str) -> DataFrame:
    """The stored operation-level table in its published columns; empty before the first run."""
    return control_store(spark, store).read().select(*EXPECTED_ACTUAL_COLUMNS)


def _with_month(control: DataFrame) -> DataFrame:
    return control.withColumn(MONTH, month_start(F.col("operation_date")))


def _months(rows: DataFrame) -> list:
    """The months of ``rows``: no more than the table has partitions."""
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


# --- a new tariff -------------------------------------------------------------------------------

def _fee_under(rule: str) -> Column:
    """The fee that an operation owes under the terms in the struct column ``rule``."""
    terms = [F.col(f"{rule}.{c}") for c in ("fee_type", "rate", "fixed_fee", "min_fee", "max_fee")]
    owed = is_posted(F.col("operation_status")) & F.col(f"{rule}.tariff_rule_id").isNotNull()
    return F.when(owed, calculate_fee(F.col("amount"), *terms)).otherwise(zero_money())


def repriced_operations(operations: DataFrame, changes: DataFrame) -> DataFrame:
    """Operations whose rule or expected fee differs between two tariffs, one row per input row."""
    priced = attach_tariff_changes(operations, changes).select(
        "operation_id", "operation_date",
        F.col("old_rule.tariff_rule_id").alias("old_rule_id"),
        F.col("new_rule.tariff_rule_id").alias("new_rule_id"),
        _fee_under("old_rule").alias("old_expected_fee"), _fee_under("new_rule").alias("new_expected_fee"))
    change = (F.col("new_expected_fee") - F.col("old_expected_fee")).cast("decimal(18,2)")
    return priced.withColumn("fee_change", change).where(
        ~F.col("old_rule_id").eqNullSafe(F.col("new_rule_id")) | (change != 0))


def store_control(spark: SparkSession, store: str, operations: DataFrame, rules: DataFrame,
                  charges: DataFrame) -> None:
    """Begin a store: the whole control, and the tariff that it was priced under.

    Each task writes its part of every month: a second shuffle, by month, would move the whole table again.
    """
    control = _with_month(build_whole_control(operations, rules, charges))
    control_store(spark, store).replace(control, gathered=True)
    _store_tariff(rules, store)


def _store_tariff(rules: DataFrame, store: str) -> None:
    rules.select(*TARIFF_RULES.fieldNames()).write.parquet(f"{store.rstrip('/')}/tariff/{run_id()}")


def restate_tariff(spark: SparkSession, store: str, rules: DataFrame) -> DataFrame:
    """Bring the stored control under a new tariff; return what changed, as ``tariff_changes`` does.

    Months without a changed row are not written.  The tariff is stored last, so a stopped run is
    repeated by calling it again, and applying a tariff twice changes nothing.
    """
    before = latest_complete(spark, f"{store.rstrip('/')}/tariff")
    changes = stored(tariff_changes(spark.read.schema(TARIFF_RULES).parquet(before), rules), "tariff_changes")
    table = control_store(spark, store)
    covered = attach_tariff_changes(table.read(), changes)
    fee = _fee_under("new_rule")
    months = _months(covered.where(
        ~F.col("tariff_rule_id").eqNullSafe(F.col("new_rule.tariff_rule_id")) | (F.col("expected_fee") != fee)))
    if months:
        rows = attach_tariff_changes(table.read().where(among(F.col(MONTH), months)), changes, "left")
        rows = rows.withColumns({
            "tariff_rule_id": F.when(F.col("is_changed"), F.col("new_rule.tariff_rule_id"))
            .otherwise(F.col("tariff_rule_id")),
            "expected_fee": F.when(F.col("is_changed"), fee).otherwise(F.col("expected_fee"))})
        table.replace(add_control_status(add_fee_variance(rows)), gathered=True)
    _store_tariff(rules, store)
    return changes


# --- batches of operations and charges ----------------------------------------------------------

def _received(spark: SparkSession, store: str, name: str, schema: T.StructType) -> PartitionedTable:
    schema = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    return PartitionedTable(spark, f"{store.rstrip('/')}/received/{name}", schema, "batch")


def apply_batch(spark: SparkSession, store: str, batch_id: str, operations: DataFrame,
                charges: DataFrame, rules: DataFrame) -> DataFrame:
    """Merge one batch of operations and charges into the stored control; return the new table.

    Every stored row of the batch's operation ids is replaced by the ids' control over all rows
    received so far.  A batch delivered again, complete or corrected, takes the place of its earlier
    version, whose ids are worked out anew too.  The delivered rows are recorded last, so a stopped run
    is repeated by applying the batch again.  Rows without an operation id are left out.
    """
    if not batch_id.replace("_", "").replace("-", "").isalnum():
        raise ValueError(f"batch id must be alphanumeric: {batch_id!r}")
    tables = [_received(spark, store, "operations", OPERATIONS), _received(spark, store, "charges", ACTUAL_CHARGES)]
    delivered = [stored(df.select(*schema.fieldNames()).withColumn("batch", F.lit(batch_id)), "delivered")
                 for df, schema in ((operations, OPERATIONS), (charges, ACTUAL_CHARGES))]
    earlier = [table.read() for table in tables]
    this = F.col("batch") == batch_id
    ids = None
    for rows in (*delivered, *(df.where(this) for df in earlier)):
        named = rows.select("operation_id").where(F.col("operation_id").isNotNull())
        ids = named if ids is None else ids.union(named)
    ids = stored(ids.distinct(), "touched_ids")
    all_ops, all_charges = [old.where(~this).unionByName(new).drop("batch")
                            for old, new in zip(earlier, delivered)]
    fresh = _with_month(control_of_ids(ids, all_ops, rules, all_charges))
    table = control_store(spark, store)
    # Few ids of a batch are stored already; earlier operations of these lie in the months found here.
    replaced = stored(table.read().select("operation_id", MONTH).join(ids, "operation_id", "left_semi").distinct(),
                      "replaced")
    months = {*_months(replaced), *_months(_with_month(delivered[0].where(F.col("operation_id").isNotNull())))}
    kept = table.read().where(among(F.col(MONTH), list(months))).join(
        broadcast_if_small(replaced.select("operation_id").distinct()), "operation_id", "left_anti")
    table.replace(kept.unionByName(fresh), list(months))
    for received, rows in zip(tables, delivered):
        received.replace(rows, [batch_id], gathered=True)
    return current_control(spark, store)


__all__ = ["MONTH", "control_store", "current_control", "repriced_operations", "store_control",
           "restate_tariff", "apply_batch"]
