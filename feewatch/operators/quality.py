"""Data quality checks on the raw tables the control reads.

The checks find what makes the control's numbers move without a pricing error behind them:
repeated deliveries, charges and operations that do not meet, customers the reference table lacks,
segments that disagree, values outside the vocabularies, and rows the fixed schema would refuse.

Every check is one or two scans with partial aggregation or an anti/semi join: a hot key (the large
merchant customer) is combined inside each task before the shuffle, and small reference sides
(vocabularies, schedule triples) are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.functions.dates import calculation_version
from feewatch.operators.sizing import broadcast_if_small
from feewatch.operators.skew import join_on_hot_keys
from feewatch.schemas import OPTIONAL_COLUMNS, RAW_TABLES
from feewatch.vocabularies import CHECKED_COLUMNS


def duplicate_operations(operations: DataFrame) -> DataFrame:
    """Operation ids delivered more than once: rows, distinct versions and statuses seen.

    Ids are counted first, so whole rows are only shuffled for the few that repeat.  Identical ones
    collapse (nulls equal) before versions are counted, so no id's rows are gathered whole.
    """
    repeated = operations.groupBy("operation_id").count().where("count > 1").select("operation_id")
    versions = operations.join(repeated, "operation_id", "left_semi").groupBy(*operations.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("operation_id")
            .agg(F.sum("_copies").alias("row_count"),
                 F.count(F.lit(1)).alias("versions"),
                 F.array_sort(F.collect_set("operation_status")).alias("statuses")))


def duplicate_charges(charges: DataFrame) -> DataFrame:
    """Operations with more than one charge row: repeats and re-bills with other fees.

    Nearly every id has one row, so counting before the shuffle would only fill memory.
    """
    return (charges.select("operation_id", "actual_fee").repartition("operation_id").groupBy("operation_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("actual_fee").alias("distinct_fees"),
                 F.min("actual_fee").alias("min_fee"),
                 F.max("actual_fee").alias("max_fee"))
            .where(F.col("row_count") > 1))


def orphan_charges(charges: DataFrame, operations: DataFrame) -> DataFrame:
    """Charge rows whose operation id names no operation."""
    known = operations.select("operation_id")
    return charges.join(known, "operation_id", "left_anti")


def operations_without_charge(operations: DataFrame, charges: DataFrame) -> DataFrame:
    """Operation rows for which no charge row exists."""
    billed = charges.select("operation_id")
    return (operations.join(billed, "operation_id", "left_anti")
            .select("operation_id", "operation_date", "operation_status", "amount"))


def customer_reference_gaps(operations: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids used by operations but absent from the customer table.

    Operations are first reduced to one row per customer (partial aggregation absorbs the hot
    merchant), so the anti join meets customers with at most one row per id.
    """
    used = operations.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("operations"),
        F.min("operation_date").alias("first_date"),
        F.max("operation_date").alias("last_date"))
    return used.join(customers.select("customer_id"), "customer_id", "left_anti")


def _with_customer_segment(operations: DataFrame, customers: DataFrame) -> DataFrame:
    """Operations joined to their customer's segment (inner: unknown customers drop out).

    Customers are unique per id, so the join never multiplies rows; customers holding a large
    share of operations are joined through a broadcast, the rest through a shuffle join.
    """
    segments = customers.select("customer_id", F.col("client_segment").alias("customer_segment"))
    return join_on_hot_keys(operations, segments, "customer_id", "inner")


def segment_mismatch(operations: DataFrame, customers: DataFrame) -> DataFrame:
    """Operation rows whose segment differs from their customer's (null differs from a value)."""
    joined = _with_customer_segment(operations, customers)
    return (joined.where(~F.col("client_segment").eqNullSafe(F.col("customer_segment")))
            .select("operation_id", "customer_id",
                    F.col("client_segment").alias("operation_segment"), "customer_segment"))


def vocabulary_violations(tables: dict[str, DataFrame],
                          checked: dict[tuple[str, str], list[str]] | None = None) -> DataFrame:
    """Counts of values outside the agreed vocabularies, one row per table, column and value.

    Each table is scanned once: its checked columns are unpivoted into (column, value) pairs, the
    pairs inside the vocabulary are dropped, and the rest is counted with partial aggregation.
    """
    checked = checked or CHECKED_COLUMNS
    parts = []
    for table_name, df in tables.items():
        columns = [(c, v) for (t, c), v in checked.items() if t == table_name]
        if not columns:
            continue
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     (F.col(c).isNotNull() & F.col(c).isin(*vocab)).alias("known"))
            for c, vocab in columns])).alias("_pair")
        parts.append(df.select(pairs).select(F.lit(table_name).alias("table_name"), "_pair.*")
                     .where(~F.col("known")).drop("known"))
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))


def offered_triples(base_prices: DataFrame) -> DataFrame:
    """(product_type, operation_type, channel) offered by the published schedule."""
    return (base_prices.select("product_type", "operation_type",
                               F.explode("channels").alias("channel"))
            .distinct())


def invalid_product_channel(operations: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Operation rows whose product, operation type and channel are not offered together."""
    offered = broadcast_if_small(offered_triples(base_prices))
    ops = operations.select("operation_id", "product_type", "operation_type", "channel")
    return ops.join(offered, ["product_type", "operation_type", "channel"], "left_anti").select(
        "operation_id", "product_type", "operation_type", "channel")


def income_fee_mismatch(charges: DataFrame) -> DataFrame:
    """Charges whose booked income differs from the charged fee (null differs from a value)."""
    return (charges.where(~F.col("actual_income").eqNullSafe(F.col("actual_fee")))
            .select("operation_id", "actual_fee", "actual_income", "charge_status"))


def engine_version_mismatch(operations: DataFrame, charges: DataFrame) -> DataFrame:
    """Charges booked under another billing engine version than the operation date implies.

    The charges are cut to the columns needed before they meet the operations on their id.
    """
    dated = operations.select("operation_id", "operation_date")
    booked = charges.select("operation_id", "calculation_version")
    joined = dated.join(booked, "operation_id", "inner")
    implied = calculation_version(F.col("operation_date"))
    return (joined.where(~F.col("calculation_version").eqNullSafe(implied))
            .select("operation_id", "operation_date", "calculation_version",
                    implied.alias("implied_version")))


def _null_counts(table_name: str, df: DataFrame, required: list[str]) -> DataFrame:
    """One row per required column with its number of null rows, from one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
        for c in required])).alias("_p")
    return counts.select(pairs).select(F.lit(table_name).alias("table_name"), "_p.column_name",
                                       F.lit("not_null").alias("rule"), "_p.violations")


def _duplicate_key_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Rows whose first-column value occurs more than once (every copy counts); nulls are not
    values and are left to the not-null rule."""
    key = df.columns[0]
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                        .cast("long").alias("violations"))
    return total.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
                        F.lit("unique").alias("rule"), "violations")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and duplicate-key counts of the raw tables, zero counts included."""
    parts = []
    for table_name, df in tables.items():
        columns = RAW_TABLES[table_name].fieldNames()
        required = [c for c in columns if (table_name, c) not in OPTIONAL_COLUMNS]
        parts.append(_null_counts(table_name, df, required))
        parts.append(_duplicate_key_rows(table_name, df.select(*columns)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the six raw tables plus the confirmed issue rate and loss total."""
    parts = [df.agg(F.count(F.lit(1)).cast("double").alias("value"))
             .select(F.lit(name).alias("metric"), "value")
             for name, df in tables.items()]
    incidents = tables["confirmed_incidents"]
    outcome = incidents.agg(
        F.coalesce(F.avg(F.col("real_issue").cast("double")), F.lit(0.0)).alias("rate"),
        F.coalesce(F.sum("confirmed_loss").cast("double"), F.lit(0.0)).alias("loss"))
    parts.append(outcome.select(F.lit("confirmed_issue_rate").alias("metric"),
                                F.col("rate").alias("value")))
    parts.append(outcome.select(F.lit("confirmed_loss_total").alias("metric"),
                                F.col("loss").alias("value")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


__all__ = [
    "duplicate_operations", "duplicate_charges", "orphan_charges", "operations_without_charge",
    "customer_reference_gaps", "segment_mismatch", "vocabulary_violations", "offered_triples",
    "invalid_product_channel", "constraint_violations", "dataset_summary", "income_fee_mismatch",
    "engine_version_mismatch",
]
