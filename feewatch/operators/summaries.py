"""Grouped measures, rankings and ordered views over the operation-level control table.

All summaries aggregate with partial (map-side) aggregation, so a hot group — one merchant, one
product — is combined inside each task before the shuffle and never lands whole in one task.
Rankings run after aggregation, or through Spark's per-partition group limit, never over raw facts
in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewatch.functions.dates import month_start
from feewatch.operators.control import deviations_only
from feewatch.operators.positions import small_positions, with_positions
from feewatch.schemas import EXPECTED_ACTUAL_COLUMNS, MONEY_SUM, SUMMARY_MEASURES


# The control columns that summaries add up.
SUMMED = ["is_deviation", "amount", "expected_fee", "actual_fee", "fee_diff", "abs_fee_diff",
          "potential_loss", "overcharge_amount"]


def _sum_money(col: str) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def summary_measures(rows: Column | None = None) -> list[Column]:
    """The ten measures over all rows of a group, in published order.

    Over rows that are sums themselves, ``rows`` gives the number of rows behind them.
    """
    rows = F.count(F.lit(1)) if rows is None else rows
    deviations = F.sum("is_deviation").cast("long")
    return [
        rows.alias("operations"),
        F.coalesce(deviations, F.lit(0).cast("long")).alias("deviations"),
        _sum_money("amount").alias("total_amount"),
        _sum_money("expected_fee").alias("total_expected_fee"),
        _sum_money("actual_fee").alias("total_actual_fee"),
        _sum_money("fee_diff").alias("total_fee_diff"),
        _sum_money("potential_loss").alias("total_potential_loss"),
        _sum_money("overcharge_amount").alias("total_overcharge_amount"),
        F.try_divide(F.sum("abs_fee_diff").cast("double"), rows.cast("double"))
        .alias("avg_abs_fee_diff"),
        F.try_divide(deviations.cast("double"), rows.cast("double")).alias("deviation_rate"),
    ]


def deviation_summary(expected_actual: DataFrame, group_cols: list[str | Column] = ()
                      ) -> DataFrame:
    """The ten measures per group (or one grand-total row); null groups are kept."""
    if not group_cols:
        return expected_actual.agg(*summary_measures())
    return expected_actual.groupBy(*group_cols).agg(*summary_measures())


def summed_rows(expected_actual: DataFrame, group_cols: list[str], sign: str | None = None) -> DataFrame:
    """Per group the number of rows as ``_rows`` and the sum of every measured column.

    Sums of sums give any coarser summary.  Rows whose column ``sign`` is -1 are taken away.
    """
    factor = F.col(sign) if sign else F.lit(1)
    return expected_actual.groupBy(*group_cols).agg(
        F.sum(factor.cast("long")).alias("_rows"),
        *[F.sum(F.col(c) * factor if sign else c).alias(c) for c in SUMMED])


def summary_by_lookup(expected_actual: DataFrame, lookup: DataFrame, key: str, group_col: str
                      ) -> DataFrame:
    """The ten measures per ``group_col`` of ``lookup``, which is found by ``key``.

    The rows are summed per key before the join, so a key with many rows crosses it as one row.
    Keys that the lookup lacks form the null group.
    """
    per_key = summed_rows(expected_actual, [key])
    return (per_key.join(lookup.select(key, group_col), key, "left").groupBy(group_col)
            .agg(*summary_measures(F.sum("_rows"))))


def fee_deviation_by_month(expected_actual: DataFrame) -> DataFrame:
    return deviation_summary(expected_actual, [month_start(F.col("operation_date")).alias("month")])


# The four standard summaries: name -> group columns.
STANDARD_GROUPINGS = {
    "product_type": ["product_type"],
    "channel": ["channel"],
    "client_segment": ["client_segment"],
    "product_type,channel": ["product_type", "channel"],
}


def grouping_sets_summary(expected_actual: DataFrame, groupings: dict[str, list[str]] | None = None,
                          rows: Column | None = None) -> DataFrame:
    """Several summaries in one aggregation pass (GROUPING SETS), labelled by ``grouping_name``.

    The control table is computed once and expanded per grouping inside the aggregate, instead of
    being recomputed for each summary.  Over ``summed_rows``, ``rows`` gives the number of rows.
    """
    groupings = groupings or STANDARD_GROUPINGS
    columns = []
    for cols in groupings.values():
        for c in cols:
            if c not in columns:
                columns.append(c)
    sets = [[F.col(c) for c in cols] for cols in groupings.values()]
    agg = (expected_actual.groupingSets(sets, *columns)
           .agg(F.grouping_id(*columns).alias("_gid"), *summary_measures(rows)))
    # grouping_id sets bit (n-1-i) for each column i left out of the set.
    name = None
    for label, cols in groupings.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        name = (F.when(F.col("_gid") == gid, F.lit(label)) if name is None
                else name.when(F.col("_gid") == gid, F.lit(label)))
    return agg.select(name.alias("grouping_name"), *columns, *SUMMARY_MEASURES)


def rollup_summary(expected_actual: DataFrame, outer: str = "product_type", inner: str = "channel",
                   rows: Column | None = None) -> DataFrame:
    """Measures per (outer, inner) with outer subtotals and a grand total, one pass (ROLLUP).

    ``level`` is 2 for pairs, 1 for subtotals, 0 for the grand total; a null in a grouped column is
    a real null group.  Ratios are recomputed from the rows of each level.  Over ``summed_rows``,
    ``rows`` gives the number of rows.
    """
    agg = expected_actual.rollup(outer, inner).agg(F.grouping_id(outer, inner).alias("_gid"),
                                                   *summary_measures(rows))
    level = (F.when(F.col("_gid") == 0, F.lit(2)).when(F.col("_gid") == 1, F.lit(1))
             .otherwise(F.lit(0)))
    return agg.select(level.alias("level"), outer, inner, *SUMMARY_MEASURES)


def summary_order(summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """A summary numbered for reading: largest potential loss, then most deviations, then groups."""
    order = [F.desc("total_potential_loss"), F.desc("deviations")]
    order += [F.asc_nulls_last(c) for c in group_cols]
    ranked = small_positions(summary, order).withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", *group_cols, *SUMMARY_MEASURES)


def case_order() -> list[Column]:
    """Urgency order of cases: money at stake, then size of the difference, then identity."""
    return [F.desc("priority_amount"), F.desc("abs_fee_diff"), F.asc("operation_id"),
            F.asc_nulls_first("operation_status")]


def priority_order(expected_actual: DataFrame) -> DataFrame:
    """The whole control table numbered by money at stake, largest first (gap-free positions)."""
    order = [F.desc("priority_amount"), F.asc("operation_id"),
             F.asc_nulls_first("operation_status")]
    return with_positions(expected_actual, order).select("position", *EXPECTED_ACTUAL_COLUMNS)


def top_cases(expected_actual: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` deviations by priority amount, then absolute difference."""
    top = deviations_only(expected_actual).orderBy(*case_order()).limit(n)
    ranked = small_positions(top, case_order()).withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", *EXPECTED_ACTUAL_COLUMNS)


def top_cases_per_group(expected_actual: DataFrame, group: str = "product_type",
                        n: int = 10) -> DataFrame:
    """The ``n`` most urgent deviations within each group.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per group and task before the shuffle, so
    even a group holding a third of all rows sends little data to its final task.
    """
    w = Window.partitionBy(group).orderBy(*case_order())
    ranked = (deviations_only(expected_actual)
              .withColumn("case_rank", F.row_number().over(w))
              .where(F.col("case_rank") <= n))
    return ranked.select(group, F.col("case_rank").cast("int").alias("case_rank"), "operation_id",
                         "operation_date", "control_status", "abs_fee_diff", "priority_amount")


def top_loss_customers(expected_actual: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest total potential loss."""
    per_customer = expected_actual.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("is_deviation").cast("long").alias("deviations"),
        _sum_money("potential_loss").alias("total_potential_loss"))
    order = [F.desc("total_potential_loss"), F.asc_nulls_last("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    ranked = small_positions(top, order).withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", "customer_id", "operations", "deviations",
                         "total_potential_loss")


def top_overcharged_customers(expected_actual: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest total overcharge: the customer-impact side of the
    control, where billing took more than the tariff allows."""
    per_customer = expected_actual.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("is_deviation").cast("long").alias("deviations"),
        _sum_money("overcharge_amount").alias("total_overcharge_amount"))
    order = [F.desc("total_overcharge_amount"), F.asc_nulls_last("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    ranked = small_positions(top, order).withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", "customer_id", "operations", "deviations",
                         "total_overcharge_amount")


def monthly_loss_trend(expected_actual: DataFrame) -> DataFrame:
    """Loss per month with running total and change from the previous month present."""
    monthly = (expected_actual.where(F.col("operation_date").isNotNull())
               .groupBy(month_start(F.col("operation_date")).alias("month"))
               .agg(F.sum("is_deviation").cast("long").alias("deviations"),
                    _sum_money("potential_loss").alias("potential_loss")))
    # One row per calendar month: the window below runs over a few hundred rows at most.
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "deviations", "potential_loss",
        F.sum("potential_loss").over(running).cast(MONEY_SUM).alias("cumulative_loss"),
        (F.col("potential_loss") - F.lag("potential_loss").over(by_month)).cast(MONEY_SUM)
        .alias("loss_change"))


def branch_loss_ranking(expected_actual: DataFrame) -> DataFrame:
    """Branches ranked by total potential loss within their region (dense rank)."""
    per_branch = expected_actual.groupBy("region", "branch_id").agg(
        F.sum("is_deviation").cast("long").alias("deviations"),
        _sum_money("potential_loss").alias("total_potential_loss"))
    w = Window.partitionBy("region").orderBy(F.desc("total_potential_loss"))
    return per_branch.withColumn("loss_rank", F.dense_rank().over(w).cast("int"))


def daily_control_totals(expected_actual: DataFrame) -> DataFrame:
    return expected_actual.groupBy("operation_date").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("is_deviation").cast("long").alias("deviations"),
        _sum_money("expected_fee").alias("total_expected_fee"),
        _sum_money("actual_fee").alias("total_actual_fee"),
        _sum_money("potential_loss").alias("total_potential_loss"),
        _sum_money("overcharge_amount").alias("total_overcharge_amount"))


def control_status_counts(expected_actual: DataFrame) -> DataFrame:
    return expected_actual.groupBy("control_status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("is_deviation").cast("long").alias("deviations"),
        _sum_money("potential_loss").alias("potential_loss"),
        _sum_money("overcharge_amount").alias("overcharge_amount"))
