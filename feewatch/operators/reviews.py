"""Manual adjustments and incident reviews checked against the fee control.

Adjustments record what staff changed by hand (billed minus tariff fee, as a rule); incidents record
what reviewers concluded.  These operators line both up with the operation-level control table.

The checks need the control only for operations that an adjustment or incident names, so give them
``control_of_ids`` of these rows rather than the whole control table.  Where a check needs one figure
per operation (the largest loss, whether any row deviates), partial aggregation finds it, so no
operation's rows are gathered whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewatch.operators.control import DEFAULT_TOLERANCE, deviations_only
from feewatch.operators.positions import with_positions
from feewatch.schemas import MONEY, MONEY_SUM


def _tol(tolerance) -> F.Column:
    return F.lit(Decimal(str(tolerance))).cast(MONEY)


def open_waivers(adjustments: DataFrame) -> DataFrame:
    """Manual waivers that nobody approved."""
    return adjustments.where((F.col("adjustment_reason") == "manual_waiver")
                             & (F.col("approved_flag") == 0))


def real_issues(incidents: DataFrame) -> DataFrame:
    """Incidents whose review confirmed an issue."""
    return incidents.where(F.col("real_issue") == 1)


def latest_reviews(incidents: DataFrame) -> DataFrame:
    """The outcome of each operation's latest review; of two on one day, the one with the later case id."""
    latest = F.max_by(F.struct("real_issue", "confirmed_loss"), F.struct("review_date", "case_id"))
    return incidents.groupBy("operation_id").agg(latest.alias("_latest")).select("operation_id", "_latest.*")


def review_yield_curve(incidents: DataFrame, control: DataFrame) -> DataFrame:
    """What reviewers find in the most urgent 1, 2, ... 100 percent of the reviewed cases.

    Cases are ranked by the most money at stake in their deviating rows, then by operation id.
    Reviews of operations that the control lacks are left out; without cases there are no rows.
    """
    at_stake = F.max(F.when(F.col("is_deviation") == 1, F.col("priority_amount")))
    cases = control.groupBy("operation_id").agg(F.coalesce(at_stake, F.lit(0).cast(MONEY)).alias("priority"))
    ranked = with_positions(cases.join(latest_reviews(incidents), "operation_id"),
                            [F.desc("priority"), F.asc("operation_id")])
    total = ranked.agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed_loss").alias("loss"))
    # The case at position p is first covered by the percent after 100 * (p - 1) / n.
    percent = F.floor(100 * (F.col("position") - 1) / total.select("n").scalar()).cast("int") + 1
    steps = ranked.groupBy(percent.alias("percent")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum("real_issue").alias("real_issues"),
        F.sum("confirmed_loss").alias("confirmed_loss"), F.min("priority").alias("min_priority"))
    so_far = Window.orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # 100 rows
    found = (incidents.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("percent"))
             .join(steps, "percent", "left"))
    loss = F.sum("confirmed_loss").over(so_far)
    return found.select(
        "percent", *[F.sum(c).over(so_far).cast("long").alias(c) for c in ("cases", "real_issues")],
        loss.cast(MONEY_SUM).alias("confirmed_loss"),
        F.try_divide(loss.cast("double"), total.select("loss").scalar().cast("double")).alias("loss_share"),
        F.min("min_priority").over(so_far).alias("min_priority")).where("cases > 0")


def incident_rate_by_issue_type(incidents: DataFrame) -> DataFrame:
    """Cases, distinct operations, confirmed issues, issue rate and confirmed loss per issue type."""
    return incidents.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_distinct("operation_id").alias("operations"),
        F.sum("real_issue").cast("long").alias("real_issues"),
        (F.sum("real_issue").cast("double") / F.count(F.lit(1)).cast("double"))
        .alias("issue_rate"),
        F.sum("confirmed_loss").cast(MONEY_SUM).alias("confirmed_loss"))


def reopened_incidents(incidents: DataFrame) -> DataFrame:
    """Operations reviewed more than once, their review span and whether outcomes disagree."""
    latest = F.struct("review_date", "case_id")
    return (incidents.groupBy("operation_id")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.min("review_date").alias("first_review"),
                 F.max("review_date").alias("last_review"),
                 (F.min("real_issue") != F.max("real_issue")).alias("outcomes_differ"),
                 F.max_by("real_issue", latest).cast("int").alias("last_real_issue"))
            .where(F.col("cases") > 1))


def adjustment_reconciliation(adjustments: DataFrame, expected_actual: DataFrame,
                              tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Each adjustment next to each control row of its operation: does it equal the difference?"""
    diffs = expected_actual.select(F.col("operation_id").alias("_op"), "fee_diff")
    joined = adjustments.join(diffs, adjustments["operation_id"] == diffs["_op"], "left")
    agrees = F.when(F.col("fee_diff").isNotNull(),
                    F.abs(F.col("adjustment_amount") - F.col("fee_diff")) <= _tol(tolerance))
    return joined.select("adjustment_id", "operation_id", "adjustment_reason", "approved_flag",
                         "adjustment_amount", "fee_diff", agrees.alias("agrees"))


def unadjusted_deviations(expected_actual: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Deviation rows whose operation no manual adjustment names."""
    adjusted = adjustments.select("operation_id")
    return (deviations_only(expected_actual).join(adjusted, "operation_id", "left_anti")
            .select("operation_id", "operation_date", "control_status", "priority_amount"))


def unapproved_waivers(adjustments: DataFrame, expected_actual: DataFrame) -> DataFrame:
    """Unapproved manual waivers with the largest loss the control sees on their operation."""
    losses = expected_actual.groupBy("operation_id").agg(
        F.max("potential_loss").alias("potential_loss"))
    return (open_waivers(adjustments).join(losses, "operation_id", "left")
            .select("adjustment_id", "operation_id", "adjustment_date", "adjustment_amount",
                    "potential_loss"))


def incident_loss_reconciliation(incidents: DataFrame, expected_actual: DataFrame,
                                 tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Confirmed losses of real issues next to the loss the control computes."""
    losses = expected_actual.groupBy("operation_id").agg(
        F.max("potential_loss").alias("potential_loss"))
    gap = (F.col("confirmed_loss") - F.col("potential_loss")).cast(MONEY)
    return (real_issues(incidents).join(losses, "operation_id", "left")
            .select("case_id", "operation_id", "issue_type", "confirmed_loss", "potential_loss",
                    gap.alias("loss_gap"), (F.abs(gap) <= _tol(tolerance)).alias("agrees")))


def control_vs_incidents(incidents: DataFrame, expected_actual: DataFrame) -> DataFrame:
    """Agreement of the deviation flag with reviewers' outcomes, per issue type and flag."""
    flags = expected_actual.groupBy("operation_id").agg(
        (F.max("is_deviation") == 1).alias("flagged"))
    cases = incidents.join(flags, "operation_id", "inner")
    return cases.groupBy("issue_type", "flagged").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("real_issue").cast("long").alias("real_issues"),
        F.sum("confirmed_loss").cast(MONEY_SUM).alias("confirmed_loss"))


__all__ = [
    "open_waivers", "real_issues", "incident_rate_by_issue_type", "reopened_incidents",
    "adjustment_reconciliation", "unadjusted_deviations", "unapproved_waivers",
    "incident_loss_reconciliation", "control_vs_incidents",
]


def review_lag_by_issue_type(incidents: DataFrame, operations: DataFrame) -> DataFrame:
    """Days from operation to review per issue type: median and 90th percentile of the cases.

    Repeated operations count with their earliest date.  Percentiles are lags that occur; Spark
    merges counts per lag, so no issue type is gathered in one task.  Tasks hold the few reviewed ids and
    let the operations pass by, instead of sorting all operations to find them.
    """
    reviewed = incidents.select("operation_id").distinct().hint("shuffle_hash")
    dates = (operations.where(F.col("operation_date").isNotNull())
             .join(reviewed, "operation_id", "left_semi")
             .groupBy("operation_id").agg(F.min("operation_date").alias("_date")))
    lags = incidents.join(dates, "operation_id").select(
        "issue_type", F.datediff("review_date", "_date").alias("_lag"))
    return lags.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.expr("percentile_disc(0.5) within group (order by _lag)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) within group (order by _lag)").cast("int").alias("p90_days"))
