"""Why money was lost, and what remains lost after reviews and adjustments.

All three operators start from the fee control.  Rules are a small reference table, so a row meets
its candidate rules as one array per product, and facts are neither multiplied nor shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewatch.functions.fees import calculate_fee
from feewatch.operators.control import DEFAULT_TOLERANCE, control_of_ids
from feewatch.operators.sizing import broadcast_if_bounded
from feewatch.operators.reviews import latest_reviews
from feewatch.operators.tariffs import attach_tariff_rules, timeline_for_join
from feewatch.schemas import MONEY_SUM, TARIFF_RULES

# Mistakes that price an operation by another rule, in the order in which they are considered.
RULE_MISTAKES = ["outdated_tariff_after_change", "wrong_segment_tariff", "channel_mapping_error"]


def _mistake(rule: Column) -> Column:
    """The number of the mistake that would bill a row by ``rule``; null when none would."""
    same_channel = rule["channel"] == F.col("channel")
    same_segment = rule["client_segment"] == F.col("client_segment")
    started = rule["effective_from"] <= F.col("operation_date")
    in_force = started & (F.col("operation_date") <= rule["effective_to"])
    return (F.when(same_channel & same_segment & started, 0)
            .when(same_channel & ~same_segment & in_force, 1)
            .when(~same_channel & same_segment & in_force, 2))


def loss_cause_attribution(operations: DataFrame, rules: DataFrame, charges: DataFrame,
                           tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Undercharged bills with the likeliest mistake behind each.

    A bill of 0 is a waiver.  Otherwise a rule of the same product and operation type that gives the
    billed fee explains it; the latest such rule of the first fitting mistake is named.
    """
    billed = charges.where(F.col("actual_fee").isNotNull())
    lost = control_of_ids(billed, operations, rules, billed).where(
        F.col("control_status") == "undercharged_potential_loss")
    keys = ["product_type", "operation_type"]
    offers = rules.groupBy(*keys).agg(F.collect_list(F.struct(
        *[c for c in TARIFF_RULES.fieldNames() if c not in keys])).alias("_rules"))
    offers = broadcast_if_bounded(offers, rules.count())

    def explains(rule: Column) -> Column:
        fee = calculate_fee(F.col("amount"), *[rule[c] for c in (
            "fee_type", "rate", "fixed_fee", "min_fee", "max_fee")])
        return ((rule["tariff_rule_id"] != F.col("tariff_rule_id")) & _mistake(rule).isNotNull()
                & (F.abs(fee - F.col("actual_fee")) <= F.lit(tolerance)))

    best = F.array_min(F.transform(F.filter("_rules", explains), lambda r: F.struct(
        _mistake(r).alias("mistake"), (-F.unix_date(r["effective_from"])).alias("age"),
        r["tariff_rule_id"].alias("rule_id"))))
    waived = F.col("actual_fee") == 0
    issue = (F.when(waived, "manual_fee_waiver_without_reason")
             .when(F.col("_best").isNull(), "undercharged_fee")
             .otherwise(F.element_at(F.array(*map(F.lit, RULE_MISTAKES)), F.col("_best.mistake") + 1)))
    return lost.join(offers, keys, "left").withColumn("_best", best).select(
        "operation_id", "operation_date", "tariff_rule_id", "expected_fee", "actual_fee",
        "potential_loss", issue.alias("likely_issue"),
        F.when(~waived, F.col("_best.rule_id")).alias("billed_rule_id"))


def net_leakage(expected_actual: DataFrame, adjustments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Potential loss per month and outcome: confirmed, approved, dismissed or open.

    Reviews and adjustments are reduced to one row per operation first, so no loss counts twice.
    """
    reviews = latest_reviews(incidents).select("operation_id", F.col("real_issue").alias("_real"))
    approvals = adjustments.where("approved_flag = 1").select(
        "operation_id", F.lit(True).alias("_approved")).distinct()
    outcome = (F.when(F.col("_real") == 1, "confirmed").when(F.col("_approved"), "approved")
               .when(F.col("_real") == 0, "dismissed").otherwise("open"))
    lost = expected_actual.where(F.col("potential_loss") > 0).select(
        "operation_id", "operation_date", "potential_loss")
    return (lost.join(reviews, "operation_id", "left").join(approvals, "operation_id", "left")
            .groupBy(F.trunc("operation_date", "month").alias("month"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("potential_loss").cast(MONEY_SUM).alias("potential_loss")))


def rule_in_force_changes(operations: DataFrame, rules: DataFrame, incidents: DataFrame) -> DataFrame:
    """Reviewed operations whose stamped rule is not in force on the review date.

    ``tariff_drift`` tells whether the stamp was right on the operation's day.
    """
    timeline = timeline_for_join(rules)
    stamped = operations.where(F.col("expected_tariff_rule_id").isNotNull())
    pairs = stamped.join(incidents.select("operation_id", "case_id", "review_date"), "operation_id")
    then = (attach_tariff_rules(pairs, rules, timeline=timeline)
            .withColumn("operation_rule_id", F.col("tariff_rule_id"))
            .withColumn("_operated", F.col("operation_date"))
            .withColumn("operation_date", F.col("review_date"))
            .select(*pairs.columns, "operation_rule_id", "_operated"))
    stamp = F.col("expected_tariff_rule_id")
    return (attach_tariff_rules(then, rules, timeline=timeline)
            .where(~stamp.eqNullSafe(F.col("tariff_rule_id")))
            .select("case_id", "operation_id", F.col("_operated").alias("operation_date"),
                    "review_date", "expected_tariff_rule_id", "operation_rule_id",
                    F.col("tariff_rule_id").alias("review_rule_id"),
                    stamp.eqNullSafe(F.col("operation_rule_id")).alias("tariff_drift")))


__all__ = ["RULE_MISTAKES", "loss_cause_attribution", "net_leakage", "rule_in_force_changes"]
