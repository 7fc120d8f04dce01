"""What-if pricing: the same operations priced under another rule than the one in force.

Both what-ifs reuse the control's rule lookup, which meets the broadcast tariff timeline in a single
hash join: the operations are never shuffled for pricing, however skewed their keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.functions.fees import calculate_fee_of, is_posted
from feewatch.operators.control import expected_fee_column
from feewatch.operators.skew import join_on_hot_keys
from feewatch.operators.tariffs import (attach_rule_by_version, attach_tariff_rules,
                                       timeline_for_join)
from feewatch.schemas import MONEY, MONEY_SUM, RULE_ATTRIBUTES


def segment_mismatch_impact(operations: DataFrame, customers: DataFrame,
                            rules: DataFrame) -> DataFrame:
    """Posted operations priced under a segment other than their customer's, priced both ways.

    ``expected_fee`` uses the operation's own segment, ``customer_segment_fee`` the customer's
    (same date, other keys and amount), 0 when no rule applies; ``fee_gap`` is their difference.
    """
    segments = customers.select("customer_id", F.col("client_segment").alias("customer_segment"))
    ops = join_on_hot_keys(operations, segments, "customer_id", "inner").where(
        F.col("customer_segment").isNotNull() & is_posted(F.col("operation_status"))
        & ~F.col("client_segment").eqNullSafe(F.col("customer_segment")))
    timeline = timeline_for_join(rules)
    own = (attach_tariff_rules(ops, rules, timeline=timeline)
           .withColumn("expected_fee", expected_fee_column()).drop(*RULE_ATTRIBUTES))
    swapped = own.withColumn("operation_segment", F.col("client_segment")).withColumn(
        "client_segment", F.col("customer_segment"))
    other = (attach_tariff_rules(swapped, rules, timeline=timeline)
             .withColumn("customer_segment_fee", expected_fee_column()))
    return other.select("operation_id", "operation_segment", "customer_segment", "expected_fee",
                        "customer_segment_fee",
                        (F.col("customer_segment_fee") - F.col("expected_fee")).cast(MONEY)
                        .alias("fee_gap"))


def tariff_change_impact(operations: DataFrame, rules: DataFrame, year_start: _dt.date | None = None,
                         old_version: str = "v2024", new_version: str = "v2025") -> DataFrame:
    """Posted operations of the new tariff year priced under the old and the new yearly rule.

    Rules are looked up by version, dates ignored (highest rule id among several); rows lacking
    either rule are left out.  Totals per product and channel.
    """
    start = year_start or _dt.date(2025, 1, 1)
    end = _dt.date(start.year, 12, 31)
    ops = operations.where(F.col("operation_date").between(F.lit(start), F.lit(end))
                           & is_posted(F.col("operation_status")) & F.col("amount").isNotNull())
    ops = ops.select("product_type", "operation_type", "channel", "client_segment", "amount")
    old = attach_rule_by_version(ops, rules, F.lit(old_version), prefix="old_").drop(
        "_wanted_version")
    both = attach_rule_by_version(old, rules, F.lit(new_version), prefix="new_")
    both = both.where(F.col("old_tariff_rule_id").isNotNull()
                      & F.col("new_tariff_rule_id").isNotNull())
    priced = both.select("product_type", "channel",
                         calculate_fee_of("old_").alias("fee_old"),
                         calculate_fee_of("new_").alias("fee_new"))
    totals = priced.groupBy("product_type", "channel").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("fee_old").cast(MONEY_SUM).alias("fee_v2024"),
        F.sum("fee_new").cast(MONEY_SUM).alias("fee_v2025"))
    return totals.withColumn("fee_change",
                             (F.col("fee_v2025") - F.col("fee_v2024")).cast(MONEY_SUM))


__all__ = ["segment_mismatch_impact", "tariff_change_impact"]
