"""The published tariff schedule and the health of the stored tariff rules.

The yearly rules are an expansion of a short published schedule: base prices per product and
operation type, the channels each is offered on, and multipliers per client segment, channel and
period.  These operators rebuild that expansion, compare it with the stored rules, and check the
stored rules for overlaps and for days on which no rule is in force.

All inputs here are reference data of fixed size (a handful of schedule lines, a few hundred
rules); only the coverage check reads the operations, and only for their date span, which one
partial aggregate computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewatch.schemas import MONEY, RATE, RULE_KEYS, TARIFF_RULES

# Exact decimal types for the multiplied schedule: a product of three DECIMAL(8,4) multipliers is
# held at 12 places, so rate * product keeps all 20 places within Spark's 38 digits.
_FACTOR = "decimal(18,12)"
_SEGMENT_FACTOR = "decimal(18,4)"

_RULE_COLUMNS = TARIFF_RULES.fieldNames()


def schedule_triples(base_prices: DataFrame) -> DataFrame:
    """(product, operation type, channel) per schedule line and channel, numbered from 0 in
    schedule-line order, then channel order within the line."""
    exploded = base_prices.select(
        "schedule_line", "product_type", "operation_type", "fee_type", "rate", "fixed_fee",
        "min_fee", "max_fee", F.posexplode("channels").alias("channel_pos", "channel"))
    # The schedule has a few dozen triples: numbering them in one ordered window is cheap.
    order = Window.orderBy("schedule_line", "channel_pos")
    return exploded.withColumn("triple_index", F.row_number().over(order) - 1)


def _multiplier_lists(multipliers: DataFrame) -> DataFrame:
    """One row holding the segment and period multipliers as lists ordered by position."""
    def listed(dimension: str, *fields: str):
        item = F.struct(F.col("position"), *[F.col(f) for f in fields])
        return F.array_sort(F.collect_list(F.when(F.col("dimension") == dimension, item)))
    return multipliers.agg(
        listed("segment", "code", "multiplier").alias("segments"),
        listed("period", "code", "multiplier", "period_start", "period_end").alias("periods"))


def expand_tariff_schedule(base_prices: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Dated tariff rules expanded from the schedule, with sequential ``TR_nnnnn`` ids.

    Fails when a listed channel has no channel multiplier.
    """
    channel_factors = multipliers.where(F.col("dimension") == "channel").select(
        F.col("code").alias("channel"), F.col("multiplier").alias("channel_multiplier"))
    triples = schedule_triples(base_prices).join(F.broadcast(channel_factors), "channel", "left")
    triples = triples.withColumn("channel_multiplier", F.coalesce(
        F.col("channel_multiplier"),
        F.raise_error(F.concat(F.lit("no channel multiplier for channel "),
                               F.coalesce(F.col("channel"), F.lit("<null>"))))))
    # The multipliers reduce to two short lists, read as scalar subqueries (computed once) and
    # exploded per triple; the output size is triples x segments x periods by definition.
    lists = _multiplier_lists(multipliers)
    segments, periods = lists.select("segments").scalar(), lists.select("periods").scalar()
    expanded = (triples.withColumns({"segments": segments, "periods": periods})
                .withColumn("n_segments", F.size("segments"))
                .withColumn("n_periods", F.size("periods"))
                .select("*", F.posexplode("segments").alias("segment_index", "segment"))
                .select("*", F.posexplode("periods").alias("period_index", "period")))
    number = (F.col("triple_index") * F.col("n_segments") * F.col("n_periods")
              + F.col("segment_index") * F.col("n_periods") + F.col("period_index") + 1)
    factor = (F.col("segment.multiplier") * F.col("channel_multiplier")
              * F.col("period.multiplier")).cast(_FACTOR)
    segment_factor = F.col("segment.multiplier").cast(_SEGMENT_FACTOR)
    return expanded.select(
        F.format_string("TR_%05d", number).alias("tariff_rule_id"),
        "product_type", "operation_type", "channel",
        F.col("segment.code").alias("client_segment"),
        F.col("period.period_start").alias("effective_from"),
        F.col("period.period_end").alias("effective_to"),
        F.col("period.code").alias("tariff_version"),
        "fee_type",
        F.round(F.col("rate") * factor, 8).cast(RATE).alias("rate"),
        F.round(F.col("fixed_fee") * factor, 2).cast(MONEY).alias("fixed_fee"),
        F.round(F.col("min_fee") * segment_factor, 2).cast(MONEY).alias("min_fee"),
        F.round(F.col("max_fee") * segment_factor, 2).cast(MONEY).alias("max_fee"))


def tariff_schedule_drift(rules: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stored rules that differ from the expanded schedule, by rule id.

    ``drift`` is ``only_stored``, ``only_schedule`` or ``changed``; ``changed_columns`` lists the
    unequal columns in schema order (decimals compare by value, strings exactly).
    """
    compared = [c for c in _RULE_COLUMNS if c != "tariff_rule_id"]
    stored = rules.select("tariff_rule_id", F.lit(True).alias("_stored"),
                          *[F.col(c).alias("s_" + c) for c in compared])
    expected = schedule.select("tariff_rule_id", F.lit(True).alias("_expected"),
                               *[F.col(c).alias("e_" + c) for c in compared])
    both = stored.join(expected, "tariff_rule_id", "full_outer")
    unequal = F.filter(F.array(*[
        F.when(~F.col("s_" + c).eqNullSafe(F.col("e_" + c)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    drift = (F.when(F.col("_expected").isNull(), F.lit("only_stored"))
             .when(F.col("_stored").isNull(), F.lit("only_schedule"))
             .when(F.size(unequal) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (both.select("tariff_rule_id", drift.alias("drift"),
                        F.when(drift == "changed", unequal).otherwise(empty)
                        .alias("changed_columns"))
            .where(F.col("drift").isNotNull()))


def overlapping_tariff_rules(rules: DataFrame) -> DataFrame:
    """Pairs of rules of the same key whose closed validity ranges share at least one day."""
    valid = rules.where(F.col("effective_from") <= F.col("effective_to")).select(
        "tariff_rule_id", *RULE_KEYS, "effective_from", "effective_to")
    a, b = valid.alias("a"), valid.alias("b")
    cond = [F.col("a." + k) == F.col("b." + k) for k in RULE_KEYS]
    cond += [F.col("a.tariff_rule_id") < F.col("b.tariff_rule_id"),
             F.col("a.effective_from") <= F.col("b.effective_to"),
             F.col("b.effective_from") <= F.col("a.effective_to")]
    start = F.greatest("a.effective_from", "b.effective_from")
    end = F.least("a.effective_to", "b.effective_to")
    return a.join(b, cond, "inner").select(
        F.col("a.tariff_rule_id").alias("rule_a"), F.col("b.tariff_rule_id").alias("rule_b"),
        *[F.col("a." + k).alias(k) for k in RULE_KEYS],
        start.alias("overlap_from"), end.alias("overlap_to"),
        (F.datediff(end, start) + 1).cast("int").alias("days"),
        (F.col("a.effective_from") == F.col("b.effective_from")).alias("same_start"))


def tariff_coverage_gaps(rules: DataFrame, operations: DataFrame) -> DataFrame:
    """Maximal runs of days, inside the operations' date span, on which a key has no rule."""
    # The span is one partial aggregate over the operations, read as one scalar subquery.
    span = operations.agg(F.struct(F.unix_date(F.min("operation_date")).alias("start"),
                                   F.unix_date(F.max("operation_date")).alias("end"))
                          .alias("span")).scalar()
    span_from, span_to = span.getField("start"), span.getField("end")
    keys = rules.select(*RULE_KEYS).distinct()
    # Rule ranges clipped to the span, as day numbers (so 9999-12-31 never overflows).
    clipped = (rules.select(
        *RULE_KEYS,
        F.greatest(F.unix_date("effective_from"), span_from).alias("start"),
        F.least(F.unix_date("effective_to"), span_to).alias("end"))
        .where(F.col("start") <= F.col("end")))
    by_key = Window.partitionBy(*RULE_KEYS).orderBy("start", "end")
    covered_before = F.max("end").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    inner = (clipped.withColumn("_covered_to", F.coalesce(covered_before, span_from - 1))
             .select(*RULE_KEYS, (F.col("_covered_to") + 1).alias("gap_start"),
                     (F.col("start") - 1).alias("gap_end")))
    last = clipped.groupBy(*RULE_KEYS).agg(F.max("end").alias("_last"))
    trailing = last.select(*RULE_KEYS, (F.col("_last") + 1).alias("gap_start"),
                           span_to.alias("gap_end"))
    uncovered = (keys.join(last.select(*RULE_KEYS), RULE_KEYS, "left_anti")
                 .select(*RULE_KEYS, span_from.alias("gap_start"), span_to.alias("gap_end")))
    gaps = inner.unionByName(trailing).unionByName(uncovered).where(
        F.col("gap_start") <= F.col("gap_end"))
    return gaps.select(*RULE_KEYS, F.date_from_unix_date("gap_start").alias("gap_from"),
                       F.date_from_unix_date("gap_end").alias("gap_to"),
                       (F.col("gap_end") - F.col("gap_start") + 1).cast("int").alias("days"))


__all__ = [
    "schedule_triples", "expand_tariff_schedule", "tariff_schedule_drift",
    "overlapping_tariff_rules", "tariff_coverage_gaps",
]
