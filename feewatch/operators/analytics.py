"""Case numbering, sketches and scores over the operation-level control table.

* ``sequential_ids``   gap-free case ids in operation order, spread over all partitions.
* ``approx_*``         bounded-memory estimates (HyperLogLog++, quantile sketches, a mergeable
                       heavy-hitter summary) for dashboards that must stay cheap at any size.
* ``anomaly_scores``   z-scores of the relative difference within product and channel.

Nothing here gathers a group whole into one task: group statistics are combined partially and
joined back, sketches merge per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.functions.fees import is_posted
from feewatch.operators.control import deviations_only
from feewatch.operators.positions import with_positions
from feewatch.operators.sizing import broadcast_if_bounded
from feewatch.session import ensure_checkpoint_dir


def sequential_ids(expected_actual: DataFrame, prefix: str = "CASE_", width: int = 7) -> DataFrame:
    """Deviation rows numbered ``CASE_0000001`` ... in operation order, without gaps or repeats.

    Order: operation date (null last), operation id, actual fee and status (null first).
    """
    order = [F.asc_nulls_last("operation_date"), F.asc_nulls_first("operation_id"),
             F.asc_nulls_first("actual_fee"), F.asc_nulls_first("operation_status")]
    cases = deviations_only(expected_actual).select(
        "operation_id", "operation_date", "operation_status", "actual_fee", "priority_amount")
    numbered = with_positions(cases, order, "_position")
    case_id = F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("_position")))
    return numbered.select(case_id.alias("case_id"), "operation_id", "operation_date",
                           "actual_fee", "priority_amount")


def approx_distinct_deviating_customers(expected_actual: DataFrame,
                                        relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers with a deviation, per product (HyperLogLog++ sketches)."""
    return deviations_only(expected_actual).groupBy("product_type").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("long")
        .alias("customers"))


def approx_fee_diff_quantiles(expected_actual: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the deviations' absolute difference, per product.

    The quantile sketch's rank error is at most ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx("abs_fee_diff", [0.5, 0.9, 0.99], accuracy)
    return (deviations_only(expected_actual).groupBy("product_type").agg(q.alias("_q"))
            .select("product_type", *[F.col("_q")[i].alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])]))


_SUMMARY_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                                T.StructField("weight", T.DoubleType()),
                                T.StructField("is_total", T.BooleanType())])


def _prune(summary: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest weight from all
    counters and drop those no longer positive (the weighted Misra-Gries step)."""
    if len(summary) <= capacity:
        return summary
    cut = summary.nlargest(capacity + 1).iloc[-1]
    kept = summary - cut
    return kept[kept > 0]


def _partition_summaries(capacity: int):
    """Per partition: the pruned counters, plus one row with the partition's total weight."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        total = 0.0
        for batch in batches:
            batch = batch[batch["weight"] > 0]
            if batch.empty:
                continue
            total += float(batch["weight"].sum())
            grouped = batch.groupby("customer_id", dropna=False)["weight"].sum()
            summary = _prune(summary.add(grouped, fill_value=0.0), capacity)
        counters = pd.DataFrame({"customer_id": summary.index.astype(object),
                                 "weight": summary.to_numpy(dtype="float64"),
                                 "is_total": False})
        yield pd.concat([counters, pd.DataFrame({"customer_id": [None], "weight": [total],
                                                 "is_total": [True]})], ignore_index=True)
    return summarize


def approx_loss_heavy_hitters(expected_actual: DataFrame, share: float = 0.01,
                              tolerance: float = 0.001) -> DataFrame:
    """Customers carrying at least ``share`` of all potential loss, from mergeable summaries.

    One pass over the control table: each partition streams its rows through a weighted
    Misra-Gries summary of ``k`` counters, where ``k`` is chosen so that the estimate undercounts by
    at most ``tolerance / 2`` of the total, and also emits its total weight.  Partition summaries
    (at most ``k`` rows each) are summed per customer, checkpointed, and pruned again, which keeps
    the same bound.  A customer is reported when its estimate reaches ``share - tolerance / 2`` of
    the total: every customer at ``share`` or above is reported and none below
    ``share - tolerance`` is.  Memory per task is ``O(k)`` whatever the data size.
    """
    capacity = int(2.0 / tolerance) + 1
    weights = expected_actual.select(
        F.col("customer_id"), F.col("potential_loss").cast("double").alias("weight"))
    partials = weights.mapInPandas(_partition_summaries(capacity), _SUMMARY_SCHEMA)
    ensure_checkpoint_dir(expected_actual.sparkSession)
    merged = (partials.groupBy("is_total", "customer_id").agg(F.sum("weight").alias("weight"))
              .checkpoint(eager=True))
    counters = merged.where(~F.col("is_total"))
    total = merged.where(F.col("is_total")).agg(F.sum("weight").alias("t")).scalar()
    # Global prune: the (k+1)-th largest merged weight is subtracted from every counter.
    cut = (counters.orderBy(F.desc("weight")).limit(capacity + 1)
           .agg(F.when(F.count(F.lit(1)) > capacity, F.min("weight")).otherwise(F.lit(0.0))
                .alias("cut"))).scalar()
    estimate = F.col("weight") - cut
    threshold = total * F.lit(share - tolerance / 2.0)
    return (counters.select("customer_id", estimate.alias("est_loss"))
            .where((F.col("est_loss") > 0) & (F.col("est_loss") >= threshold)))


def anomaly_scores(expected_actual: DataFrame, groups: tuple[str, ...] = ("product_type",
                                                                          "channel")) -> DataFrame:
    """z-score of ``relative_diff`` among posted rows of the same product and channel.

    Group means and population deviations come from one partial aggregation and are broadcast
    back once the number of groups is counted, so no group's rows are ever gathered into one
    task, however skewed the groups are.  ``z`` is null where the group's deviation is 0.
    """
    posted = expected_actual.where(is_posted(F.col("operation_status")))
    stats = posted.groupBy(*groups).agg(F.avg("relative_diff").alias("_mean"),
                                        F.stddev_pop("relative_diff").alias("_std"))
    # Size check without a second pass over the control: the distinct groups only need the
    # grouping columns, and Catalyst removes the outer joins that cannot change them, so this
    # count scans a few columns of the operations.
    group_count = posted.select(*groups).distinct().count()
    stats = broadcast_if_bounded(
        stats.select(*[F.col(g).alias("_g_" + g) for g in groups], "_mean", "_std"), group_count)
    cond = [F.col(g).eqNullSafe(F.col("_g_" + g)) for g in groups]
    joined = posted.join(stats, cond, "inner")
    z = F.when(F.col("_std") != 0, (F.col("relative_diff") - F.col("_mean")) / F.col("_std"))
    return joined.select("operation_id", *groups, "relative_diff", z.alias("z"))


__all__ = [
    "sequential_ids", "approx_distinct_deviating_customers", "approx_fee_diff_quantiles",
    "approx_loss_heavy_hitters", "anomaly_scores",
]
