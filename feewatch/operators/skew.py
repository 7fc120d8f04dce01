"""Joining a fact table to a dimension on a key that a few values dominate.

One customer (a large merchant) can carry a large share of all operations.  A plain shuffle join
on ``customer_id`` would send all of that customer's rows to one task.  ``join_on_hot_keys`` splits
the work instead:

1. a partial aggregation counts rows per key (combined inside each task before the shuffle) and
   keeps the keys holding at least ``share`` of all rows: there are at most ``1 / share`` of them,
   a proven bound, so their dimension rows are broadcast;
2. fact rows with a hot key meet that broadcast in a hash join inside their own tasks;
3. the remaining fact rows meet the dimension in an ordinary shuffle join, now free of hot keys.

The two parts are unioned.  Adaptive execution still splits any partition that turns out skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(facts: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of all fact rows (at most ``1 / share`` keys)."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = facts.agg(F.count(F.lit(1)).alias("_total")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(share)).select(key)


def join_on_hot_keys(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                     share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``facts.join(dimension, key, how)`` with hot keys isolated; ``how`` is inner or left.

    The dimension must hold at most one row per key, as a customer table does.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    hot = F.broadcast(hot_keys(facts, key, share).withColumn("_hot", F.lit(True)))
    marked = facts.join(hot, key, "left")
    hot_facts = marked.where(F.col("_hot").isNotNull()).drop("_hot")
    cold_facts = marked.where(F.col("_hot").isNull()).drop("_hot")
    hot_dimension = F.broadcast(dimension.join(hot.drop("_hot"), key, "left_semi"))
    return (hot_facts.join(hot_dimension, key, how)
            .unionByName(cold_facts.join(dimension, key, how)))


__all__ = ["DEFAULT_HOT_SHARE", "hot_keys", "join_on_hot_keys"]
