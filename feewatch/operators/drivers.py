"""Which combinations of attributes explain undercharging.

The control is first counted per cell, one row for each set of attribute values that occurs.  The
search then goes from single conditions to longer ones.  Adding a condition never adds undercharged
rows, so only combinations that hold enough of them are extended.  Those with the same columns share no
rows, so at the least share of 1% there are at most 100 of them per set of columns: few enough to
compare on the driver, whatever the size of the control.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.functions.dates import month_start
from feewatch.schemas import MONEY_SUM
from feewatch.sources.tables import stored

ATTRIBUTES = ["product_type", "operation_type", "channel", "client_segment", "region", "branch_id", "month"]
UNDERCHARGED = "undercharged_potential_loss"
_COUNTS = ["row_count", "undercharged", "potential_loss"]


def _cells(control: DataFrame) -> DataFrame:
    """Rows that owe a fee, counted per combination of all attributes."""
    rows = control.where(F.col("expected_fee") > F.lit("0.01").cast("decimal(18,2)"))
    return (rows.withColumn("month", month_start(F.col("operation_date"))).groupBy(*ATTRIBUTES)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("control_status") == UNDERCHARGED).alias("undercharged"),
                 F.sum("potential_loss").alias("potential_loss")))


def _sums() -> list:
    return [F.sum(c).alias(c) for c in _COUNTS]


def _common(cells: DataFrame, columns: list[tuple[str, ...]], least: int) -> dict[tuple, tuple]:
    """Conditions ``((column, value), ...)`` on the given sets of columns that hold at least ``least``
    undercharged rows, with their counts."""
    used = [c for c in ATTRIBUTES if any(c in some for some in columns)]
    counted = (cells.groupingSets([[F.col(c) for c in some] for some in columns], *used)
               .agg(F.grouping_id(*used).alias("_free"), *_sums()).where(F.col("undercharged") >= least))
    found = {}
    for row in counted.collect():
        fixed = [c for i, c in enumerate(used) if not row["_free"] >> len(used) - 1 - i & 1]
        if all(row[c] is not None for c in fixed):  # a null is no value to fix
            found[tuple((c, row[c]) for c in fixed)] = tuple(row[c] for c in _COUNTS)
    return found


def _parts(conditions: tuple) -> list[tuple]:
    """The conditions without one of them, in every way."""
    return [conditions[:i] + conditions[i + 1:] for i in range(len(conditions))]


def loss_drivers(control: DataFrame, least_share: str = "0.01", least_lift: str = "1.5") -> DataFrame:
    """The shortest combinations of attribute values in which undercharging is unusually frequent.

    A combination qualifies if it holds at least ``least_share`` of all undercharged rows and is
    undercharged at least ``least_lift`` times as often as all rows.  It is listed if no part of it
    qualifies.  Attributes that are free are null.  Without undercharged rows there is no result.
    """
    spark = control.sparkSession
    cells = stored(_cells(control), "cells")
    total, bad, _ = cells.agg(*_sums()).first()
    schema = ", ".join([*(f"{c} {'date' if c == 'month' else 'string'}" for c in ATTRIBUTES),
                        "row_count long, undercharged long, undercharged_share double, lift double",
                        f"potential_loss {MONEY_SUM.simpleString()}"])
    listed, open_ones = [], {()}
    least = max(1, -(-Fraction(least_share) * (bad or 0) // 1))
    for size in range(1, len(ATTRIBUTES) + 1) if bad else ():
        named = {tuple(c for c, _ in conditions) for conditions in open_ones}
        columns = [some for some in combinations(ATTRIBUTES, size) if named.issuperset(_parts(some))]
        if not columns:
            break
        found = {conditions: counts for conditions, counts in _common(cells, columns, int(least)).items()
                 if open_ones.issuperset(_parts(conditions))}
        open_ones = set()
        for conditions, (rows, undercharged, loss) in found.items():
            if Fraction(undercharged, rows) >= Fraction(least_lift) * Fraction(bad, total):
                share = undercharged / rows
                listed.append((*map(dict(conditions).get, ATTRIBUTES), rows, undercharged, share,
                               share / (bad / total), loss))
            else:
                open_ones.add(conditions)
        if size == 1:  # rare values are in no longer combination either: cells that differ in them merge
            kept = {c: [v for ((name, v),) in open_ones if name == c] for c in ATTRIBUTES}
            cells = stored(cells.select(*[F.when(F.col(c).isin(kept[c]), F.col(c)).alias(c) for c in ATTRIBUTES],
                                        *_COUNTS).groupBy(*ATTRIBUTES).agg(*_sums()), "common_cells")
    return spark.createDataFrame(listed, schema)


__all__ = ["ATTRIBUTES", "loss_drivers"]
