"""The fee formula as a native column expression.

A tariff rule prices an operation in one of three ways:

* ``free``          no fee;
* ``fixed``         the rule's fixed fee, rounded to cents, minimum and maximum ignored;
* ``rate_min_max``  ``amount * rate + fixed_fee`` in exact decimals, raised to ``min_fee``, then
                    lowered to ``max_fee`` only when ``max_fee > 0`` (so 0 means "no cap" and the
                    cap wins when it is below the minimum), rounded half away from zero to cents.

Two flavours exist because the control was historically run both as a SQL mart and as a dataframe
script, and they disagree on edge cases:

* ``semantics="sql"`` (default): any other fee type prices at 0, and a negative raw fee (a refund)
  is raised to ``min_fee`` even when that is 0.
* ``semantics="dataframe"``: any other fee type uses the rate formula, and ``min_fee`` only applies
  when it is above 0, so a refund keeps its negative fee.  Null rates and fees count as 0.

The expression stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewatch.schemas import MONEY

SEMANTICS = ("sql", "dataframe")

def zero_money() -> Column:
    """0.00 as DECIMAL(18,2)."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def check_semantics(semantics: str) -> None:
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}, not {semantics!r}")


def money(value) -> Column:
    """A decimal literal or column cast to DECIMAL(18,2)."""
    if isinstance(value, Column):
        return value.cast(MONEY)
    return F.lit(Decimal(str(value))).cast(MONEY)


def calculate_fee(amount: Column, fee_type: Column, rate: Column, fixed_fee: Column,
                  min_fee: Column, max_fee: Column, semantics: str = "sql") -> Column:
    """Price one operation under one rule; returns DECIMAL(18,2). A null amount counts as 0."""
    check_semantics(semantics)
    amt = F.coalesce(amount, F.lit(Decimal("0.00")))
    if semantics == "dataframe":
        zero = F.lit(Decimal("0.00"))
        rate, fixed_fee, min_fee, max_fee = [F.coalesce(c, zero) for c in (rate, fixed_fee, min_fee,
                                                                           max_fee)]
    raw = amt * rate + fixed_fee
    if semantics == "sql":
        floored = F.greatest(raw, min_fee)
    else:
        floored = F.when(min_fee > 0, F.greatest(raw, min_fee)).otherwise(raw)
    capped = F.when(max_fee > 0, F.least(floored, max_fee)).otherwise(floored)
    rate_fee = F.round(capped, 2).cast(MONEY)
    fixed = F.round(fixed_fee, 2).cast(MONEY)
    other = zero_money() if semantics == "sql" else rate_fee
    return (F.when(fee_type == "free", zero_money())
            .when(fee_type == "fixed", fixed)
            .when(fee_type == "rate_min_max", rate_fee)
            .otherwise(other))


def calculate_fee_of(prefix: str = "", amount: str = "amount", semantics: str = "sql") -> Column:
    """``calculate_fee`` over columns named like a tariff rule, optionally prefixed."""
    return calculate_fee(F.col(amount), F.col(prefix + "fee_type"), F.col(prefix + "rate"),
                         F.col(prefix + "fixed_fee"), F.col(prefix + "min_fee"),
                         F.col(prefix + "max_fee"), semantics)


def is_posted(status: Column) -> Column:
    """True only for the exact status ``posted``; null, ``Posted`` and others are false."""
    return F.coalesce(status == "posted", F.lit(False))
