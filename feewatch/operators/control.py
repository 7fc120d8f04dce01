"""The fee control: expected fee, billed fee, their difference and a control status.

``build_expected_actual`` is the flagship plan.  It chains

1. the rule lookup (broadcast hash join against the tariff timeline, no shuffle of facts),
2. the expected fee (native decimal expression),
3. the charge join on ``operation_id`` (the only fact-to-fact join, a shuffle join that adaptive
   execution may turn into a broadcast when one side is small), and
4. the variance, status, deviation flag and priority columns,

into one lazy DataFrame with the 22 published columns.  Operations rows times charge rows with the
same id give the output rows: repeated rows multiply rather than disappear, and charges naming no
operation are dropped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewatch.functions.fees import zero_money, calculate_fee_of, is_posted
from feewatch.operators.sizing import BROADCAST_ROW_LIMIT
from feewatch.operators.tariffs import attach_tariff_rules
from feewatch.schemas import EXPECTED_ACTUAL_COLUMNS, MONEY

DEFAULT_TOLERANCE = Decimal("0.01")


def _tolerance(tolerance) -> Column:
    return F.lit(Decimal(str(tolerance))).cast(MONEY)


def coerce_fee(value: Column, source_type: T.DataType) -> Column:
    """A fee as DECIMAL(18,2): unparsable, empty or null values become 0."""
    if isinstance(source_type, T.StringType):
        value = F.trim(value).try_cast(MONEY)
    else:
        value = value.cast(MONEY)
    return F.coalesce(value, zero_money())


def coerce_inputs(charges: DataFrame) -> DataFrame:
    """Charges with ``actual_fee`` made usable: bad or missing fees count as zero."""
    fee_type = charges.schema["actual_fee"].dataType
    return charges.withColumn("actual_fee", coerce_fee(F.col("actual_fee"), fee_type))


def expected_fee_column(semantics: str = "sql") -> Column:
    """The fee owed: the rule's fee for posted operations that have a rule, otherwise 0."""
    return (F.when(is_posted(F.col("operation_status")) & F.col("tariff_rule_id").isNotNull(),
                   calculate_fee_of(semantics=semantics))
            .otherwise(zero_money()))


def price_operations(operations: DataFrame, rules: DataFrame, semantics: str = "sql",
                     broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Operations with the rule in force and ``expected_fee``."""
    attached = attach_tariff_rules(operations, rules, semantics, broadcast_limit)
    return attached.withColumn("expected_fee", expected_fee_column(semantics))


def attach_charges(operations: DataFrame, charges: DataFrame,
                   extra_charge_columns: tuple[str, ...] = ()) -> DataFrame:
    """Left join of operations to their charges on ``operation_id``.

    An operation without a charge keeps one row with ``actual_fee`` 0; repeated charges multiply
    rows; a null or unparsable fee counts as 0.  Only the needed charge columns cross the shuffle.
    """
    fee_type = charges.schema["actual_fee"].dataType
    billed = charges.select(F.col("operation_id").alias("_charge_operation_id"),
                            F.col("actual_fee").alias("_charge_fee"),
                            *extra_charge_columns)
    joined = operations.join(billed, operations["operation_id"] == billed["_charge_operation_id"],
                             "left")
    return (joined.withColumn("actual_fee", coerce_fee(F.col("_charge_fee"), fee_type))
            .drop("_charge_operation_id", "_charge_fee"))


def add_fee_variance(df: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Signed and absolute difference, loss, overcharge and relative difference."""
    e, a = F.col("expected_fee"), F.col("actual_fee")
    diff = (a - e).cast(MONEY)
    relative = F.when(F.abs(e) > _tolerance(tolerance),
                      diff.cast("double") / e.cast("double")).otherwise(F.lit(0.0))
    return df.withColumns({
        "fee_diff": diff,
        "abs_fee_diff": F.abs(diff).cast(MONEY),
        "relative_diff": relative,
        "potential_loss": F.greatest(e - a, zero_money()).cast(MONEY),
        "overcharge_amount": F.greatest(a - e, zero_money()).cast(MONEY),
    })


def add_control_status(df: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Six-way status (first match wins), deviation flag and priority amount."""
    t = _tolerance(tolerance)
    no_rule = F.col("tariff_rule_id").isNull()
    posted = is_posted(F.col("operation_status"))
    status = (F.when(no_rule, F.lit("missing_tariff_rule"))
              .when(~posted, F.lit("excluded_non_posted"))
              .when(F.col("abs_fee_diff") <= t, F.lit("matched"))
              .when(F.col("potential_loss") > t, F.lit("undercharged_potential_loss"))
              .when(F.col("overcharge_amount") > t, F.lit("overcharged_customer_impact"))
              .otherwise(F.lit("review")))
    deviation = (no_rule | (posted & (F.col("abs_fee_diff") > t))).cast("int")
    priority = (F.when(F.col("potential_loss") > 0, F.col("potential_loss"))
                .otherwise(F.col("overcharge_amount")))
    return df.withColumns({"control_status": status, "is_deviation": deviation,
                           "priority_amount": priority})


def build_expected_actual(operations: DataFrame, rules: DataFrame, charges: DataFrame,
                          tolerance=DEFAULT_TOLERANCE, semantics: str = "sql",
                          broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The operation-level fee control table with its 22 published columns."""
    priced = price_operations(operations, rules, semantics, broadcast_limit)
    return control_of_priced(priced, charges, tolerance)


def build_whole_control(operations: DataFrame, rules: DataFrame, charges: DataFrame) -> DataFrame:
    """``build_expected_actual`` for those who store every column of it.

    Operations meet their charges before they are priced, so the rule and the fee needn't cross the
    shuffle.  Summaries are better off with prices first: they then drop the columns that decide the rule.
    """
    charged = attach_charges(operations.select(*EXPECTED_ACTUAL_COLUMNS[:11]), charges)
    checked = add_control_status(add_fee_variance(price_operations(charged, rules)))
    return checked.select(*EXPECTED_ACTUAL_COLUMNS)


def control_of_priced(priced: DataFrame, charges: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """The control table from operations that carry their rule and ``expected_fee``."""
    priced = priced.select(*[c for c in EXPECTED_ACTUAL_COLUMNS[:12]], "expected_fee")
    charged = attach_charges(priced, charges)
    checked = add_control_status(add_fee_variance(charged, tolerance), tolerance)
    return checked.select(*EXPECTED_ACTUAL_COLUMNS)


def control_of_ids(ids: DataFrame, operations: DataFrame, rules: DataFrame, charges: DataFrame
                   ) -> DataFrame:
    """The control of the operations that ``ids`` names; both fact tables are cut before they meet."""
    wanted = ids.select("operation_id")
    return build_expected_actual(operations.join(wanted, "operation_id", "left_semi"), rules,
                                 charges.join(wanted, "operation_id", "left_semi"))


def deviations_only(expected_actual: DataFrame) -> DataFrame:
    """Rows flagged as deviations: missing rules of any status, posted rows beyond tolerance."""
    return expected_actual.where(F.col("is_deviation") == 1)


__all__ = [
    "DEFAULT_TOLERANCE", "coerce_fee", "coerce_inputs", "expected_fee_column", "price_operations",
    "attach_charges", "add_fee_variance", "add_control_status", "build_expected_actual",
    "build_whole_control", "control_of_priced", "control_of_ids", "deviations_only",
]
