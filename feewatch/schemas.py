"""Fixed schemas of the raw tables and the column lists of the results.

Money is DECIMAL(18,2), tariff rates DECIMAL(18,8), business dates DATE; sums of money widen to
DECIMAL(28,2).  Identifiers and categories stay strings, exactly as the source systems deliver them.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)
MONEY_SUM = T.DecimalType(28, 2)


_TYPES = {
    "STRING": T.StringType(), "DATE": T.DateType(), "INT": T.IntegerType(),
    "DECIMAL(18,2)": MONEY, "DECIMAL(18,8)": RATE, "DECIMAL(8,4)": T.DecimalType(8, 4),
    "ARRAY<STRING>": T.ArrayType(T.StringType()), "DOUBLE": T.DoubleType(),
}


def _struct(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE"`` text using the few types the tables need."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


CUSTOMERS = _struct(
    "customer_id STRING, client_segment STRING, region STRING, branch_id STRING, "
    "signup_date DATE, risk_profile STRING")

TARIFF_RULES = _struct(
    "tariff_rule_id STRING, product_type STRING, operation_type STRING, channel STRING, "
    "client_segment STRING, effective_from DATE, effective_to DATE, tariff_version STRING, "
    "fee_type STRING, rate DECIMAL(18,8), fixed_fee DECIMAL(18,2), min_fee DECIMAL(18,2), "
    "max_fee DECIMAL(18,2)")

OPERATIONS = _struct(
    "operation_id STRING, customer_id STRING, client_segment STRING, region STRING, "
    "branch_id STRING, operation_date DATE, product_type STRING, operation_type STRING, "
    "channel STRING, amount DECIMAL(18,2), operation_status STRING, "
    "expected_tariff_rule_id STRING")

ACTUAL_CHARGES = _struct(
    "operation_id STRING, actual_fee DECIMAL(18,2), actual_income DECIMAL(18,2), "
    "applied_tariff_rule_id STRING, charge_status STRING, calculation_version STRING")

MANUAL_ADJUSTMENTS = _struct(
    "adjustment_id STRING, operation_id STRING, adjustment_date DATE, "
    "adjustment_amount DECIMAL(18,2), adjustment_reason STRING, approved_flag INT")

CONFIRMED_INCIDENTS = _struct(
    "case_id STRING, operation_id STRING, review_date DATE, real_issue INT, issue_type STRING, "
    "confirmed_loss DECIMAL(18,2), resolution_status STRING")

TARIFF_BASE_PRICES = _struct(
    "schedule_line INT, product_type STRING, operation_type STRING, channels ARRAY<STRING>, "
    "fee_type STRING, rate DECIMAL(18,8), fixed_fee DECIMAL(18,2), min_fee DECIMAL(18,2), "
    "max_fee DECIMAL(18,2)")

TARIFF_MULTIPLIERS = _struct(
    "dimension STRING, code STRING, position INT, multiplier DECIMAL(8,4), period_start DATE, "
    "period_end DATE")

# The six raw tables of the control, in load order, with their fixed schemas.
RAW_TABLES = {
    "customers": CUSTOMERS,
    "tariff_rules": TARIFF_RULES,
    "operations": OPERATIONS,
    "actual_charges": ACTUAL_CHARGES,
    "manual_adjustments": MANUAL_ADJUSTMENTS,
    "confirmed_incidents": CONFIRMED_INCIDENTS,
}

# Columns that may be null in the raw tables; every other column is required.
OPTIONAL_COLUMNS = {
    ("operations", "expected_tariff_rule_id"),
    ("actual_charges", "applied_tariff_rule_id"),
}

# The four columns that select a tariff rule for an operation.
RULE_KEYS = ["product_type", "operation_type", "channel", "client_segment"]

# The rule columns attached to an operation besides the four keys.
RULE_ATTRIBUTES = ["tariff_rule_id", "effective_from", "effective_to", "tariff_version",
                   "fee_type", "rate", "fixed_fee", "min_fee", "max_fee"]

OPERATION_COLUMNS = OPERATIONS.fieldNames()

# The operation-level result, in its published column order.
EXPECTED_ACTUAL = _struct(
    "operation_id STRING, customer_id STRING, client_segment STRING, region STRING, "
    "branch_id STRING, operation_date DATE, product_type STRING, operation_type STRING, "
    "channel STRING, amount DECIMAL(18,2), operation_status STRING, tariff_rule_id STRING, "
    "expected_fee DECIMAL(18,2), actual_fee DECIMAL(18,2), fee_diff DECIMAL(18,2), "
    "abs_fee_diff DECIMAL(18,2), relative_diff DOUBLE, potential_loss DECIMAL(18,2), "
    "overcharge_amount DECIMAL(18,2), control_status STRING, is_deviation INT, "
    "priority_amount DECIMAL(18,2)")
EXPECTED_ACTUAL_COLUMNS = EXPECTED_ACTUAL.fieldNames()

# The measures of every grouped summary, in their published order.
SUMMARY_MEASURES = [
    "operations", "deviations", "total_amount", "total_expected_fee", "total_actual_fee",
    "total_fee_diff", "total_potential_loss", "total_overcharge_amount", "avg_abs_fee_diff",
    "deviation_rate",
]
