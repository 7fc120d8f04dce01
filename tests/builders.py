"""Small made-up tables for unit tests, built under the library's fixed schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from feewatch.schemas import ACTUAL_CHARGES, CUSTOMERS, OPERATIONS, TARIFF_RULES


def D(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def rule(rule_id, start, end, fee_type="rate_min_max", rate="0.01", fixed="0", min_fee="0",
         max_fee="0", product="card_payments", op_type="merchant_purchase", channel="pos",
         segment="mass", version="v2024"):
    return (rule_id, product, op_type, channel, segment, day(start), day(end), version, fee_type,
            D(rate), D(fixed), D(min_fee), D(max_fee))


def operation(op_id, date, amount="1000", status="posted", product="card_payments",
              op_type="merchant_purchase", channel="pos", segment="mass", customer="CUST_1",
              stamped=None):
    return (op_id, customer, segment, "capital", "BR_001", day(date), product, op_type, channel,
            D(amount), status, stamped)


def charge(op_id, fee, status="charged", applied=None, version="engine_v1"):
    return (op_id, D(fee), D(fee), applied, status, version)


def customer(customer_id, segment="mass", risk="low"):
    return (customer_id, segment, "capital", "BR_001", day("2023-01-01"), risk)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def rules_df(spark, rows):
    return frame(spark, TARIFF_RULES, rows)


def ops_df(spark, rows):
    return frame(spark, OPERATIONS, rows)


def charges_df(spark, rows):
    return frame(spark, ACTUAL_CHARGES, rows)


def customers_df(spark, rows):
    return frame(spark, CUSTOMERS, rows)
