"""The fee formula on made-up rules, including its deliberate edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feewatch.functions.fees import calculate_fee


def price(spark, amount, fee_type, rate, fixed, min_fee, max_fee, semantics="sql"):
    row = spark.createDataFrame(
        [(amount, fee_type, rate, fixed, min_fee, max_fee)],
        "amount decimal(18,2), fee_type string, rate decimal(18,8), fixed_fee decimal(18,2), "
        "min_fee decimal(18,2), max_fee decimal(18,2)")
    fee = calculate_fee(F.col("amount"), F.col("fee_type"), F.col("rate"), F.col("fixed_fee"),
                        F.col("min_fee"), F.col("max_fee"), semantics)
    return row.select(fee.alias("fee")).first()["fee"]


D = Decimal


@pytest.mark.parametrize("args, expected", [
    ((D("1000"), "free", D("0.01"), D("5"), D("1"), D("9")), D("0.00")),
    ((D("1000"), "fixed", D("0.01"), D("12.345"), D("50"), D("20")), D("12.35")),
    ((D("1000"), "rate_min_max", D("0.01"), D("0"), D("0"), D("0")), D("10.00")),
    # max_fee 0 means no cap
    ((D("100000"), "rate_min_max", D("0.01"), D("0"), D("0"), D("0")), D("1000.00")),
    # raised to the minimum, then capped
    ((D("10"), "rate_min_max", D("0.01"), D("0"), D("5"), D("100")), D("5.00")),
    ((D("1000000"), "rate_min_max", D("0.01"), D("0"), D("5"), D("100")), D("100.00")),
    # a cap below the minimum wins
    ((D("10"), "rate_min_max", D("0.01"), D("0"), D("50"), D("20")), D("20.00")),
    # half a cent rounds away from zero
    ((D("12.50"), "rate_min_max", D("0.01"), D("0"), D("0"), D("0")), D("0.13")),
    # a refund is raised to a zero minimum
    ((D("-500"), "rate_min_max", D("0.01"), D("0"), D("0"), D("0")), D("0.00")),
    # a null amount counts as zero
    ((None, "rate_min_max", D("0.01"), D("3"), D("0"), D("0")), D("3.00")),
    # unknown or differently cased fee types price at zero
    ((D("1000"), "FIXED", D("0.01"), D("12"), D("0"), D("0")), D("0.00")),
    ((D("1000"), "tiered", D("0.01"), D("0"), D("0"), D("0")), D("0.00")),
])
def test_sql_semantics(spark, args, expected):
    assert price(spark, *args) == expected


def test_dataframe_semantics_differ_where_documented(spark):
    refund = (D("-500"), "rate_min_max", D("0.01"), D("0"), D("0"), D("0"))
    assert price(spark, *refund, semantics="dataframe") == D("-5.00")
    tiered = (D("1000"), "tiered", D("0.01"), D("0"), D("0"), D("0"))
    assert price(spark, *tiered, semantics="dataframe") == D("10.00")


def test_huge_amount_stays_exact(spark):
    # 9e12 * 0.00123456 + 0.01 needs all decimal places to round correctly
    fee = price(spark, D("9000000000000.00"), "rate_min_max", D("0.00123456"), D("0.01"),
                D("0"), D("0"))
    assert fee == D("11111040000.01")


def test_unknown_semantics_rejected(spark):
    with pytest.raises(ValueError):
        price(spark, D("1"), "free", D("0"), D("0"), D("0"), D("0"), semantics="pandas")
