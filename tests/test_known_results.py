"""Known fee results: a capped fee, an undercharge, and eight fees of a published control report."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feewatch.functions.fees import calculate_fee
from feewatch.operators import control
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df

D = Decimal

# (fee type, rate, fixed fee, minimum, maximum, amount, fee) of eight rules of a published report
PUBLISHED_FEES = [
    ("rate_min_max", "0.003024", "100.80", "150", "5000", "1236115.11", "3838.81"),
    ("rate_min_max", "0.0099", "0", "300", "50000", "353489.02", "3499.54"),
    ("rate_min_max", "0.0072", "0", "100", "3000", "438146.86", "3000.00"),
    ("rate_min_max", "0.0099792", "0", "270", "45000", "519379.04", "5182.99"),
    ("fixed", "0", "2016.00", "0", "0", "18547.00", "2016.00"),
    ("rate_min_max", "0.002688", "0", "37.50", "1500", "515638.27", "1386.04"),
    ("fixed", "0", "1310.40", "0", "0", "34778.49", "1310.40"),
    ("rate_min_max", "0.00224", "0", "0", "800", "532146.19", "800.00"),
]


@pytest.mark.parametrize("fee_type, rate, fixed, min_fee, max_fee, amount, fee", PUBLISHED_FEES)
def test_published_fees(spark, fee_type, rate, fixed, min_fee, max_fee, amount, fee):
    row = spark.createDataFrame(
        [(D(amount), fee_type, D(rate), D(fixed), D(min_fee), D(max_fee))],
        "amount decimal(18,2), fee_type string, rate decimal(18,8), fixed_fee decimal(18,2), "
        "min_fee decimal(18,2), max_fee decimal(18,2)")
    fee_column = calculate_fee(F.col("amount"), F.col("fee_type"), F.col("rate"),
                               F.col("fixed_fee"), F.col("min_fee"), F.col("max_fee"))
    got = row.select(fee_column.alias("f")).first().f
    assert got == D(fee)


def test_cap_wins_over_minimum_and_the_rest_is_lost(spark):
    # 2.5% of 840 is 21, plus 1.50; the minimum raises it to 30 and the cap brings it to 27.
    rules = rules_df(spark, [rule("TR_7", "2024-03-01", "2024-09-30", rate="0.025", fixed="1.50",
                                  min_fee="30", max_fee="27")])
    ops = ops_df(spark, [operation("OP_9", "2024-06-15", amount="840")])
    row = control.build_expected_actual(ops, rules, charges_df(spark, [charge("OP_9", "12.25")])).first()
    assert row.expected_fee == D("27.00")
    assert row.potential_loss == D("14.75") and row.is_deviation == 1


@pytest.mark.parametrize("billed, status", [("100.01", "matched"),
                                            ("100.02", "overcharged_customer_impact")])
def test_tolerance_boundary(spark, billed, status):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31", fee_type="fixed",
                                  fixed="100")])
    ops = ops_df(spark, [operation("OP_1", "2024-06-01")])
    row = control.build_expected_actual(ops, rules,
                                        charges_df(spark, [charge("OP_1", billed)])).first()
    assert row.control_status == status


def test_nested_ranges(spark):
    rules = rules_df(spark, [rule("TR_A", "2024-01-01", "2024-12-31"),
                             rule("TR_B", "2024-06-01", "2024-06-30", fee_type="free")])
    ops = ops_df(spark, [operation("OP_1", "2024-06-01"), operation("OP_2", "2024-06-30"),
                         operation("OP_3", "2024-07-01")])
    got = {r.operation_id: r.tariff_rule_id
           for r in control.price_operations(ops, rules).collect()}
    assert got == {"OP_1": "TR_B", "OP_2": "TR_B", "OP_3": "TR_A"}
