"""Loss causes, net leakage, rule changes and the guarded controls on made-up rows."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from feewatch.operators import causes
from feewatch.operators.control import build_expected_actual
from feewatch.schemas import CONFIRMED_INCIDENTS, MANUAL_ADJUSTMENTS
from tests.builders import charge, charges_df, day, operation, ops_df, rule, rules_df


def incident(case, op, date, real):
    return (case, op, day(date), real, "undercharged_fee", D(0), "confirmed")


def test_each_undercharge_names_its_mistake(spark):
    rules = rules_df(spark, [
        rule("TR_1", "2024-01-01", "2024-12-31", rate="0.01"),
        rule("TR_2", "2025-01-01", "2025-12-31", rate="0.02"),
        rule("TR_3", "2025-01-01", "2025-12-31", rate="0.005", segment="sme"),
        rule("TR_4", "2025-01-01", "2025-12-31", rate="0.003", channel="web"),
        rule("TR_5", "2026-01-01", "2026-12-31", rate="0.001", segment="sme")])
    fees = {"OP_1": "0", "OP_2": "10", "OP_3": "5", "OP_4": "3", "OP_5": "1", "OP_6": None, "OP_7": "20"}
    ops = ops_df(spark, [operation(i, "2025-02-01") for i in [*fees, "OP_8"]])
    got = causes.loss_cause_attribution(ops, rules, charges_df(
        spark, [charge(i, fee) for i, fee in fees.items()])).collect()
    assert {r.operation_id: (r.likely_issue, r.billed_rule_id) for r in got} == {
        "OP_1": ("manual_fee_waiver_without_reason", None),
        "OP_2": ("outdated_tariff_after_change", "TR_1"), "OP_3": ("wrong_segment_tariff", "TR_3"),
        "OP_4": ("channel_mapping_error", "TR_4"), "OP_5": ("undercharged_fee", None)}


def test_each_loss_has_one_outcome(spark):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31", rate="0.01")])
    ops = ops_df(spark, [operation(f"OP_{i}", "2024-03-05") for i in range(1, 6)])
    control = build_expected_actual(ops, rules, charges_df(spark, [charge("OP_5", "10")]))
    incidents = spark.createDataFrame([
        incident("C1", "OP_1", "2024-04-01", 0), incident("C2", "OP_1", "2024-04-01", 1),
        incident("C3", "OP_2", "2024-04-01", 0), incident("C4", "OP_3", "2024-04-01", 0)],
        CONFIRMED_INCIDENTS)
    adjustments = spark.createDataFrame([
        (f"A{i}", "OP_2", day("2024-04-02"), D(-10), "approved_promo", i % 2) for i in range(4)],
        MANUAL_ADJUSTMENTS)
    got = causes.net_leakage(control, adjustments, incidents).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2024, 3, 1), o, 1, D(10)) for o in (
        "approved", "confirmed", "dismissed", "open")]


def test_drift_is_told_from_wrong_stamps(spark):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-06-30"),
                             rule("TR_2", "2024-07-01", "2024-12-31")])
    ops = ops_df(spark, [operation("OP_1", "2024-06-01", stamped="TR_1"),
                         operation("OP_2", "2024-06-01", stamped="TR_9"),
                         operation("OP_3", "2024-06-01"), operation("OP_4", None, stamped="TR_1")])
    incidents = spark.createDataFrame(
        [incident("C1", "OP_1", "2024-06-20", 1), incident("C2", "OP_1", "2024-07-02", 1),
         incident("C3", "OP_2", "2025-07-02", 1), incident("C4", "OP_3", "2024-07-02", 1),
         incident("C5", "OP_4", "2024-07-02", 1)], CONFIRMED_INCIDENTS)
    got = causes.rule_in_force_changes(ops, rules, incidents).collect()
    assert sorted(r[:1] + r[2:3] + r[5:] for r in map(tuple, got)) == [
        ("C2", dt.date(2024, 6, 1), "TR_1", "TR_2", True), ("C3", dt.date(2024, 6, 1), "TR_1", None, False),
        ("C5", None, None, "TR_2", False)]
