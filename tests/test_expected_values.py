"""Reports, reconciliations and reviews on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from feewatch.models import issue_risk_scores, review_labels
from feewatch.operators import quality, reviews, schedule, summaries
from feewatch.operators.control import build_expected_actual
from feewatch.schemas import (CONFIRMED_INCIDENTS, CUSTOMERS, MANUAL_ADJUSTMENTS, TARIFF_BASE_PRICES)
from tests.builders import charge, charges_df, customers_df, day, operation, ops_df, rule, rules_df

OPS = [operation("A", "2024-12-31"), operation("B", "2025-01-01", customer="CUST_2"),
       operation("C", None, customer="CUST_2", product="account_service"), operation("D", "2025-02-01", channel="web")]
CHARGES = [charge("A", "10"), charge("B", "25"), charge("B", "12"), charge("D", "4")]


@pytest.fixture(scope="module")
def control(spark):
    """Fee 10 each; A is right, B was billed 25 and 12, C has no date and so no rule, D lost 6."""
    rules = [rule("TR_1", "2024-01-01", "2025-12-31"), rule("TR_2", "2024-01-01", "2025-12-31", channel="web")]
    return build_expected_actual(ops_df(spark, OPS), rules_df(spark, rules), charges_df(spark, CHARGES)).cache()


def incident(case, op, date, real, loss):
    return (case, op, day(date), real, "undercharged_fee", Dec(loss), "confirmed" if real else "closed_no_issue")


def adjustment(name, op, amount, reason="pricing_correction", approved=1):
    return (name, op, day("2025-03-01"), Dec(amount), reason, approved)


def got(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_summary_is_ranked_by_loss_then_deviations(control):
    by_product = summaries.deviation_summary(control, ["product_type"])
    ranked = summaries.summary_order(by_product, ["product_type"])
    assert got(ranked, "position", "product_type", "operations", "deviations", "total_potential_loss") == {
        (1, "card_payments", 4, 3, Dec("6.00")), (2, "account_service", 1, 1, Dec("0.00"))}


def test_most_overcharged_customer(control):
    top = summaries.top_overcharged_customers(control, 1)
    assert got(top, "position", "customer_id", "operations", "deviations", "total_overcharge_amount") == {
        (1, "CUST_2", 3, 3, Dec("17.00"))}


def test_dataset_figures(spark):
    incidents = spark.createDataFrame([incident("1", "A", "2025-01-01", 1, "6.50"), incident("2", "B", "2025-01-01", 0, "0"),
                                       incident("3", "C", "2025-01-01", 0, "0"), incident("4", "D", "2025-01-01", 0, "0")],
                                      CONFIRMED_INCIDENTS)
    found = quality.dataset_summary({"operations": ops_df(spark, OPS), "confirmed_incidents": incidents})
    assert got(found, "metric", "value") == {("operations", 4.0), ("confirmed_incidents", 4.0),
                                             ("confirmed_issue_rate", 0.25), ("confirmed_loss_total", 6.5)}


def test_billing_side_checks(spark):
    charges = charges_df(spark, [charge("A", "1"), charge("B", None)]).withColumn(
        "actual_income", F.lit("1.00").cast("decimal(18,2)"))
    assert got(quality.income_fee_mismatch(charges), "operation_id") == {("B",)}
    prices = spark.createDataFrame([(1, "card_payments", "merchant_purchase", ["pos", "mobile"], "free", Dec(0), Dec(0),
                                     Dec(0), Dec(0))], TARIFF_BASE_PRICES)
    assert got(quality.invalid_product_channel(ops_df(spark, OPS), prices), "operation_id") == {("C",), ("D",)}


def test_adjustments_and_incidents_next_to_the_control(spark, control):
    adjustments = spark.createDataFrame([adjustment("1", "B", "2"), adjustment("2", "Z", "1"), adjustment("3", "D", "-6")],
                                        MANUAL_ADJUSTMENTS)
    assert got(reviews.adjustment_reconciliation(adjustments, control), "adjustment_id", "fee_diff", "agrees") == {
        ("1", Dec("15.00"), False), ("1", Dec("2.00"), True), ("2", None, None), ("3", Dec("-6.00"), True)}
    assert got(reviews.unadjusted_deviations(control, adjustments), "operation_id", "control_status") == {
        ("C", "missing_tariff_rule")}
    incidents = spark.createDataFrame([incident("1", "D", "2025-03-01", 1, "6"), incident("2", "B", "2025-03-01", 1, "3"),
                                       incident("3", "A", "2025-03-01", 0, "9")], CONFIRMED_INCIDENTS)
    assert got(reviews.incident_loss_reconciliation(incidents, control), "case_id", "loss_gap", "agrees") == {
        ("1", Dec("0.00"), True), ("2", Dec("3.00"), False)}


def test_yield_of_urgent_cases(spark, control):
    incidents = spark.createDataFrame([
        incident("1", "D", "2025-03-01", 0, "0"), incident("2", "D", "2025-03-01", 1, "6"), incident("3", "B", "2025-03-01", 0, "0"),
        incident("4", "A", "2025-03-01", 1, "2"), incident("5", "Z", "2025-03-01", 1, "50")], CONFIRMED_INCIDENTS)
    curve = {r.percent: tuple(r)[1:] for r in reviews.review_yield_curve(incidents, control.where("operation_id <> 'C'")).collect()}
    assert len(curve) == 100  # cases in order: B with 15 at stake, D with 6, A with none
    assert curve[1] == curve[33] == (1, 0, Dec("0.00"), 0.0, Dec("15.00"))
    assert curve[34] == curve[66] == (2, 1, Dec("6.00"), 0.75, Dec("6.00"))
    assert curve[67] == curve[100] == (3, 2, Dec("8.00"), 1.0, Dec("0.00"))
    assert reviews.review_yield_curve(incidents.limit(0), control).count() == 0


def test_drift_from_the_schedule(spark):
    stored, planned = [rules_df(spark, rows) for rows in (
        [rule("1", "2024-01-01", "2024-12-31"), rule("2", "2024-01-01", "2024-12-31", rate="0.03"), rule("3", "2024-01-01", "2024-12-31")],
        [rule("1", "2024-01-01", "2024-12-31"), rule("2", "2024-01-01", "2024-11-30"), rule("4", "2024-01-01", "2024-12-31")])]
    drift = schedule.tariff_schedule_drift(stored, planned)
    assert {(r.tariff_rule_id, r.drift, tuple(r.changed_columns)) for r in drift.collect()} == {
        ("2", "changed", ("effective_to", "rate")), ("3", "only_stored", ()), ("4", "only_schedule", ())}


def test_risk_model_separates_held_out_cases(spark):
    """Reviews confirm an issue exactly where the bill is far too low; every third case is held out."""
    low = {f"OP_{i}": i % 4 == 0 for i in range(120)}
    ops = ops_df(spark, [operation(o, "2024-03-01") for o in low])
    control = build_expected_actual(ops, rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31")]),
                                    charges_df(spark, [charge(o, "1" if bad else "10") for o, bad in low.items()]))
    seen = [incident(o, o, "2024-05-01", int(bad), "0") for i, (o, bad) in enumerate(low.items()) if i % 3]
    # a first review that was overruled later
    seen.append(("first", "OP_1", dt.date(2024, 4, 1), 1, "undercharged_fee", Dec(0), "confirmed"))
    incidents = spark.createDataFrame(seen, CONFIRMED_INCIDENTS)
    assert review_labels(incidents).where("operation_id = 'OP_1'").first().label == 0.0
    scores = issue_risk_scores(control, customers_df(spark, []), incidents)
    assert {r.operation_id: r.likely_issue for r in scores.collect()} == low
