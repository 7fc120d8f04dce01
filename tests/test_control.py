"""The operation-level control and its summaries on small made-up tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from feewatch.operators import control, summaries
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df

D = Decimal

RULES = [rule("TR_00001", "2024-01-01", "2024-12-31", rate="0.01", min_fee="1")]

OPS = [
    operation("OP_MATCH", "2024-03-01", amount="1000"),          # expected 10.00
    operation("OP_CENT", "2024-03-01", amount="1000"),           # billed 10.01: within tolerance
    operation("OP_UNDER", "2024-03-01", amount="1000"),          # billed 4.00: loss 6.00
    operation("OP_OVER", "2024-03-01", amount="1000"),           # billed 15.00: overcharge 5.00
    operation("OP_NORULE", "2023-03-01", amount="1000", status="failed"),
    operation("OP_PENDING", "2024-03-01", amount="1000", status="pending"),
    operation("OP_CAPITAL", "2024-03-01", amount="1000", status="Posted"),
    operation("OP_NOCHARGE", "2024-03-01", amount="1000"),
    operation("OP_REBILL", "2024-03-01", amount="1000"),
]

CHARGES = [
    charge("OP_MATCH", "10.00"), charge("OP_CENT", "10.01"), charge("OP_UNDER", "4.00"),
    charge("OP_OVER", "15.00"), charge("OP_NORULE", "3.00"), charge("OP_PENDING", "10.00"),
    charge("OP_CAPITAL", "10.00"), charge("OP_REBILL", "10.00"), charge("OP_REBILL", "12.00"),
    charge("OP_ORPHAN", "99.00"), charge("OP_MATCH", None),
]


def table(spark):
    return control.build_expected_actual(ops_df(spark, OPS), rules_df(spark, RULES),
                                         charges_df(spark, CHARGES))


def test_statuses_flags_and_multiplicity(spark):
    rows = table(spark).collect()
    by = {}
    for r in rows:
        by.setdefault(r.operation_id, []).append(r)
    assert "OP_ORPHAN" not in by
    assert len(by["OP_REBILL"]) == 2 and len(by["OP_MATCH"]) == 2
    assert {r.actual_fee for r in by["OP_MATCH"]} == {D("10.00"), D("0.00")}
    assert by["OP_CENT"][0].control_status == "matched" and by["OP_CENT"][0].is_deviation == 0
    under = by["OP_UNDER"][0]
    assert (under.control_status, under.potential_loss, under.fee_diff, under.is_deviation) == (
        "undercharged_potential_loss", D("6.00"), D("-6.00"), 1)
    assert abs(under.relative_diff - (-0.6)) < 1e-12
    over = by["OP_OVER"][0]
    assert (over.control_status, over.overcharge_amount, over.priority_amount) == (
        "overcharged_customer_impact", D("5.00"), D("5.00"))
    norule = by["OP_NORULE"][0]
    assert (norule.control_status, norule.is_deviation, norule.overcharge_amount) == (
        "missing_tariff_rule", 1, D("3.00"))
    for op in ("OP_PENDING", "OP_CAPITAL"):
        r = by[op][0]
        assert (r.control_status, r.is_deviation, r.expected_fee) == (
            "excluded_non_posted", 0, D("0.00"))
    assert by["OP_NOCHARGE"][0].actual_fee == D("0.00")


def test_summary_laws(spark):
    ea = table(spark)
    total = summaries.deviation_summary(ea).first()
    assert total.operations == ea.count()
    assert total.total_fee_diff == total.total_overcharge_amount - total.total_potential_loss
    assert total.deviations == control.deviations_only(ea).count()
    by_product = summaries.deviation_summary(ea, ["product_type"]).agg(
        F.sum("operations"), F.sum("total_potential_loss")).first()
    assert (by_product[0], by_product[1]) == (total.operations, total.total_potential_loss)


def test_grouping_sets_equal_separate_summaries(spark):
    ea = table(spark)
    sets = summaries.grouping_sets_summary(ea)
    for name, cols in summaries.STANDARD_GROUPINGS.items():
        part = sorted(tuple(r) for r in sets.where(F.col("grouping_name") == name)
                      .select(*cols, "operations", "total_potential_loss").collect())
        alone = sorted(tuple(r) for r in summaries.deviation_summary(ea, cols)
                       .select(*cols, "operations", "total_potential_loss").collect())
        assert part == alone


def test_rollup_levels_add_up(spark):
    rolled = summaries.rollup_summary(table(spark)).collect()
    grand = [r for r in rolled if r.level == 0]
    pairs = [r for r in rolled if r.level == 2]
    assert len(grand) == 1
    assert grand[0].operations == sum(r.operations for r in pairs)


def test_top_cases_and_priority_order(spark):
    ea = table(spark)
    top = summaries.top_cases(ea, 2).collect()
    assert [r.position for r in top] == [1, 2]
    # a null fee and a missing charge both count as 0 billed: two losses of 10.00, tied on money
    # and broken by operation id
    assert [r.operation_id for r in top] == ["OP_MATCH", "OP_NOCHARGE"]
    ordered = summaries.priority_order(ea).orderBy("position").collect()
    assert [r.position for r in ordered] == list(range(1, ea.count() + 1))
    amounts = [r.priority_amount for r in ordered]
    assert amounts == sorted(amounts, reverse=True)
