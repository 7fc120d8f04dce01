"""The physical plans keep the properties the library relies on at scale."""

import re

import pytest

from feewatch import jobs
from feewatch.operators import quality
from feewatch.operators.control import build_expected_actual
from feewatch.sources import catalog
from feewatch.sources.tables import read_table
from tests.builders import  rule


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_of(plan: str, table: str) -> str:
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if line.startswith("Location") and f"/{table}.parquet" in line:
            return "\n".join(lines[i:i + 4])
    raise AssertionError(f"no scan of {table}")


def test_summary_prunes_operation_columns(spark, sf001):
    scan = scan_of(formatted(spark, jobs.fee_deviation_by_product(spark, sf001)), "operations")
    for unused in ("branch_id", "region", "customer_id", "expected_tariff_rule_id"):
        assert unused not in scan


def test_date_filter_reaches_the_scan(spark, sf001):
    scan = scan_of(formatted(spark, jobs.tariff_change_impact(spark, sf001)), "operations")
    assert "GreaterThanOrEqual(operation_date,2025-01-01)" in scan


def test_rule_lookup_broadcasts_the_timeline(spark, sf001):
    plan = formatted(spark, jobs.attach_tariff_rules(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_review_lags_never_sort_all_operations(spark, sf001):
    plan = formatted(spark, jobs.review_lag_by_issue_type(spark, sf001))
    assert re.search(r"ShuffledHashJoin LeftSemi", plan)


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    plan = formatted(spark, jobs.top_cases_per_product(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_summaries_aggregate_partially(spark, sf001):
    plan = formatted(spark, jobs.top_loss_customers(spark, sf001))
    assert "partial_sum" in plan


@pytest.mark.parametrize("job", [jobs.adjustment_reconciliation, jobs.unapproved_waivers,
                                 jobs.incident_loss_reconciliation, jobs.control_vs_incidents])
def test_reviews_cut_operations_and_charges_before_they_meet(spark, sf001, job):
    lines = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().split("\n")

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    cuts = [depth(line) for line in lines if "Join LeftSemi" in line]
    meeting = [depth(line) for line in lines if "_charge_operation_id" in line and "Join" in line]
    assert len(cuts) == 2 and len(meeting) == 1 and min(cuts) > meeting[0]


def test_micro_batch_cuts_charges_with_a_broadcast_id_set(spark, sf001):
    from feewatch.sources.tables import read_table
    from feewatch.streaming.control import control_of_batch
    batch = read_table(spark, sf001, "operations")
    df = control_of_batch(batch, read_table(spark, sf001, "tariff_rules"),
                          read_table(spark, sf001, "actual_charges"))
    plan = formatted(spark, df)
    assert "LeftSemi" in plan and "BroadcastExchange" in plan


def test_bucketed_tables_meet_without_a_shuffle(spark, sf001):
    ops, charges = [catalog.materialize_table(spark, read_table(spark, sf001, name), "bucketed", name,
                                              bucket_by="operation_id", buckets=4)
                    for name in ("operations", "actual_charges")]
    rules = read_table(spark, sf001, "tariff_rules")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        control = build_expected_actual(ops, rules, charges)
        plan = spark._jvm.PythonSQLUtils.explainString(control._jdf.queryExecution(), "simple")
        # the only exchanges left belong to the tariff timeline, whose keys are no operation ids
        assert "SortMergeJoin [operation_id" in plan
        assert "hashpartitioning(operation_id" not in plan and "hashpartitioning(_charge_operation_id" not in plan
        assert control.count() == jobs.expected_actual(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_duplicate_charges_are_counted_after_the_shuffle(spark, sf001):
    plan = quality.duplicate_charges(read_table(spark, sf001, "actual_charges"))._jdf.queryExecution().toString()
    assert plan.rindex(" Exchange ") > plan.rindex("HashAggregate")  # the plan lists its first steps last
