"""Summaries kept by signed sums equal a full rebuild after every batch."""

import pytest

from feewatch.operators.control import build_expected_actual
from feewatch.operators.summaries import grouping_sets_summary
from feewatch.plans import running_summaries as plan
from feewatch.sources.tables import control_inputs
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def rebuilt(ops, rules, charges):
    return rows(grouping_sets_summary(build_expected_actual(ops, rules, charges)))


def test_batches_equal_a_rebuild_on_made_up_rows(spark, tmp_path):
    store = str(tmp_path)
    ops = ops_df(spark, [operation("OP_1", "2024-01-01"), operation("OP_1", "2024-01-01"),
                         operation("OP_2", "2024-01-01", channel="web", amount=None),
                         operation("OP_3", None, segment=None)])
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31")])
    batches = [charges_df(spark, b) for b in (
        [charge("OP_1", "10"), charge("OP_1", "10"), charge("OP_9", "1")],
        [charge("OP_1", "7"), charge("OP_2", None), charge("OP_3", "2")], [])]
    plan.start_summaries(spark, store, ops, rules)
    so_far = charges_df(spark, [])
    want = [rebuilt(ops, rules, so_far)]
    for number, batch in enumerate(batches, 2):
        plan.add_charges(spark, store, number, batch)
        so_far = so_far.union(batch)
        want.append(rebuilt(ops, rules, so_far))
    plan.add_charges(spark, store, 2, batches[0])  # delivered again, after later ones
    plan.add_charges(spark, store, 3, batches[1])
    for number, expected in enumerate(want, 1):
        assert rows(plan.summaries_after(spark, store, number)) == expected
    with pytest.raises(ValueError):
        plan.add_charges(spark, store, 1, batches[0])


def test_batches_equal_a_rebuild_on_odd_tables(spark, odd_dir, tmp_path):
    ops, rules, charges = control_inputs(spark, odd_dir)
    plan.start_summaries(spark, str(tmp_path), ops, rules)
    first = charges.calculation_version.eqNullSafe("engine_v1")
    plan.add_charges(spark, str(tmp_path), 2, charges.where(first))
    assert rows(plan.summaries_after(spark, str(tmp_path), 2)) == rebuilt(ops, rules, charges.where(first))
    plan.add_charges(spark, str(tmp_path), 3, charges.where(~first))
    assert rows(plan.summaries_after(spark, str(tmp_path), 3)) == rebuilt(ops, rules, charges)
