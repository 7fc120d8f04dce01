"""The stored control under new tariffs and batches: equal to a rebuild, other months untouched."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from feewatch import jobs
from feewatch.operators.control import build_expected_actual
from feewatch.operators.schedule import expand_tariff_schedule
from feewatch.plans import stored_control as plan
from feewatch.sources import partitioned
from feewatch.sources.tables import control_inputs, read_table, read_tables
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(store):
    """Month folder -> names of its part files."""
    top = f"{store}/control"
    return {month: sorted(f for f in os.listdir(f"{top}/{month}") if f.endswith(".parquet"))
            for month in os.listdir(top) if "=" in month}


OPS = [operation("OP_1", "2024-01-15"), operation("OP_2", "2024-02-01"), operation("OP_2", "2024-02-01"),
       operation("OP_3", "2024-03-01", status="pending"), operation("OP_4", None),
       operation("OP_5", "2024-04-01", channel="web")]
CHARGES = [charge("OP_1", "10.00"), charge("OP_2", "9.00"), charge("OP_2", None)]
OLD = [rule("TR_1", "2024-01-01", "2024-12-31", rate="0.01"),
       rule("TR_2", "2024-01-01", "2024-12-31", channel="web")]


@pytest.fixture
def store(spark, tmp_path):
    plan.store_control(spark, str(tmp_path), ops_df(spark, OPS), rules_df(spark, OLD), charges_df(spark, CHARGES))
    return str(tmp_path)


def test_new_tariff_rewrites_only_months_it_changes(spark, store):
    before = files(store)
    # a February promotion, a new id from March on (pending: no fee, but another rule), web withdrawn
    new = [rule("TR_1", "2024-01-01", "2024-02-29", rate="0.01"), rule("TR_7", "2024-02-01", "2024-02-10", rate="0.02"),
           rule("TR_8", "2024-03-01", "2024-12-31", rate="0.01")]
    changes = plan.restate_tariff(spark, store, rules_df(spark, new))
    listed = {tuple(r) for r in plan.repriced_operations(ops_df(spark, OPS), changes).select(
        "operation_id", "old_rule_id", "new_rule_id", "fee_change").collect()}
    assert listed == {("OP_2", "TR_1", "TR_7", Decimal("10.00")), ("OP_3", "TR_1", "TR_8", Decimal("0.00")),
                      ("OP_5", "TR_2", None, Decimal("-10.00"))}
    want = build_expected_actual(ops_df(spark, OPS), rules_df(spark, new), charges_df(spark, CHARGES))
    assert rows(plan.current_control(spark, store)) == rows(want)
    after = files(store)
    assert {m for m in after if after[m] != before[m]} == {
        f"operation_month=2024-0{m}-01" for m in (2, 3, 4)}
    assert plan.restate_tariff(spark, store, rules_df(spark, new)).count() == 0 and files(store) == after


def test_same_rule_with_other_terms(spark, store):
    new = [rule("TR_1", "2024-01-01", "2024-12-31", rate="0.01", min_fee="5"), OLD[1]]
    changes = plan.restate_tariff(spark, store, rules_df(spark, new))
    assert changes.count() == 1 and plan.repriced_operations(ops_df(spark, OPS), changes).count() == 0


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_restated_tables_equal_a_rebuild(spark, request, tmp_path, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    ops, rules, charges = control_inputs(spark, folder)
    schedule = expand_tariff_schedule(*read_tables(spark, folder, "tariff_base_prices", "tariff_multipliers"))
    plan.store_control(spark, str(tmp_path), ops, schedule, charges)
    changes = plan.restate_tariff(spark, str(tmp_path), rules)
    assert rows(plan.current_control(spark, str(tmp_path))) == rows(jobs.expected_actual(spark, folder))
    fees = {}
    for name, tariff in (("old", schedule), ("new", rules)):
        priced = build_expected_actual(read_table(spark, folder, "operations"), tariff, charges.limit(0))
        fees[name] = priced.agg({"expected_fee": "sum"}).first()[0]
    change = plan.repriced_operations(ops, changes).agg({"fee_change": "sum"}).first()[0]
    assert change == fees["new"] - fees["old"]


def test_batches_replace_the_rows_of_their_ids(spark, tmp_path):
    rules, store = rules_df(spark, OLD), str(tmp_path)
    plan.apply_batch(spark, store, "b1", ops_df(spark, OPS), charges_df(spark, CHARGES[:1]), rules)
    before = files(store)
    late = charges_df(spark, CHARGES[1:] + [charge("OP_6", "1.00")])
    second = ops_df(spark, [operation("OP_2", "2024-05-01")])
    for _ in range(2):
        got = rows(plan.apply_batch(spark, store, "b2", second, late, rules))
        assert got == rows(build_expected_actual(ops_df(spark, OPS).union(second), rules, charges_df(spark, CHARGES)))
    after = files(store)
    assert {m for m in before if before[m] != after[m]} == {"operation_month=2024-02-01"}


def test_corrected_batch_leaves_no_old_rows(spark, tmp_path):
    rules, store, none = rules_df(spark, OLD), str(tmp_path), charges_df(spark, [])
    plan.apply_batch(spark, store, "b1", ops_df(spark, OPS), none, rules)
    corrected = [operation("OP_1", "2024-06-15"), *OPS[1:3]]  # OP_1 leaves January empty, the rest is withdrawn
    got = plan.apply_batch(spark, store, "b1", ops_df(spark, corrected), none, rules)
    assert rows(got) == rows(build_expected_actual(ops_df(spark, corrected), rules, none))


@pytest.mark.parametrize("stopped_at", range(3))
def test_stopped_batch_is_repeated(spark, tmp_path, monkeypatch, stopped_at):
    """The run stops before the first, second or third table is put in place."""
    rules, store, done = rules_df(spark, OLD), str(tmp_path), []
    first, late = ops_df(spark, OPS), charges_df(spark, CHARGES)
    plan.apply_batch(spark, store, "b1", first, charges_df(spark, []), rules)
    put = partitioned.PartitionedTable._put_in_place

    def stop(table, waiting):
        done.append(waiting)
        if len(done) > stopped_at:
            raise KeyboardInterrupt
        put(table, waiting)

    monkeypatch.setattr(partitioned.PartitionedTable, "_put_in_place", stop)
    with pytest.raises(KeyboardInterrupt):
        plan.apply_batch(spark, store, "b2", first.limit(0), late, rules)
    monkeypatch.undo()
    got = plan.apply_batch(spark, store, "b2", first.limit(0), late, rules)
    assert rows(got) == rows(build_expected_actual(first, rules, late))


def test_replaced_partitions_are_written_once(spark, store):
    """Partitions are put in place by moving them, so no row is written a second time."""
    table = plan.control_store(spark, store)
    written = []
    put = partitioned.PartitionedTable._put_in_place
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(partitioned.PartitionedTable, "_put_in_place", lambda self, waiting: (
            written.extend(f for _, _, names in os.walk(waiting) for f in names if f.endswith(".parquet")),
            put(self, waiting)))
        table.replace(table.read())
    assert written and sorted(written) == sorted(f for names in files(store).values() for f in names)


def test_a_new_store_is_not_shuffled_by_month_too(spark, tmp_path, monkeypatch):
    hints = []
    monkeypatch.setattr(DataFrame, "hint", lambda self, name, *args, real=DataFrame.hint: (
        hints.append(name), real(self, name, *args))[1])
    plan.store_control(spark, str(tmp_path), ops_df(spark, OPS), rules_df(spark, OLD), charges_df(spark, CHARGES))
    assert "rebalance" not in hints
    want = build_expected_actual(ops_df(spark, OPS), rules_df(spark, OLD), charges_df(spark, CHARGES))
    assert rows(plan.current_control(spark, str(tmp_path))) == rows(want)
