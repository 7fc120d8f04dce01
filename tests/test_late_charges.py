"""Operations and charges that stream in, in any order and portions, end as the batch control."""

import pytest

from feewatch.operators.control import build_expected_actual
from feewatch.schemas import ACTUAL_CHARGES
from feewatch.sources.tables import control_inputs
from feewatch.streaming.control import operations_stream
from feewatch.streaming.late_charges import corrected_control, start_late_charges
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Landing:
    """Two landing folders and the stream over them."""

    def __init__(self, spark, root, rules):
        self.spark, self.root, self.rules, self.files = spark, root, rules, 0
        self.deliver("operations", ops_df(spark, []))
        self.deliver("charges", charges_df(spark, []))

    def deliver(self, side, df):
        self.files += 1
        (self.root / side).mkdir(exist_ok=True)
        df.coalesce(1).write.parquet(f"{self.root}/new{self.files}")
        for part in (self.root / f"new{self.files}").glob("part-*.parquet"):
            part.rename(self.root / side / f"{self.files:04}.parquet")

    def run(self):
        sides = [operations_stream(self.spark, f"{self.root}/{side}", batch_bytes=1, **schema)
                 for side, schema in (("operations", {}), ("charges", {"schema": ACTUAL_CHARGES}))]
        start_late_charges(*sides, self.rules, f"{self.root}/table", f"{self.root}/checkpoint").awaitTermination()
        return rows(corrected_control(self.spark, f"{self.root}/table"))


def test_charges_correct_published_operations(spark, tmp_path):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31")])
    landing = Landing(spark, tmp_path, rules)
    ops, charges = ops_df(spark, []), charges_df(spark, [])
    for new_ops, new_charges in [
            ([operation("OP_1", "2024-01-01"), operation("OP_2", None)], []),
            ([], [charge("OP_1", "4"), charge("OP_3", "1"), charge("OP_9", "1")]),
            ([operation("OP_3", "2024-01-01"), operation("OP_1", "2024-01-01")], [charge("OP_1", "4")]),
            ([], [charge("OP_2", None), charge("OP_1", "5")]),
            ([], [])]:
        if new_ops:
            landing.deliver("operations", ops_df(spark, new_ops))
            ops = ops.union(ops_df(spark, new_ops))
        if new_charges:
            landing.deliver("charges", charges_df(spark, new_charges))
            charges = charges.union(charges_df(spark, new_charges))
        assert landing.run() == rows(build_expected_actual(ops, rules, charges))
    assert not (tmp_path / "checkpoint" / "state").exists()  # executors keep nothing in memory between batches


@pytest.mark.parametrize("charges_first", [False, True])
def test_whole_tables_in_portions(spark, odd_dir, tmp_path, charges_first):
    ops, rules, charges = control_inputs(spark, odd_dir)
    landing = Landing(spark, tmp_path, rules)
    deliveries = [("operations", df) for df in ops.randomSplit([1.0, 1.0], 1)]
    deliveries += [("charges", df) for df in charges.randomSplit([1.0, 1.0], 2)]
    for side, df in reversed(deliveries) if charges_first else deliveries:
        landing.deliver(side, df)
    assert landing.run() == rows(build_expected_actual(ops, rules, charges))
