"""Cases keep their numbers over runs; readers of the mart see one version or the next, never a mix."""

import pytest

from feewatch.operators.control import build_expected_actual
from feewatch.plans.case_register import register_after, update_register
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def control(spark, ops, fees):
    return build_expected_actual(ops_df(spark, ops), rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31")]),
                                 charges_df(spark, [charge(*f) for f in fees.items()]))


def test_cases_keep_their_numbers(spark, tmp_path):
    ops = [operation("B", "2024-02-01"), operation("A", "2024-02-01"), operation("C", None), operation("D", "2024-01-01"),
           operation("B", "2024-03-01")]
    first = control(spark, ops[:4], {"A": "1", "B": "4", "D": "10"})
    second = control(spark, ops, {"A": "10", "B": "3", "D": "12"})
    got = [tuple(r) for r in update_register(spark, str(tmp_path), 1, first).orderBy("case_id").collect()]
    assert [(c, o, opened, is_open, float(p)) for c, o, opened, is_open, p in got] == [
        ("CASE_0000001", "A", 1, True, 9.0), ("CASE_0000002", "B", 1, True, 6.0), ("CASE_0000003", "C", 1, True, 0.0)]
    for _ in range(2):
        got = [tuple(r) for r in update_register(spark, str(tmp_path), 2, second).orderBy("case_id").collect()]
        assert [(c[-1], o, opened, is_open, float(p)) for c, o, opened, is_open, p in got] == [
            ("1", "A", 1, False, 0.0), ("2", "B", 1, True, 7.0), ("3", "C", 1, True, 0.0), ("4", "D", 2, True, 2.0)]
    assert register_after(spark, str(tmp_path), 1).count() == 3
