"""Data quality checks on made-up rows with repeats, nulls and odd values."""

from feewatch.operators import quality
from tests.builders import (charge, charges_df, customer, customers_df, operation, ops_df, rule,
                            rules_df)


def test_duplicates_orphans_and_gaps(spark):
    ops = ops_df(spark, [
        operation("OP_1", "2024-01-01"), operation("OP_1", "2024-01-01"),
        operation("OP_2", "2024-01-01", status="pending"), operation("OP_2", "2024-01-02"),
        operation("OP_3", None, customer="CUST_X"),
    ])
    charges = charges_df(spark, [charge("OP_1", "1.00"), charge("OP_1", "2.00"),
                                 charge("OP_9", "5.00")])
    dups = {r.operation_id: r for r in quality.duplicate_operations(ops).collect()}
    assert (dups["OP_1"].row_count, dups["OP_1"].versions) == (2, 1)
    assert (dups["OP_2"].versions, dups["OP_2"].statuses) == (2, ["pending", "posted"])
    dc = quality.duplicate_charges(charges).first()
    assert (dc.operation_id, dc.row_count, dc.distinct_fees) == ("OP_1", 2, 2)
    assert [r.operation_id for r in quality.orphan_charges(charges, ops).collect()] == ["OP_9"]
    assert sorted(r.operation_id for r in
                  quality.operations_without_charge(ops, charges).collect()) == [
        "OP_2", "OP_2", "OP_3"]
    gaps = quality.customer_reference_gaps(ops, customers_df(spark, [customer("CUST_1")]))
    gap = gaps.first()
    assert (gap.customer_id, gap.operations, gap.first_date) == ("CUST_X", 1, None)


def test_segment_mismatch_treats_null_as_different(spark):
    ops = ops_df(spark, [operation("OP_1", "2024-01-01", segment=None),
                         operation("OP_2", "2024-01-01", segment="sme"),
                         operation("OP_3", "2024-01-01", customer="CUST_NONE")])
    got = quality.segment_mismatch(ops, customers_df(spark, [customer("CUST_1")])).collect()
    assert sorted(r.operation_id for r in got) == ["OP_1", "OP_2"]


def test_vocabulary_counts_values_outside(spark):
    ops = ops_df(spark, [operation("OP_1", "2024-01-01", channel="pos "),
                         operation("OP_2", "2024-01-01", status="Posted"),
                         operation("OP_3", "2024-01-01", status=None)])
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-12-31", fee_type="tiered")])
    got = {(r.table_name, r.column_name, r.value): r.row_count
           for r in quality.vocabulary_violations({"operations": ops, "tariff_rules": rules})
           .collect()}
    assert got == {("operations", "channel", "pos "): 1,
                   ("operations", "operation_status", "Posted"): 1,
                   ("operations", "operation_status", None): 1,
                   ("tariff_rules", "fee_type", "tiered"): 1}


def test_constraint_violations_count_every_copy(spark):
    ops = ops_df(spark, [operation("OP_1", "2024-01-01"), operation("OP_1", "2024-01-01"),
                         operation("OP_2", None)])
    got = {(r.column_name, r.rule): r.violations
           for r in quality.constraint_violations({"operations": ops}).collect()}
    assert got[("operation_id", "unique")] == 2
    assert got[("operation_date", "not_null")] == 1
    assert got[("amount", "not_null")] == 0
    assert ("expected_tariff_rule_id", "not_null") not in got


def test_hot_key_join_equals_plain_join(spark):
    from feewatch.operators.skew import hot_keys, join_on_hot_keys
    # made-up facts where one key holds most rows, one key is null and one has no dimension row
    facts = spark.createDataFrame([("HOT", i) for i in range(500)] + [("A", 1), ("B", 2),
                                                                      (None, 3), ("GONE", 4)],
                                  "k string, v int")
    dim = spark.createDataFrame([("HOT", "x"), ("A", "y"), ("B", "z")], "k string, d string")
    assert [r.k for r in hot_keys(facts, "k", 0.5).collect()] == ["HOT"]
    for how in ("inner", "left"):
        got = sorted(map(tuple, join_on_hot_keys(facts, dim, "k", how, 0.5)
                         .select("k", "v", "d").collect()), key=str)
        want = sorted(map(tuple, facts.join(dim, "k", how).select("k", "v", "d").collect()),
                      key=str)
        assert got == want
