"""Relations that must hold between queries, on the smallest tables and on the odd copy."""

import pytest
from pyspark.sql import functions as F

from feewatch import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_union_form_equals_the_lookup(spark, folder):
    assert rows(jobs.union_unmatched(spark, folder)) == rows(jobs.attach_tariff_rules(spark,
                                                                                      folder))


def test_rows_without_tariff_are_the_unmatched_rows(spark, folder):
    attached = jobs.attach_tariff_rules(spark, folder)
    unmatched = attached.where(F.col("tariff_rule_id").isNull()).drop(
        "tariff_rule_id", "effective_from", "effective_to", "tariff_version", "fee_type", "rate",
        "fixed_fee", "min_fee", "max_fee")
    assert rows(unmatched) == rows(jobs.operations_without_tariff(spark, folder))


def test_deviation_counts_agree(spark, folder):
    total = jobs.deviation_summary(spark, folder).first()
    assert jobs.deviations_only(spark, folder).count() == total.deviations
    assert total.total_fee_diff == total.total_overcharge_amount - total.total_potential_loss
    daily = jobs.daily_control_totals(spark, folder).agg(F.sum("operations").alias("n")).first()
    assert daily.n == total.operations
    statuses = jobs.control_status_counts(spark, folder).agg(
        F.sum("row_count").alias("n")).first()
    assert statuses.n == total.operations


def test_expected_fee_is_zero_without_a_rule(spark, folder):
    fees = jobs.expected_fee(spark, folder)
    assert fees.where(F.col("expected_fee").isNull()).count() == 0
    assert fees.where(F.col("tariff_rule_id").isNull() & (F.col("expected_fee") != 0)).count() == 0


def test_variance_splits_into_loss_and_overcharge(spark, folder):
    v = jobs.fee_variance(spark, folder)
    broken = v.where((F.col("fee_diff") != F.col("overcharge_amount") - F.col("potential_loss"))
                     | ((F.col("potential_loss") > 0) & (F.col("overcharge_amount") > 0)))
    assert broken.count() == 0
