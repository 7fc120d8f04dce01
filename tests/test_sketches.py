"""Sketch-based answers against exact answers on skewed made-up data."""

from decimal import Decimal

from pyspark.sql import functions as F

from feewatch.operators import analytics


def skewed_losses(spark):
    # one customer carries about a third of all loss, a few carry a few percent, many are tiny
    rows = [("CUST_HOT", Decimal("100.00"))] * 3000
    rows += [(f"CUST_MID_{i}", Decimal("150.00")) for i in range(5) for _ in range(40)]
    rows += [(f"CUST_{i}", Decimal(str(1 + i % 7))) for i in range(20000)]
    return spark.createDataFrame(rows, "customer_id string, potential_loss decimal(18,2)") \
        .repartition(8)


def test_heavy_hitters_meet_their_guarantee(spark):
    df = skewed_losses(spark)
    total = float(df.agg(F.sum("potential_loss")).first()[0])
    exact = {r.customer_id: float(r.s) for r in
             df.groupBy("customer_id").agg(F.sum("potential_loss").alias("s")).collect()}
    got = {r.customer_id: r.est_loss for r in analytics.approx_loss_heavy_hitters(df).collect()}
    for customer, loss in exact.items():
        if loss >= 0.01 * total:
            assert customer in got
        if loss < 0.009 * total:
            assert customer not in got
    for customer, estimate in got.items():
        assert abs(estimate - exact[customer]) <= 0.001 * total


def test_quantiles_respect_rank_bounds(spark):
    values = [Decimal(i) / 100 for i in range(1, 5001)]
    df = spark.createDataFrame([("p", v, 1) for v in values],
                               "product_type string, abs_fee_diff decimal(18,2), is_deviation int")
    row = analytics.approx_fee_diff_quantiles(df).first()
    n = len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        smaller = sum(1 for v in values if v < got)
        no_larger = sum(1 for v in values if v <= got)
        assert smaller <= (q + 0.01) * n and no_larger >= (q - 0.01) * n
    assert row.p50 <= row.p90 <= row.p99


def test_distinct_customers_within_tolerance(spark):
    rows = [("p", f"CUST_{i % 3000}", 1) for i in range(9000)] + [("q", "CUST_1", 1)]
    df = spark.createDataFrame(rows, "product_type string, customer_id string, is_deviation int")
    got = {r.product_type: r.customers
           for r in analytics.approx_distinct_deviating_customers(df).collect()}
    assert abs(got["p"] - 3000) <= 0.05 * 3000 and got["q"] == 1
