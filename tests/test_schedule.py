"""Schedule expansion and rule coverage on a small made-up schedule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from feewatch.operators import schedule
from feewatch.schemas import TARIFF_BASE_PRICES, TARIFF_MULTIPLIERS
from tests.builders import operation, ops_df, rule, rules_df

D = Decimal


def base_prices(spark, channels=("pos", "web")):
    return spark.createDataFrame(
        [(0, "card_payments", "merchant_purchase", list(channels), "rate_min_max", D("0.0025"),
          D("10"), D("1"), D("800")),
         (1, "account_service", "monthly_package_fee", ["mobile"], "fixed", D("0"), D("1500"),
          D("0"), D("0"))], TARIFF_BASE_PRICES)


def multipliers(spark, channels=("pos", "web", "mobile")):
    rows = [("segment", "mass", 0, D("1.0000"), None, None),
            ("segment", "sme", 1, D("0.9000"), None, None),
            ("period", "v2024", 0, D("1.0000"), dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
            ("period", "v2025", 1, D("1.1200"), dt.date(2025, 1, 1), dt.date(2025, 12, 31))]
    factors = {"pos": "0.8000", "web": "0.9000", "mobile": "0.8500"}
    rows += [("channel", c, i, D(factors[c]), None, None) for i, c in enumerate(channels)]
    return spark.createDataFrame(rows, TARIFF_MULTIPLIERS)


def test_expansion_numbers_and_prices(spark):
    rules = {r.tariff_rule_id: r for r in
             schedule.expand_tariff_schedule(base_prices(spark), multipliers(spark)).collect()}
    # three triples x two segments x two periods
    assert sorted(rules) == [f"TR_{i:05d}" for i in range(1, 13)]
    web_sme_2025 = rules["TR_00008"]
    assert (web_sme_2025.channel, web_sme_2025.client_segment, web_sme_2025.tariff_version) == (
        "web", "sme", "v2025")
    # rate and fixed fee take all three multipliers, the limits only the segment's
    assert web_sme_2025.rate == D("0.00226800")
    assert web_sme_2025.fixed_fee == D("9.07")
    assert (web_sme_2025.min_fee, web_sme_2025.max_fee) == (D("0.90"), D("720.00"))


def test_missing_channel_multiplier_fails(spark):
    expanded = schedule.expand_tariff_schedule(base_prices(spark, ("pos", "atm")),
                                               multipliers(spark))
    with pytest.raises(PySparkException, match="atm"):
        expanded.collect()


def test_coverage_gaps_match_day_by_day_reading(spark):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2024-03-31"),
                             rule("TR_2", "2024-03-15", "2024-04-30"),
                             rule("TR_3", "2024-06-01", "2024-06-10"),
                             rule("TR_4", "2024-05-01", "2024-04-01", segment="sme")])
    ops = ops_df(spark, [operation("OP_1", "2023-12-20"), operation("OP_2", "2024-07-05"),
                         operation("OP_3", None)])
    got = sorted((r.client_segment, r.gap_from, r.gap_to, r.days) for r in
                 schedule.tariff_coverage_gaps(rules, ops).collect())
    start, end = dt.date(2023, 12, 20), dt.date(2024, 7, 5)
    covered = set()
    for a, b in [("2024-01-01", "2024-04-30"), ("2024-06-01", "2024-06-10")]:
        day = dt.date.fromisoformat(a)
        while day <= dt.date.fromisoformat(b):
            covered.add(day)
            day += dt.timedelta(days=1)
    want, day, run = [], start, None
    while day <= end:
        if day not in covered:
            run = (run[0], day) if run else (day, day)
        elif run:
            want.append(("mass", run[0], run[1], (run[1] - run[0]).days + 1))
            run = None
        day += dt.timedelta(days=1)
    if run:
        want.append(("mass", run[0], run[1], (run[1] - run[0]).days + 1))
    want.append(("sme", start, end, (end - start).days + 1))
    assert got == sorted(want)
