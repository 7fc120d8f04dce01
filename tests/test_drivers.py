"""Combinations that explain undercharging, against all combinations of all rows."""

from collections import defaultdict
from itertools import combinations

import pytest

from feewatch import jobs
from feewatch.operators.control import build_expected_actual
from feewatch.operators.drivers import ATTRIBUTES, loss_drivers
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def brute_force(control):
    rows = [r.asDict() for r in control.where("expected_fee > 0.01").collect()]
    counts, bad = defaultdict(lambda: [0, 0, 0]), 0
    for r in rows:
        r["month"] = r["operation_date"] and r["operation_date"].replace(day=1)
        under = r["control_status"] == "undercharged_potential_loss"
        bad += under
        values = [(a, r[a]) for a in ATTRIBUTES if r[a] is not None]
        for size in range(1, len(values) + 1):
            for fixed in combinations(values, size):
                for i, add in enumerate((1, under, r["potential_loss"])):
                    counts[fixed][i] += add
    good = {fixed for fixed, (n, u, _) in counts.items() if u and 100 * u >= bad and 2 * u * len(rows) >= 3 * bad * n}
    shortest = [f for f in good if not any(part in good for size in range(1, len(f)) for part in combinations(f, size))]
    return sorted(((*map(dict(f).get, ATTRIBUTES), counts[f][0], int(counts[f][1]), counts[f][2])
                   for f in shortest), key=str)


def found(df):
    return sorted(((*r[:9], r.potential_loss) for r in df.collect()), key=str)


def test_planted_combination_is_named(spark):
    places = [(c, s) for c in ("pos", "web", "atm") for s in ("mass", "sme", "affluent")]
    ops = [operation(f"OP_{i}", "2024-02-01", channel=c, segment=s) for i, (c, s) in enumerate(places * 6)]
    rules = [rule(f"TR_{i}", "2024-01-01", "2024-12-31", channel=c, segment=s) for i, (c, s) in enumerate(places)]
    charges = [charge(o[0], "4" if (o[8], o[2]) == ("web", "sme") or o[0] in ("OP_0", "OP_13", "OP_8") else "10")
               for o in ops]
    control = build_expected_actual(ops_df(spark, ops), rules_df(spark, rules), charges_df(spark, charges))
    got = loss_drivers(control).collect()
    named = [{c: r[c] for c in ATTRIBUTES if r[c] is not None} for r in got]
    assert {"channel": "web", "client_segment": "sme"} in named or {"channel": "web"} in named
    assert found(loss_drivers(control)) == brute_force(control)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_equals_all_combinations(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = jobs.loss_drivers(spark, folder)
    assert found(got) == brute_force(jobs.expected_actual(spark, folder)) and got.count() > 0


def test_nothing_undercharged(spark):
    control = build_expected_actual(ops_df(spark, []), rules_df(spark, []), charges_df(spark, []))
    assert loss_drivers(control).count() == 0
