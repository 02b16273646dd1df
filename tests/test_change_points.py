"""Change points of branches' shares of miscoded lines."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from ledgerlens.operators.change_points import miscoding_change_points, periods
from ledgerlens.plans import jobs


def cost(days, cuts):
    """Cost of cutting ``days`` (audits, miscoded) before the days ``cuts``."""
    total = 3 * math.log(sum(n for n, _ in days)) * len(cuts)
    for a, b in itertools.pairwise([0, *cuts, len(days)]):
        n, m = (sum(d[i] for d in days[a:b]) for i in (0, 1))
        total -= 2 * sum(k * math.log(k / n) for k in (m, n - m) if k)
    return total


def test_cheapest_of_all_cuttings():
    rng = random.Random(4)
    found_cuts = 0
    for _ in range(150):
        share, days = rng.random(), []
        for _ in range(rng.randint(1, 9)):
            share = rng.random() if rng.random() < 0.3 else share
            n = rng.randint(1, 40)
            days.append((n, sum(rng.random() < share for _ in range(n))))
        every = [c for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
        best = min(every, key=lambda c: (round(cost(days, c), 8), len(c), c))
        got = list(periods(*np.array(days).T))
        assert [b for _, b in got[:-1]] == list(best)
        found_cuts += len(best)
    assert found_cuts > 20


def test_planted_change_is_found_and_noise_is_not(spark):
    rng = random.Random(8)
    day = dt.date(2025, 1, 1)
    rows = []
    for n in range(6000):  # made-up audits: branch 01 changes on day 200, branch 02 never
        at, branch = rng.randrange(400), rng.choice(["01", "02"])
        wrong = rng.random() < (0.35 if branch == "01" and at >= 200 else 0.15)
        rows.append((n, day + dt.timedelta(at), branch, "A", "B" if wrong else "A"))
    rows += rows[:50] + [(9000, day, "02", None, "A")]
    audits = spark.createDataFrame(
        rows, "audit_id long, audited_on date, branch string, current_account string, expected_account string")
    got = sorted(miscoding_change_points(audits).collect())
    assert [r.branch for r in got] == ["01", "01", "02"] and sum(r.audits for r in got) == 6000
    assert abs((got[1].first_day - day).days - 200) <= 15 and got[0].last_day < got[1].first_day


def test_audits_add_up(spark, small_dir):
    audits = spark.read.parquet(f"{small_dir}/past_audits.parquet").distinct().where("current_account is not null")
    got = jobs.miscoding_change_points(spark, small_dir)
    totals = got.groupBy("branch").agg({"audits": "sum"})
    assert {tuple(r) for r in totals.collect()} == {tuple(r) for r in audits.groupBy("branch").count().collect()}
