"""When a branch's share of miscoded trade lines changed lastingly.

A branch's audits are cut into periods of whole days with one share each. Every cut must pay for
itself: it has to raise the likelihood of the outcomes by more than a penalty that grows with the
number of audits, which chance rarely does. The best cutting is found exactly by dynamic programming
over the branch's daily counts. Spark counts them first, so what a task gets is bounded by the
calendar, not by the number of audits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 3.0
# Costs closer than this, in relation to their size, count as equal.
TIE = 1e-11

_PERIODS = "branch string, first_day date, last_day date, audits long, miscoded long, share double"


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def periods(audits: np.ndarray, miscoded: np.ndarray, penalty: float = PENALTY) -> Iterator[tuple[int, int]]:
    """The cheapest cutting of days with these counts, as (first, last + 1) of each period.

    Each cut costs ``penalty`` times the logarithm of all audits. Of equally cheap cuttings the one
    with the fewest cuts holds, then the one with the earliest.
    """
    n, m = (np.concatenate([[0], np.cumsum(c)]).astype(float) for c in (audits, miscoded))
    days, price = len(audits), penalty * np.log(max(n[-1], 1))
    # Of the days from each one on: the lowest cost and its number of cuts; a cut follows every period but the last.
    cost, cuts, end = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days], cuts[days] = -price, -1
    for day in range(days - 1, -1, -1):
        all_, bad = n[day + 1 :] - n[day], m[day + 1 :] - m[day]
        total = 2 * (_xlogx(all_) - _xlogx(bad) - _xlogx(all_ - bad)) + price + cost[day + 1 :]
        best = total.min()
        tied = np.flatnonzero(total <= best + TIE * (1 + abs(best)))
        choice = day + 1 + tied[np.argmin(cuts[day + 1 :][tied])]
        cost[day], cuts[day], end[day] = best, cuts[choice] + 1, choice
    day = 0
    while day < days:
        yield day, int(end[day])
        day = int(end[day])


def _cut(days: pa.Table) -> pa.Table:
    """One branch's daily counts as its periods."""
    days = days.sort_by("day")
    day = days.column("day").to_pylist()
    audits, miscoded = (days.column(c).to_numpy() for c in ("audits", "miscoded"))
    found = list(periods(audits, miscoded))
    totals = np.array([[audits[a:b].sum(), miscoded[a:b].sum()] for a, b in found])
    return pa.table({
        "branch": pa.array([days.column("branch")[0].as_py()] * len(found), pa.string()),
        "first_day": pa.array([day[a] for a, _ in found], pa.date32()),
        "last_day": pa.array([day[b - 1] for _, b in found], pa.date32()),
        "audits": totals[:, 0], "miscoded": totals[:, 1], "share": totals[:, 1] / totals[:, 0]})


def miscoding_change_points(past_audits: DataFrame) -> DataFrame:
    """Per branch the periods with a steady share of miscoded trade lines; audits of lines without an
    account do not count."""
    known = past_audits.select("audit_id", "audited_on", "branch", "current_account", "expected_account").distinct() \
        .where("current_account is not null")
    daily = known.groupBy("branch", F.col("audited_on").alias("day")).agg(
        F.count(F.lit(1)).alias("audits"), F.count_if(F.col("current_account") != F.col("expected_account")).alias("miscoded"))
    return daily.groupBy("branch").applyInArrow(_cut, _PERIODS)
