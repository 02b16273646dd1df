"""Which traits of a deal decide the over-allowance account in use.

A set of traits explains the accounts well if deals that agree in these traits mostly carry one
account, and if it takes few groups to say so: its cost is the number of groups plus the number of
deals that depart from their group's usual account. The best set of every size is found among all
sets, but few of them need to be measured. With more traits, groups only increase and exceptions
only decrease. A measured part of a set and a measured set around it therefore bound its cost from
below, and a set that cannot beat the best of its size any more is left out.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators.lookups import hot_key_values, skew_split_join
from ledgerlens.schemas import SEGMENT_KEY, UNIT_KEY

TRAITS = sorted(["company", "division", "branch", "sale_acct", "family", "unit_condition", "salesperson", "make", "model_year"])

# Sets of each size that are measured in one round.
ROUND = 12


def deal_traits(lines: DataFrame, units: DataFrame, hot_share: float) -> DataFrame:
    """Trade lines paired with their segment's sales of known units, counted by traits and account."""
    sales = A.sale_lines(lines)
    known = units.select(*UNIT_KEY, "unit_condition", "salesperson", "make", "model_year")
    hot = hot_key_values(A.raw_sale_lines(lines).select(*UNIT_KEY), UNIT_KEY, hot_share)
    sold = skew_split_join(sales, known, UNIT_KEY, "inner", hot).withColumn("family", F.substring("sale_cc", 1, 1)).select(
        *SEGMENT_KEY, *[t for t in TRAITS if t not in SEGMENT_KEY])
    trades = A.trade_lines(lines).select(*SEGMENT_KEY, "allowance_acct")
    return trades.join(sold, SEGMENT_KEY).groupBy(*TRAITS, "allowance_acct").agg(F.count(F.lit(1)).alias("deals"))


def measure(deals: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], tuple[int, int]]:
    """Groups and exceptions of each set of traits, in one pass over the counted deals."""
    numbers = F.array(*[F.lit(n) for n in range(len(sets))])
    members = {t: [n for n, traits in enumerate(sets) if t in traits] for t in TRAITS}
    # Traits outside the set are NULL for all its rows, so they do not part groups.
    seen = deals.withColumn("set", F.explode(numbers)).select(
        "set", "allowance_acct", "deals", *[F.when(F.col("set").isin(members[t]), F.col(t)).alias(t) for t in TRAITS])
    accounts = seen.groupBy("set", *TRAITS, "allowance_acct").agg(F.sum("deals").alias("deals"))
    groups = accounts.groupBy("set", *TRAITS).agg((F.sum("deals") - F.max("deals")).alias("exceptions"))
    totals = groups.groupBy("set").agg(F.count(F.lit(1)).alias("groups"), F.sum("exceptions").alias("exceptions"))
    found = {r["set"]: (r["groups"], r["exceptions"]) for r in totals.collect()}  # one row per set
    return {traits: found.get(n, (0, 0)) for n, traits in enumerate(sets)}


def best_sets(deals: DataFrame) -> list[tuple[int, list[str], int, int]]:
    """Size, traits, groups and exceptions of the cheapest set of every size; of equally cheap ones the
    first by its traits' names. ``deals`` is a stored table, as it is read once per round."""
    open_sets = [frozenset(c) for size in range(len(TRAITS) + 1) for c in combinations(TRAITS, size)]
    measured: dict[frozenset[str], tuple[int, int]] = {}
    best: dict[int, tuple[int, list[str]]] = {}

    def bound(traits: frozenset[str]) -> int:
        groups = max((g for part, (g, _) in measured.items() if part < traits), default=0)
        return groups + max((e for around, (_, e) in measured.items() if around > traits), default=0)

    # Single traits and all but one give every other set a first bound.
    chosen = [s for s in open_sets if len(s) <= 1 or len(s) >= len(TRAITS) - 1]
    while chosen:
        measured |= (new := measure(deals, chosen))
        for traits, (groups, exceptions) in new.items():
            found = groups + exceptions, sorted(traits)
            best[len(traits)] = min(best.get(len(traits), found), found)
        bounds = {s: bound(s) for s in open_sets if s not in measured}
        open_sets = [s for s, least in bounds.items() if len(s) not in best or least <= best[len(s)][0]]
        open_sets.sort(key=lambda s: (bounds[s], sorted(s)))
        chosen = [s for size in range(len(TRAITS) + 1) for s in [s for s in open_sets if len(s) == size][:ROUND]]
    return [(size, traits, *measured[frozenset(traits)]) for size, (_, traits) in sorted(best.items())]


def account_dependencies(lines: DataFrame, units: DataFrame, hot_share: float) -> DataFrame:
    """For every number of traits, the set that explains the accounts in use at the lowest cost."""
    deals = deal_traits(lines, units, hot_share).checkpoint(eager=True)
    return lines.sparkSession.createDataFrame(
        best_sets(deals), "size int, traits array<string>, groups bigint, exceptions bigint")
