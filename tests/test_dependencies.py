"""The best sets of traits against all 512 sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerlens.operators import dependencies
from ledgerlens.plans import jobs
from ledgerlens.operators.dependencies import TRAITS, best_sets, deal_traits
from ledgerlens.schemas import LINE_KEY
from ledgerlens.sources.tables import scan_invoice_tables


def brute(deals):
    """deals: (trait values, account, number)."""
    rows = []
    for size in range(len(TRAITS) + 1):
        costs = []
        for traits in combinations(range(len(TRAITS)), size):
            groups = defaultdict(Counter)
            for values, account, n in deals:
                groups[tuple(values[t] for t in traits)][account] += n
            exceptions = sum(sum(g.values()) - max(g.values()) for g in groups.values())
            costs.append((len(groups) + exceptions, [TRAITS[t] for t in traits], len(groups), exceptions))
        costs.sort()
        rows.append((size, *costs[0][1:]))
    return rows


@pytest.mark.parametrize("per_round", [1, 40])
def test_best_sets_of_made_up_deals(spark, monkeypatch, per_round):
    monkeypatch.setattr(dependencies, "ROUND", per_round)
    rng = random.Random(per_round)
    deals = {}
    for _ in range(250):
        values = tuple(rng.choice([None, "a", "b", "c"][: 2 + i % 3]) for i in range(len(TRAITS)))
        account = f"{values[2]}{values[5]}" if rng.random() < 0.8 else rng.choice("xyz")
        deals[values, account] = deals.get((values, account), 0) + rng.randint(1, 5)
    rows = [(*values, account, n) for (values, account), n in deals.items()]
    frame = spark.createDataFrame(rows, ", ".join(f"{t} string" for t in TRAITS) + ", allowance_acct string, deals long")
    assert best_sets(frame.cache()) == brute([(v, a, n) for (v, a), n in deals.items()])


def test_dependencies_of_an_extract(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    deals = [(tuple(r[t] for t in TRAITS), r.allowance_acct, r.deals) for r in deal_traits(i.lines, i.units, 0.01).collect()]
    pairs = i.lines.where("line_type = 'T' and rtrim(allowance_acct) <> ''").select(*LINE_KEY).distinct()
    assert sum(n for *_, n in deals) >= pairs.count() / 2
    got = [tuple(r) for r in jobs.account_dependencies(spark, small_dir).orderBy("size").collect()]
    assert got == brute(deals)


def test_no_deals(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    got = dependencies.account_dependencies(i.lines.where("false"), i.units, 0.01).collect()
    assert [(r["size"], r.groups, r.exceptions) for r in got] == [(n, 0, 0) for n in range(10)]
