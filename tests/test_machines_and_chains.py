"""Edit conflicts, serial numbers with slips and trade chains against plain Python."""

import datetime as dt
import random

from ledgerlens.operators.chains import last_ancestors, trade_chains
from ledgerlens.operators.conflicts import edit_conflicts
from ledgerlens.schemas import INVOICE_HEADERS, INVOICE_LINES, LINE_CHANGES


def rows(spark, schema, *records):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)


def edit(change_id, seconds, user, **other):
    """A made-up journal entry, ``seconds`` after midnight UTC."""
    at = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    return dict(change_id=change_id, entry_ts=at, arrival_ts=at, op="UP", user_id=user, company="01", division="01",
                branch="01", invoice_no="1", segment=1, line_type="T", seq=1) | other


def test_conflicts_at_the_edges_of_time_slots(spark):
    entries = rows(
        spark, LINE_CHANGES, edit(1, 0, "A"), edit(2, 1800, "B"), edit(2, 1800, "B"), edit(3, 3600.000001, "A"),
        edit(4, 1799.5, "A", seq=2), edit(5, 1799.5, "C", segment=2), edit(6, 1800, "D"))
    got = {(r.first_change_id, r.second_change_id): (r.seconds_apart, r.same_line) for r in edit_conflicts(entries).collect()}
    assert got == {(1, 2): (1800, True), (1, 6): (1800, True), (4, 2): (0, False), (4, 6): (0, False), (2, 6): (0, True)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_chain_of_trades(spark):
    lines, headers = [], []
    for n in range(40):  # sale n takes in the unit that sale n + 1 sells
        invoice = dict(company="01", division="01", branch="01", invoice_no=f"{n:03}", segment=1)
        headers.append(invoice | dict(status_code="I", invoice_ymd=20260101 + n % 28 + n // 28 * 100))
        lines += [invoice | dict(line_type="L", seq=1, stock_no=f"U{n}"), invoice | dict(line_type="T", seq=2, stock_no=f"U{n + 1}")]
    got = trade_chains(rows(spark, INVOICE_LINES, *lines), rows(spark, INVOICE_HEADERS, *headers)).collect()
    assert {(r.invoice_no, r.origin_invoice_no, r.generation) for r in got} == {(f"{n:03}", "000", n) for n in range(40)}


def test_last_ancestors_of_random_trees(spark):
    rng = random.Random(2)
    parent = {n: rng.randrange(max(0, n - 3), n) for n in range(1, 400) if rng.random() < 0.97}

    def walk(n, steps=0):
        return walk(parent[n], steps + 1) if n in parent else (n, steps)

    links = spark.createDataFrame(list(parent.items()), "child long, parent long")
    assert {r.child: (r.origin, r.generation) for r in last_ancestors(links).collect()} == {n: walk(n) for n in parent}
    assert last_ancestors(links.where("false")).isEmpty()
