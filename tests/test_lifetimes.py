"""Stretches of wrong accounts, from a journal that is made up for the tests."""

import datetime as dt

from ledgerlens.operators import analysis
from ledgerlens.operators.lifetimes import finding_lifetimes
from ledgerlens.schemas import LINE_CHANGES

from builders import HEADER, SALE, TRADE, UNIT, allowance, inputs, line, rows

T0 = dt.datetime(2026, 7, 1, 8, tzinfo=dt.timezone.utc)
WRONG = dict(allowance_acct="99999", allowance_cc="999")


def lifetimes(spark, lines, entries, units=None):
    i = inputs(spark, lines, [HEADER], units)
    made = [line(base, change_id=n, op=op, user_id=f"U{n}", entry_ts=T0 + dt.timedelta(minutes=n),
                 arrival_ts=T0 + dt.timedelta(hours=n)) for n, op, base in entries]
    changes = spark.createDataFrame(rows(LINE_CHANGES, made + made[:1]), LINE_CHANGES)
    found = finding_lifetimes(i.lines, changes, i.headers, i.units, i.rules, 20260601, 0.1).collect()
    assert all((r.started_by, r.ended_by) == tuple(n and f"U{n}" for n in (r.start_change_id, r.end_change_id)) for r in found)
    return sorted((r.seq, r.start_change_id or 0, r.end_change_id) for r in found)


def test_stretches_start_and_end_with_the_entries_that_matter(spark):
    acct, cc = allowance(SALE["sale_cc"])
    right = line(TRADE, allowance_acct=acct, allowance_cc=cc)
    got = lifetimes(spark, [SALE, TRADE], [
        (1, "UP", line(TRADE, description="still wrong")), (2, "UP", right), (3, "UP", line(SALE, description="as before")),
        (5, "UP", line(TRADE, **WRONG)), (7, "DL", TRADE), (9, "PT", line(TRADE, **WRONG))])
    assert got == [(2, 0, 2), (2, 5, 7), (2, 9, None)]


def test_a_sale_lines_edit_starts_and_ends_stretches(spark):
    acct, cc = allowance(SALE["sale_cc"])
    right = line(TRADE, allowance_acct=acct, allowance_cc=cc)
    other = line(SALE, sale_cc=SALE["sale_cc"][0] + "99")
    got = lifetimes(spark, [SALE, right, right], [
        (4, "UP", other), (6, "PT", line(other, seq=8)), (7, "UP", SALE), (8, "DL", line(other, seq=8))])
    # The second sale line keeps the trade line wrong when the first is mended.
    assert got == [(2, 4, 8)]
    assert lifetimes(spark, [SALE, right], [(4, "DL", SALE)]) == []


def test_a_placeholder_on_most_sale_lines_is_no_single_join_key(spark):
    sales = [line(SALE, seq=n, stock_no="NONSTK" if n % 3 else f"S{n}") for n in range(1, 40)]
    i = inputs(spark, [*sales, TRADE], [HEADER], [UNIT, line(UNIT, stock_no="NONSTK")])
    coverage = analysis.segment_coverage(i.lines, i.units, i.rules, 0.1)
    assert [(r._n_sales, r._n_units) for r in coverage.collect()] == [(39, 26)]
    assert "Union" in coverage._jdf.queryExecution().optimizedPlan().toString()
    missing = analysis.units_missing_from_master(i.lines, i.units.where("stock_no <> 'NONSTK'"))
    assert {r.stock_no: r.sale_lines for r in missing.collect()}["NONSTK"] == 26
