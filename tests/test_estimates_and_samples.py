"""Queries without one exact answer, checked against brute-force versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import analysis, audit as A, repair, routing
from ledgerlens.plans import jobs
from ledgerlens.settings import DEFAULT_SETTINGS
from ledgerlens.sources.tables import scan_invoice_tables

from builders import SALE, TRADE, UNIT, allowance, inputs, line

S = DEFAULT_SETTINGS


def test_distinct_units_estimate(spark, small_dir):
    found = jobs._findings(scan_invoice_tables(spark, small_dir), S)
    exact = {r.branch: r.n for r in found.groupBy("branch").agg(F.count_distinct("trade_in").alias("n")).collect()}
    est = {r.branch: r.est_units for r in analysis.approx_distinct_miscoded_units(found).collect()}
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert (est[b] == n) if n < 100 else abs(est[b] - n) <= 0.05 * n


def test_distinct_estimate_on_larger_groups(spark):
    df = spark.range(0, 300000).select(
        (F.col("id") % 7).cast("string").alias("branch"),
        F.concat(F.lit("U"), (F.col("id") % 53000).cast("string")).alias("trade_in"),
    )
    exact = {r.branch: r.n for r in df.groupBy("branch").agg(F.count_distinct("trade_in").alias("n")).collect()}
    for r in analysis.approx_distinct_miscoded_units(df).collect():
        assert abs(r.est_units - exact[r.branch]) <= 0.05 * exact[r.branch]
    small = spark.range(0, 99).select(F.lit("x").alias("branch"), F.col("id").cast("string").alias("trade_in"))
    assert analysis.approx_distinct_miscoded_units(small).first().est_units == 99


def test_lag_quantiles_within_rank_error(spark, small_dir):
    changes = scan_invoice_tables(spark, small_dir).changes
    d = changes.dropDuplicates(["change_id"]).withColumn(
        "lag", (F.unix_micros("arrival_ts") - F.unix_micros("entry_ts")) / 1e6)
    lags = {}
    for r in d.select("op", "lag").collect():
        lags.setdefault(r.op, []).append(r.lag)
    for r in analysis.approx_change_lag_quantiles(changes).collect():
        v = sorted(lags[r.op])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(0, int((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, -(-int((q + 0.01) * n) // 1))]
            assert lo <= got <= hi


def test_heavy_hitters_match_exact_counts(spark, small_dir):
    lines = scan_invoice_tables(spark, small_dir).lines
    n = lines.count()
    exact = Counter(r.stock_no for r in lines.select("stock_no").collect() if r.stock_no is not None)
    got = {r.stock_no: r for r in analysis.heavy_hitter_stock_numbers(lines, 0.01).collect()}
    for stock, c in exact.items():
        if c >= 0.01 * n:
            assert stock in got and abs(got[stock].est_count - c) <= 0.005 * n
        if c < 0.005 * n:
            assert stock not in got


def test_review_sample_is_a_reproducible_subset(spark, small_dir):
    routed = routing.with_recipient(jobs._routed(scan_invoice_tables(spark, small_dir), S))
    routed = routed.where(F.col("recipient").isNotNull()).cache()
    one = analysis.review_sample(routed, 3, 17).collect()
    two = analysis.review_sample(routed.repartition(5), 3, 17).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, two))
    pool = Counter(tuple(r) for r in routed.select("recipient", *[c for c in routed.columns if c not in ("recipient", "name", "email")]).collect())
    drawn = Counter(map(tuple, one))
    assert all(pool[k] >= c for k, c in drawn.items())
    totals = Counter(r.recipient for r in routed.select("recipient").collect())
    per = Counter(r.recipient for r in one)
    assert all(per[k] == min(3, totals[k]) for k in totals)


def brute_force_rounds(spark, i, rounds):
    """Audit and per-finding repair repeated on DataFrames, the slow obvious way."""
    lines = i.lines.dropDuplicates()
    changed = {}
    for r in range(1, rounds + 1):
        found = A.audit_accounts(lines, i.headers, i.units, i.rules, S)
        per_line = (found.where(F.col("status").isin("Pending", "Released"))
                    .groupBy("company", "division", "branch", "invoice_no", "segment", "line_type", "seq")
                    .agg(F.collect_set("expected_account").alias("e"))
                    .where(F.size("e") == 1)
                    .select("company", "division", "branch", "invoice_no", "segment", "line_type", "seq",
                            F.substring(F.col("e")[0], 1, 5).alias("new_acct"),
                            F.substring(F.col("e")[0], 6, 3).alias("new_cc")))
        for row in per_line.collect():
            changed.setdefault(tuple(row[:7]), []).append(r)
        lines = repair.apply_changes(lines, per_line).checkpoint()
    final = {tuple(r[:7]): (r.allowance_acct, r.allowance_cc) for r in lines.collect()}
    return {k: (v, final[k]) for k, v in changed.items()}


@pytest.mark.parametrize("case", ["data", "flip"])
def test_fixed_point_matches_brute_force(spark, small_dir, case):
    if case == "data":
        i = scan_invoice_tables(spark, small_dir)
    else:
        # Two sale lines that disagree, the trade line matching one of them.
        trade = line(TRADE, allowance_acct=allowance("201")[0], allowance_cc="201")
        sale2 = line(SALE, seq=3, stock_no="S2", sale_cc="501")
        i = inputs(spark, lines=[SALE, sale2, trade, line(TRADE, seq=4)], units=[UNIT, line(UNIT, stock_no="S2")])
    partners = A.audit_partners(i.lines, i.units, i.rules)
    got = repair.repair_to_fixed_point(
        A.scoped_trades(i.lines, i.headers, 20260601), A.segment_expectations(partners), 3
    ).collect()
    want = brute_force_rounds(spark, i, 3)
    assert {tuple(r[:7]): (list(r.rounds), (r.final_acct, r.final_cc)) for r in got} == want
    assert all(r.oscillating == (3 in r.rounds) for r in got)
