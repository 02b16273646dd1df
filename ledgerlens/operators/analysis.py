"""Reports over findings, pairs, corrections and the journal for auditors and accountants.

All are grouped aggregates that combine map-side before the shuffle; approximate ones use
mergeable sketches, so their cost stays flat as the data grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.audit import raw_sale_lines, sale_lines, unit_lookup
from ledgerlens.operators.journal import coded_entries, lag_micros
from ledgerlens.operators.lookups import checked_broadcast, hot_key_values, lookup_join, skew_split_join
from ledgerlens.schemas import FINDING_COLUMNS, INVOICE_KEY, LINE_COLUMNS, LINE_KEY, SEGMENT_KEY, UNIT_KEY


def findings_by_branch_status(findings: DataFrame) -> DataFrame:
    """Finding rows and distinct trade lines per (branch, status)."""
    return findings.groupBy("branch", "status").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct(*LINE_KEY).alias("trade_lines"),
    )


def salesperson_error_rates(pairs: DataFrame) -> DataFrame:
    """Audited pairs, miscoded pairs and their ratio per salesperson of the sold unit."""
    mis = F.col("current_account") != F.col("expected_account")
    out = pairs.groupBy(F.rtrim("salesperson").alias("salesperson")).agg(
        F.count(F.lit(1)).alias("audited"), F.count_if(mis).alias("miscoded")
    )
    return out.withColumn("rate", (F.col("miscoded") / F.col("audited")).cast("double"))


def miscoding_matrix(findings: DataFrame) -> DataFrame:
    """Findings and distinct branches per (sold type, expected account, current account)."""
    return findings.groupBy("sold_type", "expected_account", "current_account").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("branch").alias("branches")
    )


def correction_journal_summary(changes: DataFrame) -> DataFrame:
    """Corrected lines per branch and account move, for posting to the ledger."""
    return changes.groupBy(
        "branch",
        F.concat("old_acct", "old_cc").alias("from_account"),
        F.concat("new_acct", "new_cc").alias("to_account"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def segment_coverage(lines: DataFrame, units: DataFrame, rules: DataFrame, hot_share: float) -> DataFrame:
    """Per segment with sale lines: how many, how many have a unit, how many also a rule."""
    hot = hot_key_values(raw_sale_lines(lines).select(*UNIT_KEY), UNIT_KEY, hot_share)
    with_unit = skew_split_join(
        sale_lines(lines), unit_lookup(units).withColumn("_unit", F.lit(True)), UNIT_KEY, "left", hot
    ).withColumn("rule_key", X.rule_key("sale_cc", "unit_condition"))
    ruled = lookup_join(
        with_unit, rules.select("rule_key", F.lit(True).alias("_rule")), "rule_key", "left"
    )
    return ruled.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("_n_sales"),
        F.count("_unit").alias("_n_units"),
        F.count(F.when(F.col("_unit") & F.col("_rule"), 1)).alias("_n_partners"),
    )


def unaudited_trade_lines(
    lines: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame, cutoff_ymd: int,
    hot_share: float,
) -> DataFrame:
    """Trade lines that yield no audit pair, each with the first reason that applies."""
    trades = (
        lines.where(F.col("line_type") == "T")
        .select(*LINE_KEY, "allowance_acct", "allowance_cc")
        .distinct()
    )
    code = F.col("status_code")
    scope = code.isin("P", "R") | ((code == "I") & (F.col("invoice_ymd") >= cutoff_ymd))
    hdr = (
        headers.select(*INVOICE_KEY, "status_code", "invoice_ymd")
        .distinct()
        .select(*INVOICE_KEY, F.lit(True).alias("_header"), F.coalesce(scope, F.lit(False)).alias("_scope"))
    )
    j = trades.join(hdr, INVOICE_KEY, "left").join(
        segment_coverage(lines, units, rules, hot_share), SEGMENT_KEY, "left"
    )
    reason = (
        F.when(X.blank_or_null("allowance_acct"), "blank_account")
        .when(F.col("_header").isNull(), "no_header")
        .when(~F.col("_scope"), "out_of_scope")
        .when(F.col("allowance_cc").isNull(), "current_null")
        .when(F.coalesce(F.col("_n_sales"), F.lit(0)) == 0, "no_sale_line")
        .when(F.col("_n_units") == 0, "no_unit")
        .when(F.col("_n_partners") == 0, "no_rule")
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def units_missing_from_master(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Unit keys sold on invoices with no unit master row, and whether another division has one.

    Sale lines are counted per unit before the look-up, so a stock number on very many lines is
    one row of it.
    """
    sold = sale_lines(lines).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("sale_lines"))
    counted = sold.join(units.select(*UNIT_KEY), UNIT_KEY, "left_anti")
    elsewhere = units.select("company", "stock_no").distinct().withColumn("_other", F.lit(True))
    return counted.join(elsewhere, ["company", "stock_no"], "left").select(
        *UNIT_KEY, "sale_lines", F.col("_other").isNotNull().alias("other_division")
    )


def invoiced_findings_aging(findings: DataFrame, as_of: dt.date, lookback_days: int) -> DataFrame:
    """Per invoiced trade line: its age on ``as_of`` and the days left before it leaves the window."""
    inv = findings.where(F.col("status") == "Invoiced").select(*LINE_KEY, "invoice_date")
    inv = inv.distinct()
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    return inv.select(
        *LINE_KEY,
        "invoice_date",
        age.cast("int").alias("age_days"),
        (F.lit(lookback_days) - age).cast("int").alias("days_left"),
    )


def _ymd(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def lookback_sweep(
    mismatches_widest: DataFrame, start: dt.date, end: dt.date, lookback_days: int,
) -> DataFrame:
    """Findings per (as-of date, status) for every as-of date from ``start`` to ``end``.

    ``mismatches_widest`` are the mismatching pairs under the earliest cutoff of the range
    (they keep ``status_code`` and the raw ``invoice_ymd``). Only invoiced findings depend on
    the date, through an integer comparison with the cutoff, so the pairs are first counted
    per (status, invoice_ymd) and each count is spread over the dates whose cutoff admits it.
    """
    counted = mismatches_widest.groupBy("status_code", "invoice_ymd").agg(
        F.count(F.lit(1)).alias("_n")
    )
    dates = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    admitted = F.filter(
        dates,
        lambda d: (F.col("status_code") != "I")
        | (F.col("invoice_ymd") >= _ymd(F.date_sub(d, lookback_days))),
    )
    spread = counted.select(
        F.explode(admitted).alias("as_of"), X.status_label("status_code").alias("status"), "_n"
    )
    return spread.groupBy("as_of", "status").agg(F.sum("_n").cast("bigint").alias("findings"))


def duplicate_line_rows(lines: DataFrame) -> DataFrame:
    """Line keys present in two or more rows, with the number of copies and of distinct versions.

    Only keys are counted over all lines; whole rows are compared where a key repeats.
    """
    repeated = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2").checkpoint(eager=True)
    versions = lines.select(*LINE_COLUMNS).join(checked_broadcast(repeated), LINE_KEY).distinct()
    return versions.groupBy(*LINE_KEY, "copies").agg(F.count(F.lit(1)).alias("distinct_versions"))


IDENTITY = LINE_KEY + ["sold_unit", "sale_account"]


def findings_delta(before: DataFrame, after: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """New, resolved and persisting findings between two audits, by line, sold unit and sale account.

    When ``touched`` (distinct segment keys) is given, ``after`` audits only those segments: findings of
    every other segment persist with their account unchanged, so only the touched segments
    have to be audited again and ``before`` is read once.
    """
    b = before.select(*IDENTITY, F.col("current_account").alias("current_before")).distinct()
    if touched is None:
        b = b.withColumn("_touched", F.lit(True))
    else:
        flags = touched.select(*SEGMENT_KEY).withColumn("_touched", F.lit(True))
        b = b.join(flags, SEGMENT_KEY, "left")
    a = after.select(
        *[F.col(c).alias("_a_" + c) for c in IDENTITY],
        F.col("current_account").alias("current_after"),
    ).distinct()
    b = b.withColumn("_b", F.lit(True))
    a = a.withColumn("_a", F.lit(True))
    cond = [F.col(c).eqNullSafe(F.col("_a_" + c)) for c in IDENTITY]
    j = b.join(a, cond, "full_outer")
    kept = F.col("_b").isNotNull() & F.col("_touched").isNull()
    change = (
        F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull(), "persisting")
        .when(F.col("_a").isNotNull(), "new")
        .when(kept, "persisting")
        .otherwise("resolved")
    )
    return j.select(
        *[F.coalesce(F.col(c), F.col("_a_" + c)).alias(c) for c in IDENTITY],
        change.alias("change"),
        "current_before",
        F.when(kept & F.col("_a").isNull(), F.col("current_before"))
        .otherwise(F.col("current_after"))
        .alias("current_after"),
    )


def approx_distinct_miscoded_units(findings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct trade-in units per branch from mergeable HLL sketches."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("trade_in", lg_config_k))
    return findings.groupBy("branch").agg(est.cast("bigint").alias("est_units"))


def approx_change_lag_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival lag (seconds) per operation."""
    d = coded_entries(changes).withColumn("_lag", (lag_micros() / 1e6).cast("double"))
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("op").agg(q.alias("_q")).select(
        "op",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_stock_numbers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stock numbers on at least ``min_share`` of all line rows, with count and share."""
    total = lines.count()
    counts = lines.where(F.col("stock_no").isNotNull()).groupBy("stock_no").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.where(F.col("est_count") >= F.lit(min_share * total)).select(
        "stock_no",
        "est_count",
        (F.col("est_count") / F.lit(float(total) if total else 1.0)).alias("share"),
    )


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: Column, k: int, salt_buckets: int = 64,
) -> DataFrame:
    """The ``k`` rows with the smallest ``order`` value per group.

    A group may hold a large share of the rows, so it is first split into ``salt_buckets``
    sub-groups by the order value's hash; each keeps its own top ``k``, and the final pick
    runs over at most ``salt_buckets * k`` candidates per group.
    """
    keyed = df.withColumn("_ord", order).withColumn(
        "_salt", F.pmod(F.xxhash64("_ord"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy("_ord")
    cands = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*group_cols).orderBy("_ord")
    return cands.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop(
        "_r", "_salt", "_ord"
    )


def review_sample(routed_with_recipient: DataFrame, k: int, seed: int) -> DataFrame:
    """A reproducible random sample of ``k`` findings per recipient (all when fewer).

    Each row's draw is a seeded hash of its content, so the same seed and input give the same
    sample whatever the partitioning, and every row is equally likely to be chosen.
    """
    cols = ["recipient", *FINDING_COLUMNS]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return top_k_per_group(routed_with_recipient.select(*cols), ["recipient"], draw, k)
