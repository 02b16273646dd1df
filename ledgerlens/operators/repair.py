"""Repair of miscoded trade lines on open (pending or released) invoices.

The replacement account depends only on the segment's partner sale lines, so it is computed
once per segment (a pre-aggregated group) and joined to the open lines; the corrected line
table is the distinct line table left-joined to the change set on the line key, which reuses
the de-duplication's partitioning instead of shuffling the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.journal import distinct_lines
from ledgerlens.schemas import LINE_COLUMNS, LINE_KEY, SEGMENT_KEY

OPEN_STATUSES = ("Pending", "Released")


def open_lines(findings: DataFrame) -> DataFrame:
    """Line keys with at least one finding on a pending or released invoice."""
    return findings.where(F.col("status").isin(*OPEN_STATUSES)).select(*LINE_KEY).distinct()


def correction_values(
    findings: DataFrame, expectations: DataFrame, on_conflict: str = "hold",
) -> DataFrame:
    """Per open line: partner count, distinct expected accounts and the replacement.

    ``hold``: a line gets a replacement only when all its partners agree on one account; other
    lines are held. ``error``: the line's findings alone decide, and several accounts among them
    fail the job. A line that matches one of two disagreeing partners has a finding with the other
    one only, and so moves to that one's account.
    """
    opened = open_lines(findings).join(expectations, SEGMENT_KEY, "inner")
    if on_conflict == "hold":
        single = F.col("n_expected") == 1
        chosen = F.when(single, F.element_at("expected_accounts", 1))
        held = ~single
        out = opened.withColumn("_e", chosen).withColumn("held", held)
    elif on_conflict == "error":
        per_line = (
            findings.where(F.col("status").isin(*OPEN_STATUSES))
            .groupBy(*LINE_KEY)
            .agg(
                F.count_distinct("expected_account").alias("_n"),
                F.min("expected_account").alias("_m"),
            )
        )
        checked = F.when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("several expected accounts for line "), X.trade_key())),
        ).otherwise(F.col("_m"))
        out = (
            opened.join(per_line, LINE_KEY, "inner")
            .withColumn("_e", checked.cast("string"))
            .withColumn("held", F.lit(False))
        )
    else:
        raise ValueError(f"on_conflict must be 'hold' or 'error', not {on_conflict!r}")
    new_acct, new_cc = X.split_account("_e")
    return out.select(
        *LINE_KEY,
        F.col("n_partners").cast("bigint").alias("n_partners"),
        F.col("n_expected").cast("bigint").alias("n_expected"),
        new_acct.alias("new_acct"),
        new_cc.alias("new_cc"),
        "held",
    )


def change_set(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per corrected line, the over-allowance values before and after; unchanged lines give no row.

    Only trade lines can be corrected, and the fixes are few next to the lines: the lines are
    narrowed to trade lines at the scan and matched against the fixes before copies are removed.
    The fixes are computed, not scanned, so counting them first would run the audit twice;
    adaptive execution measures them at run time and broadcasts them when they are small.
    """
    fixes = corrections.where(~F.col("held")).select(*LINE_KEY, "new_acct", "new_cc")
    current = lines.where(F.col("line_type") == "T").select(
        *LINE_KEY, "allowance_acct", "allowance_cc"
    )
    joined = current.join(fixes, LINE_KEY, "inner").distinct()
    differs = ~(
        F.col("allowance_acct").eqNullSafe(F.col("new_acct"))
        & F.col("allowance_cc").eqNullSafe(F.col("new_cc"))
    )
    return joined.where(differs).select(
        *LINE_KEY,
        F.col("allowance_acct").alias("old_acct"),
        F.col("allowance_cc").alias("old_cc"),
        "new_acct",
        "new_cc",
    )


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The distinct line table with the change set applied; every other value is kept."""
    base = distinct_lines(lines)
    fixes = changes.select(*LINE_KEY, "new_acct", "new_cc").withColumn("_fix", F.lit(True))
    j = base.join(fixes, LINE_KEY, "left")
    hit = F.col("_fix").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col("new_acct")).otherwise(F.col(c)).alias(c) if c == "allowance_acct"
            else F.when(hit, F.col("new_cc")).otherwise(F.col(c)).alias(c) if c == "allowance_cc"
            else F.col(c)
            for c in LINE_COLUMNS
        ]
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrected line table: ``change_set`` applied to the distinct lines."""
    return apply_changes(lines, change_set(lines, corrections))


def ambiguous_trade_lines(scoped: DataFrame, expectations: DataFrame) -> DataFrame:
    """In-scope trade lines whose partners imply two or more accounts, and whether the current
    account equals one of them (an unguarded per-finding repair would flip such a line).

    The expected accounts are aggregated per segment before the join, so no pair is built.
    """
    j = scoped.join(expectations.where(F.col("n_expected") >= 2), SEGMENT_KEY, "inner")
    return j.select(
        *LINE_KEY,
        F.col("n_partners").cast("bigint").alias("n_partners"),
        "expected_accounts",
        "current_account",
        X.status_label("status_code").alias("status"),
        F.coalesce(F.array_contains("expected_accounts", F.col("current_account")), F.lit(False))
        .alias("matches_one"),
    )


def repair_to_fixed_point(scoped: DataFrame, expectations: DataFrame, rounds: int) -> DataFrame:
    """Lines changed by repeated audit-and-repair rounds, with the rounds they changed in.

    Between rounds only trade-line accounts move; the partners of a segment stay fixed. A
    round's findings on a line are therefore the segment's expected accounts that differ from
    the line's current account, and the whole iteration runs per line as a fold over the round
    numbers, inside one stage and without re-joining the tables each round.
    """
    j = scoped.join(expectations, SEGMENT_KEY, "inner")
    is_open = F.col("status_code").isin("P", "R")
    init = F.struct(
        F.col("allowance_acct").alias("acct"),
        F.col("allowance_cc").alias("cc"),
        F.array().cast("array<int>").alias("rounds"),
    )

    def step(acc, r):
        current = F.concat(acc["acct"], acc["cc"])
        others = F.filter("expected_accounts", lambda e: e != current)
        change = is_open & current.isNotNull() & (F.size(others) == 1)
        e = F.element_at(others, 1)
        return F.struct(
            F.when(change, F.substring(e, 1, 5)).otherwise(acc["acct"]).alias("acct"),
            F.when(change, F.substring(e, 6, 3)).otherwise(acc["cc"]).alias("cc"),
            F.when(change, F.concat(acc["rounds"], F.array(r))).otherwise(acc["rounds"])
            .alias("rounds"),
        )

    folded = j.withColumn("_s", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), init, step))
    return folded.where(F.size("_s.rounds") > 0).select(
        *LINE_KEY,
        F.col("_s.rounds").alias("rounds"),
        F.col("_s.acct").alias("final_acct"),
        F.col("_s.cc").alias("final_cc"),
        F.array_contains("_s.rounds", rounds).alias("oscillating"),
    )
