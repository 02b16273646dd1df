"""The line journal: edits (insert ``PT``, update ``UP``, delete ``DL``) made to invoice lines
after the snapshot, delivered at least once and sometimes late.

The latest entry per line key is a ``max_by`` aggregate, which combines map-side, so a line
edited many times or a journal entry delivered many times costs one partial row per task.
Merging it into the snapshot is one outer join on the line key, both sides already
partitioned by that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import positions_within_groups
from ledgerlens.schemas import LINE_COLUMNS, LINE_KEY, SEGMENT_KEY

VALUE_COLUMNS = [c for c in LINE_COLUMNS if c not in LINE_KEY]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct whole lines, hash-partitioned by the line key.

    Copies of a line are identical, so grouping on every column removes them; partitioning by
    the line key first satisfies that grouping and lets a following join on the line key reuse
    the same shuffle, so the wide rows cross the network once.
    """
    return lines.select(*LINE_COLUMNS).repartition(*LINE_KEY).distinct()


def dedupe_line_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; copies of an entry are identical."""
    return changes.distinct()


def coded_entries(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` without the long description, which is then never read."""
    return changes.drop("description").distinct()


def without_text(rows: DataFrame) -> DataFrame:
    """Lines or entries with a NULL description, for work that needs only keys and accounts."""
    return rows.withColumn("description", F.lit(None).cast("string"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per line key, the entry with the largest ``change_id`` (repeats need no removal first)."""
    last = F.max_by(F.struct("change_id", "op", *VALUE_COLUMNS), "change_id")
    return changes.groupBy(*LINE_KEY).agg(last.alias("_last")).select(*LINE_KEY, "_last.*")


def merge_latest(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply per-key latest entries to the snapshot: ``DL`` removes, ``PT``/``UP`` replace."""
    base = distinct_lines(lines)
    entry = latest.select(
        *LINE_KEY, F.col("op").alias("_op"), *[F.col(c).alias("_e_" + c) for c in VALUE_COLUMNS]
    )
    j = base.withColumn("_base", F.lit(True)).join(entry, LINE_KEY, "full_outer")
    op = F.col("_op")
    replaced = op.isin("PT", "UP")
    kept = j.where(
        (op.isNull() & F.col("_base").isNotNull()) | replaced
    )
    return kept.select(
        *LINE_KEY,
        *[F.when(replaced, F.col("_e_" + c)).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )


def merge_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Current lines: the snapshot with the whole journal applied, latest entry per key winning."""
    return merge_latest(lines, latest_changes(changes))


def lines_as_of_time(lines: DataFrame, changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """The lines as they stood at ``moment``: only entries made by then apply."""
    return merge_line_changes(lines, changes.where(F.col("entry_ts") <= F.lit(moment)))


def validate_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Entries inconsistent when replayed per line in ``change_id`` order: updates or deletes
    of absent lines, inserts of present ones.

    A line may be edited very many times, so entries are numbered per line by a distributed
    sort, and each entry meets its predecessor through a join on (line key, number), which
    spreads one line's entries over many tasks. Only first entries consult the snapshot.
    """
    d = coded_entries(changes).select("change_id", "op", *LINE_KEY)
    ranked = positions_within_groups(d, LINE_KEY, [F.col("change_id").asc()], "_pos")
    prev = ranked.select(*LINE_KEY, (F.col("_pos") + 1).alias("_pos"), F.col("op").alias("_prev"))
    snap = lines.select(*LINE_KEY).distinct().withColumn("_in_snapshot", F.lit(True))
    firsts = ranked.where(F.col("_pos") == 1).join(snap, LINE_KEY, "left").select(
        *ranked.columns, F.col("_in_snapshot").isNotNull().alias("_present")
    )
    later = ranked.where(F.col("_pos") > 1).join(prev, [*LINE_KEY, "_pos"], "inner").select(
        *ranked.columns, (F.col("_prev") != "DL").alias("_present")
    )
    both = firsts.unionByName(later)
    problem = F.when(F.col("op").isin("UP", "DL") & ~F.col("_present"), "missing_target").when(
        (F.col("op") == "PT") & F.col("_present"), "insert_existing"
    )
    return (
        both.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("change_id", "op", *LINE_KEY, "problem")
    )


def lag_micros() -> F.Column:
    return F.unix_micros("arrival_ts") - F.unix_micros("entry_ts")


def late_line_changes(changes: DataFrame, threshold_seconds: int) -> DataFrame:
    """Entries that reached the lake more than ``threshold_seconds`` after they were made."""
    d = coded_entries(changes)
    return d.where(lag_micros() > threshold_seconds * 1_000_000).select(
        "change_id",
        "entry_ts",
        "arrival_ts",
        F.floor(lag_micros() / 1_000_000).cast("bigint").alias("lag_seconds"),
        "op",
        "user_id",
        *LINE_KEY,
    )


def line_account_history(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each trade line's over-allowance account: the snapshot as version 0,
    then one version per journal entry in ``change_id`` order."""
    snap = (
        lines.where(F.col("line_type") == "T")
        .select(*LINE_KEY, "allowance_acct", "allowance_cc")
        .distinct()
        .select(
            *LINE_KEY,
            F.lit(0).alias("version"),
            "allowance_acct",
            "allowance_cc",
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit(None).cast("string").alias("op"),
            F.lit(None).cast("string").alias("user_id"),
            F.lit(None).cast("timestamp").alias("entry_ts"),
        )
    )
    entries = coded_entries(changes).where(F.col("line_type") == "T")
    numbered = positions_within_groups(entries, LINE_KEY, [F.col("change_id").asc()], "version")
    versions = numbered.select(
        *LINE_KEY,
        "version",
        "allowance_acct",
        "allowance_cc",
        "change_id",
        "op",
        "user_id",
        "entry_ts",
    )
    return snap.unionByName(versions)


def miscoding_changes_by_user(changes: DataFrame, single_expectations: DataFrame) -> DataFrame:
    """Per journal user: trade-line inserts and updates, and those that set an account other
    than the one the segment's sale lines imply (segments implying one account only)."""
    entries = coded_entries(changes).where(
        F.col("op").isin("PT", "UP") & (F.col("line_type") == "T")
    )
    j = entries.join(single_expectations, SEGMENT_KEY, "inner")
    current = F.concat("allowance_acct", "allowance_cc")
    wrong = current.isNull() | (current != F.col("expected"))
    return j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(wrong).alias("wrong")
    )
