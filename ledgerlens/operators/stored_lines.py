"""The stored lines table: every line together with the journal entry that last changed it.

The entry's ``change_id`` makes merging an upsert that can be repeated and re-ordered: an entry
counts only if it is newer than what its line already holds. Deleted lines stay as rows without
values, so an older entry that arrives after the deletion does not bring the line back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.journal import VALUE_COLUMNS, distinct_lines, latest_changes
from ledgerlens.operators.journal_sql import MERGE_LINE_CHANGES_SQL
from ledgerlens.operators.repair_sql import REPAIR_CTE
from ledgerlens.schemas import LINE_COLUMNS, LINE_KEY, SEGMENT_KEY

WRITE_BACK_CORRECTIONS_SQL = REPAIR_CTE + f""",
now AS MATERIALIZED ({MERGE_LINE_CHANGES_SQL}),
sold_then AS (SELECT DISTINCT {', '.join(SEGMENT_KEY)}, seq, stock_no, sale_cc FROM invoice_lines WHERE line_type = 'L'),
sold_now AS (SELECT DISTINCT {', '.join(SEGMENT_KEY)}, seq, stock_no, sale_cc FROM now WHERE line_type = 'L'),
edited AS (SELECT DISTINCT {', '.join(SEGMENT_KEY)}, true AS resold
           FROM ((FROM sold_then EXCEPT FROM sold_now) UNION ALL (FROM sold_now EXCEPT FROM sold_then))),
judged AS (
  SELECT c.*, n.allowance_acct, n.allowance_cc,
         CASE WHEN n.seq IS NULL THEN 'gone'
              WHEN n.allowance_acct IS DISTINCT FROM c.old_acct OR n.allowance_cc IS DISTINCT FROM c.old_cc OR e.resold
              THEN 'stale' ELSE 'applied' END AS outcome
  FROM changes c LEFT JOIN now n USING ({', '.join(LINE_KEY)}) LEFT JOIN edited e USING ({', '.join(SEGMENT_KEY)}))
SELECT {', '.join(LINE_KEY)}, outcome, CASE WHEN outcome = 'applied' THEN new_acct ELSE allowance_acct END AS final_acct,
       CASE WHEN outcome = 'applied' THEN new_cc ELSE allowance_cc END AS final_cc
FROM judged"""


def from_snapshot(lines: DataFrame) -> DataFrame:
    """The distinct lines of an extract as a stored table that no entry has changed yet."""
    return distinct_lines(lines).select(
        "*", F.lit(None).cast("long").alias("last_change_id"), F.lit(False).alias("deleted"))


def upsert_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` with all entries of ``changes`` that are newer than their line's last one."""
    entry = latest_changes(changes).select(
        *LINE_KEY, F.col("change_id").alias("_id"), F.col("op").isin("PT", "UP").alias("_stays"),
        *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS])
    newer = F.coalesce(F.col("_id") > F.coalesce("last_change_id", F.lit(-1)), F.lit(False))

    def value(column: str) -> F.Column:
        return F.when(newer, F.when(F.col("_stays"), F.col(f"_new_{column}"))).otherwise(F.col(column)).alias(column)

    return stored.join(entry, LINE_KEY, "full_outer").select(
        *LINE_KEY, *[value(c) for c in VALUE_COLUMNS],
        F.when(newer, F.col("_id")).otherwise(F.col("last_change_id")).alias("last_change_id"),
        F.when(newer, ~F.col("_stays")).otherwise(F.col("deleted")).alias("deleted"))


def current_lines(stored: DataFrame) -> DataFrame:
    """The lines that exist, with the columns of the extract."""
    return stored.where(~F.col("deleted")).select(*LINE_COLUMNS)


def _changed_segments(before: DataFrame, after: DataFrame, segments: DataFrame) -> DataFrame:
    """Those of ``segments`` whose sale lines are no longer the same set of (seq, stock_no, sale_cc)."""
    sale = [*SEGMENT_KEY, "seq", "stock_no", "sale_cc"]

    def sales(lines: DataFrame, side: int) -> DataFrame:
        found = lines.where(F.col("line_type") == "L").select(*sale)
        return found.join(segments, SEGMENT_KEY, "left_semi").withColumn("_side", F.lit(side))

    sides = sales(before, 0).unionByName(sales(after, 1)).groupBy(*sale).agg(
        F.min("_side").alias("_low"), F.max("_side").alias("_high"))
    return sides.where("_low = _high").select(*SEGMENT_KEY).distinct()


def correction_outcomes(corrections: DataFrame, audited: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of each correction (a row of the change set) on lines edited since the audit.

    A correction is ``applied`` if its trade line still has the account that the audit saw and the
    segment still has the same sale lines; ``stale`` if either was edited, so that the correction
    may no longer hold; ``gone`` if the line was deleted. Only the corrected segments, few next to
    the lines, are compared.
    """
    current = current_lines(stored)
    segments = corrections.select(*SEGMENT_KEY).distinct()
    line = current.where(F.col("line_type") == "T").select(
        *LINE_KEY, F.col("allowance_acct").alias("_acct"), F.col("allowance_cc").alias("_cc"), F.lit(True).alias("_exists"))
    edited = _changed_segments(audited, current, segments).withColumn("_edited", F.lit(True))
    same = (F.col("_acct").eqNullSafe(F.col("old_acct")) & F.col("_cc").eqNullSafe(F.col("old_cc"))
            & F.col("_edited").isNull())
    outcome = F.when(F.col("_exists").isNull(), "gone").when(same, "applied").otherwise("stale")
    applied = F.col("outcome") == "applied"
    return corrections.join(line, LINE_KEY, "left").join(edited, SEGMENT_KEY, "left").withColumn("outcome", outcome).select(
        *LINE_KEY, "outcome", F.when(applied, F.col("new_acct")).otherwise(F.col("_acct")).alias("final_acct"),
        F.when(applied, F.col("new_cc")).otherwise(F.col("_cc")).alias("final_cc"))


def write_accounts(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``stored`` with the accounts of the applied corrections; everything else stays."""
    fixes = outcomes.where("outcome = 'applied'").select(*LINE_KEY, "final_acct", "final_cc", F.lit(True).alias("_fixed"))
    fixed = F.col("_fixed").isNotNull()
    return stored.join(fixes, LINE_KEY, "left").withColumns({
        "allowance_acct": F.when(fixed, F.col("final_acct")).otherwise(F.col("allowance_acct")),
        "allowance_cc": F.when(fixed, F.col("final_cc")).otherwise(F.col("allowance_cc")),
    }).select(*stored.columns)
