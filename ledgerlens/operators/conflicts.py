"""Edits of the same invoice segment by different users within a short time.

Entries meet through time slots as long as the allowed distance: two entries that close together
lie in the same slot or in neighbouring ones. Each entry therefore looks for later ones in its own
slot and the next, and the join compares only entries of one segment and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.journal import coded_entries
from ledgerlens.schemas import LINE_KEY, SEGMENT_KEY

EDIT_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT change_id, entry_ts, user_id, company, division, branch, invoice_no, segment, line_type, seq
           FROM line_changes)
SELECT a.change_id AS first_change_id, b.change_id AS second_change_id, a.company, a.division, a.branch, a.invoice_no,
       a.segment, a.user_id AS first_user, b.user_id AS second_user,
       (epoch_us(b.entry_ts) - epoch_us(a.entry_ts)) // 1000000 AS seconds_apart,
       a.line_type = b.line_type AND a.seq = b.seq AS same_line
FROM e a JOIN e b USING (company, division, branch, invoice_no, segment)
WHERE a.user_id <> b.user_id AND (a.entry_ts, a.change_id) < (b.entry_ts, b.change_id)
  AND b.entry_ts <= a.entry_ts + INTERVAL 30 MINUTE
"""


def edit_conflicts(changes: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Pairs of entries by different users on one segment, at most ``within_seconds`` apart."""
    width = within_seconds * 1_000_000
    entries = coded_entries(changes).select("change_id", "user_id", *LINE_KEY, F.unix_micros("entry_ts").alias("at"))
    slot = F.col("at") - F.pmod("at", F.lit(width))

    def named(side: str, slots: F.Column) -> DataFrame:
        return entries.select(
            *SEGMENT_KEY, slots.alias("slot"), F.col("change_id").alias(f"{side}_change_id"),
            F.col("user_id").alias(f"{side}_user"), F.struct("line_type", "seq").alias(f"{side}_line"),
            F.col("at").alias(f"{side}_at"))

    first, second = named("first", F.explode(F.array(slot, slot + width))), named("second", slot)
    apart = F.col("second_at") - F.col("first_at")
    follows = (apart > 0) | ((apart == 0) & (F.col("second_change_id") > F.col("first_change_id")))
    pairs = first.join(second, [*SEGMENT_KEY, "slot"]).where(
        (F.col("first_user") != F.col("second_user")) & follows & (apart <= width))
    return pairs.select(
        "first_change_id", "second_change_id", *SEGMENT_KEY, "first_user", "second_user",
        F.floor(apart / 1_000_000).cast("bigint").alias("seconds_apart"),
        (F.col("first_line") == F.col("second_line")).alias("same_line"))
