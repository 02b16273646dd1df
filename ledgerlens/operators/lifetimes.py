"""How long trade lines carried a wrong account while the journal ran.

Every journal entry is a step, and each line's states between its entries span a range of steps.
A trade line is wrong wherever a state of it and a state of one of its segment's sale lines overlap
and their accounts disagree. Joining the states of a segment finds these overlaps without building
the lines of any step, and overlaps that touch are joined to one stretch afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators import audit as A
from ledgerlens.operators.history import AUDITED
from ledgerlens.schemas import INVOICE_KEY, LINE_KEY, SEGMENT_KEY

# Stand for the time before the first entry and after the last one.
BEFORE, NEVER = -(1 << 63), (1 << 63) - 1

_KEY, _SEGMENT = ", ".join(LINE_KEY), ", ".join(SEGMENT_KEY)

# Builds the lines of every touched segment at every step and audits them all.
FINDING_LIFETIMES_SQL = f"""
WITH e AS (SELECT DISTINCT change_id, op, entry_ts, user_id, {_KEY}, {', '.join(AUDITED)} FROM line_changes),
v AS (SELECT DISTINCT -1 AS id, 'PT' AS op, {_KEY}, {', '.join(AUDITED)} FROM invoice_lines
      UNION ALL SELECT change_id, op, {_KEY}, {', '.join(AUDITED)} FROM e),
steps AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY {_SEGMENT} ORDER BY step) AS n,
         lead(step) OVER (PARTITION BY {_SEGMENT} ORDER BY step) AS next_step
  FROM (SELECT DISTINCT {_SEGMENT}, id AS step FROM v)),
states AS MATERIALIZED (
  SELECT * FROM (
    SELECT s.n, s.step, s.next_step, v.* FROM steps s JOIN v USING ({_SEGMENT}) WHERE v.id <= s.step
    QUALIFY row_number() OVER (PARTITION BY s.step, {', '.join('v.' + c for c in LINE_KEY)} ORDER BY v.id DESC) = 1)
  WHERE op IN ('PT', 'UP')),
hdr AS (SELECT DISTINCT {', '.join(INVOICE_KEY)} FROM invoice_headers
        WHERE status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= 20260601)),
sold AS MATERIALIZED (
  SELECT s.step, {', '.join('s.' + c for c in SEGMENT_KEY)}, r.account_prefix || substring(s.sale_cc, 2, 2) AS expected
  FROM states s JOIN units u ON s.company = u.company AND s.division = u.division AND s.stock_no = u.stock_no
  JOIN account_rules r ON r.rule_key = substring(s.sale_cc, 1, 1) || u.unit_condition
  WHERE s.line_type = 'L' AND length(s.sale_cc) > 0),
wrong AS (
  SELECT DISTINCT t.n, t.step, t.next_step, {', '.join('t.' + c for c in LINE_KEY)}
  FROM states t JOIN hdr USING ({', '.join(INVOICE_KEY)}) JOIN sold s USING (step, {_SEGMENT})
  WHERE t.line_type = 'T' AND rtrim(t.allowance_acct, ' ') <> '' AND t.allowance_acct || t.allowance_cc <> s.expected),
stretches AS (
  SELECT {_KEY}, nullif(min(step), -1) AS start_change_id, arg_max(coalesce(next_step, -1), n) AS end_id
  FROM (SELECT *, n - row_number() OVER (PARTITION BY {_KEY} ORDER BY n) AS stretch FROM wrong)
  GROUP BY {_KEY}, stretch)
SELECT {', '.join('w.' + c for c in LINE_KEY)}, start_change_id, a.entry_ts AS wrong_from, a.user_id AS started_by,
       nullif(end_id, -1) AS end_change_id, b.entry_ts AS wrong_until, b.user_id AS ended_by
FROM stretches w LEFT JOIN e a ON a.change_id = start_change_id LEFT JOIN e b ON b.change_id = end_id
"""


def _no_entry(change_id: int) -> Column:
    return F.struct(F.lit(change_id).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("entry_ts"),
                    F.lit(None).cast("string").alias("user_id"))


def line_states(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each sale and trade line, with the entries that began and ended it."""
    audited = F.col("line_type").isin("L", "T")
    given = lines.where(audited).select(*LINE_KEY, *AUDITED).distinct().select(
        "*", F.lit("PT").alias("op"), _no_entry(BEFORE).alias("begin"))
    entries = changes.where(audited).select(
        *LINE_KEY, *AUDITED, "op", F.struct("change_id", "entry_ts", "user_id").alias("begin")).distinct()
    following = F.lead("begin").over(Window.partitionBy(*LINE_KEY).orderBy("begin.change_id"))
    states = given.unionByName(entries).withColumn("end", F.coalesce(following, _no_entry(NEVER)))
    return states.where(F.col("op").isin("PT", "UP")).drop("op")


def joined_stretches(spans: DataFrame) -> DataFrame:
    """Per line, the spans from ``begin`` to ``end`` with those that overlap or touch made one."""
    in_order = Window.partitionBy(*LINE_KEY).orderBy("begin.change_id")
    reached = F.max("end.change_id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin.change_id") > reached, F.lit(True))
    numbered = spans.withColumn("apart", apart).withColumn("stretch", F.count_if("apart").over(in_order))
    return numbered.groupBy(*LINE_KEY, "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))


def finding_lifetimes(
    lines: DataFrame, changes: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame,
    cutoff_ymd: int, hot_share: float,
) -> DataFrame:
    """Per trade line, each unbroken stretch of journal entries during which its account was wrong,
    with the entries that caused and ended it; NULL where it was wrong from the start or still is."""
    states = line_states(lines, changes)
    coded = (F.col("line_type") == "T") & ~X.blank_or_null("allowance_acct")
    trades = states.where(coded).join(A.invoices_in_scope(headers, cutoff_ymd), INVOICE_KEY).select(
        *LINE_KEY, X.compose_codes("allowance_acct", "allowance_cc").alias("current_account"), "begin", "end")
    sales = A.sales_with_units(
        states.where(F.col("line_type") == "L"), units, "inner", hot_share, A.raw_sale_lines(lines))
    partners = A.expected_accounts(sales, rules, "inner").select(
        *SEGMENT_KEY, "expected_account", F.col("begin").alias("sale_begin"), F.col("end").alias("sale_end"))
    overlap = (F.col("begin.change_id") < F.col("sale_end.change_id")) & (
        F.col("sale_begin.change_id") < F.col("end.change_id"))
    wrong = A.account_mismatches(trades.join(partners, SEGMENT_KEY)).where(overlap).select(
        *LINE_KEY, F.greatest("begin", "sale_begin").alias("begin"), F.least("end", "sale_end").alias("end"))
    return joined_stretches(wrong).select(
        *LINE_KEY, F.nullif("begin.change_id", F.lit(BEFORE)).alias("start_change_id"),
        F.col("begin.entry_ts").alias("wrong_from"), F.col("begin.user_id").alias("started_by"),
        F.nullif("end.change_id", F.lit(NEVER)).alias("end_change_id"),
        F.col("end.entry_ts").alias("wrong_until"), F.col("end.user_id").alias("ended_by"))
