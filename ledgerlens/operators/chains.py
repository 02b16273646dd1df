"""Chains of deals: a unit is taken in trade for a sale, sold again, and brings in the next unit.

Each unit's appearances are numbered in the order of their invoices, so a sale finds the one before
it by a join. That gives every sale at most one parent. Chains are then followed by pointer
doubling: in every round each sale takes over the ancestor of its ancestor, so a chain of a thousand
deals takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.ordering import positions_within_groups
from ledgerlens.schemas import INVOICE_KEY, SEGMENT_KEY, UNIT_KEY

SALE_KEY = [*SEGMENT_KEY, "seq"]
PLACEHOLDER = "NONSTK"

TRADE_CHAINS_SQL = """
WITH RECURSIVE moves AS (
  SELECT DISTINCT l.company, l.division, l.stock_no, (h.invoice_ymd, l.branch, l.invoice_no, l.segment) AS place,
         l.branch, l.invoice_no, l.segment, l.line_type, l.seq
  FROM invoice_lines l JOIN invoice_headers h USING (company, division, branch, invoice_no)
  WHERE h.status_code = 'I' AND h.invoice_ymd BETWEEN 10000000 AND 99999999
    AND try_strptime(h.invoice_ymd::VARCHAR, '%Y%m%d') IS NOT NULL
    AND l.line_type IN ('L', 'T') AND rtrim(l.stock_no, ' ') NOT IN ('', 'NONSTK')),
seen AS (SELECT company, division, stock_no, place, bool_or(line_type = 'T') AS traded_in
         FROM moves GROUP BY ALL),
before AS (SELECT company, division, stock_no, place,
                  lag(CASE WHEN traded_in THEN place END) OVER (PARTITION BY company, division, stock_no ORDER BY place) AS earlier
           FROM seen),
firsts AS (SELECT company, division, place AS earlier, min(seq) AS first_seq FROM moves WHERE line_type = 'L' GROUP BY ALL),
sales AS (SELECT m.*, f.earlier, f.first_seq
          FROM moves m JOIN before b USING (company, division, stock_no, place)
          LEFT JOIN firsts f ON f.company = m.company AND f.division = m.division AND f.earlier = b.earlier
          WHERE m.line_type = 'L'),
chain AS (
  SELECT company, division, branch, invoice_no, segment, seq, stock_no, branch AS origin_branch, invoice_no AS origin_invoice_no,
         segment AS origin_segment, seq AS origin_seq, 0 AS generation, place, seq AS own_seq
  FROM sales WHERE first_seq IS NULL
  UNION ALL
  SELECT s.company, s.division, s.branch, s.invoice_no, s.segment, s.seq, s.stock_no, c.origin_branch, c.origin_invoice_no,
         c.origin_segment, c.origin_seq, c.generation + 1, s.place, s.seq
  FROM sales s JOIN chain c ON s.company = c.company AND s.division = c.division AND s.earlier = c.place AND s.first_seq = c.own_seq)
SELECT company, division, branch, invoice_no, segment, seq, stock_no, origin_branch, origin_invoice_no, origin_segment, origin_seq,
       generation
FROM chain
"""


def last_ancestors(links: DataFrame) -> DataFrame:
    """``links`` (child and parent, any comparable type, no cycles) as child, origin and generation:
    the last ancestor of every child and the number of links to it."""
    reached = links.select("child", F.col("parent").alias("origin"), F.lit(1).alias("generation")).checkpoint(eager=True)
    while True:
        further = reached.select(F.col("child").alias("origin"), F.col("origin").alias("_next"), F.col("generation").alias("_more"))
        doubled = reached.join(further, "origin", "left").select(
            "child", F.coalesce("_next", "origin").alias("origin"),
            (F.col("generation") + F.coalesce("_more", F.lit(0))).alias("generation"), F.col("_next").isNotNull().alias("_moved"),
        ).checkpoint(eager=True)
        reached = doubled.drop("_moved")
        if doubled.where("_moved").isEmpty():
            return reached


def trade_chains(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every invoiced sale of a unit with the first sale of its chain and its place in it.

    A sale's parent is the first sale of the segment in which its unit was last seen before, if the
    unit was taken in trade there.
    """
    invoiced = headers.where((F.col("status_code") == "I") & X.invoice_date("invoice_ymd").isNotNull()).select(
        *INVOICE_KEY, "invoice_ymd").distinct()
    moves = lines.where(F.col("line_type").isin("L", "T") & ~F.rtrim("stock_no").isin("", PLACEHOLDER)).select(
        *SALE_KEY, "line_type", "stock_no").distinct().join(invoiced, INVOICE_KEY).checkpoint(eager=True)
    sales = moves.where("line_type = 'L'")

    order = ["invoice_ymd", "branch", "invoice_no", "segment"]
    seen = moves.groupBy(*UNIT_KEY, *order).agg(F.bool_or(F.col("line_type") == "T").alias("traded_in"))
    numbered = positions_within_groups(seen, UNIT_KEY, [F.col(c).asc() for c in order], "place")
    earlier = numbered.where("traded_in").select(
        *UNIT_KEY, (F.col("place") + 1).alias("place"), F.struct(*SEGMENT_KEY).alias("earlier"))
    firsts = sales.groupBy(*SEGMENT_KEY).agg(F.min("seq").alias("seq")).select(
        F.struct(*SEGMENT_KEY).alias("earlier"), F.struct(*SALE_KEY).alias("parent"))
    parents = numbered.join(earlier, [*UNIT_KEY, "place"]).join(firsts, "earlier").select(*SEGMENT_KEY, "stock_no", "parent")
    links = sales.join(parents, [*SEGMENT_KEY, "stock_no"]).select(F.struct(*SALE_KEY).alias("child"), "parent")

    own = F.struct(*SALE_KEY)
    chained = sales.withColumn("child", own).join(last_ancestors(links), "child", "left").withColumn(
        "origin", F.coalesce("origin", "child"))
    return chained.select(
        *SALE_KEY, "stock_no", *[F.col(f"origin.{c}").alias(f"origin_{c}") for c in ("branch", "invoice_no", "segment", "seq")],
        F.coalesce("generation", F.lit(0)).alias("generation"))
