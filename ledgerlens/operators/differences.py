"""Where two extracts of the invoice lines disagree.

Two copies of a large table mostly agree, so they are not compared line by line at first. Both are
summed up by ranges of keys: a count and sums of row hashes per branch, and within it per slice of
its invoices. Only slices whose sums differ are read again and joined line by line. Each side is
summed up where it is, so little has to travel between two systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.journal import VALUE_COLUMNS
from ledgerlens.operators.lookups import checked_broadcast
from ledgerlens.schemas import INVOICE_KEY, LINE_COLUMNS, LINE_KEY

# Slices of a branch's invoices.
SLICES = 4096
RANGE = ["company", "division", "branch", "slice"]


def _sliced(lines: DataFrame, slices: int) -> DataFrame:
    return lines.select(*LINE_COLUMNS, F.pmod(F.xxhash64(*INVOICE_KEY), F.lit(slices)).alias("slice"))


def range_sums(lines: DataFrame, slices: int = SLICES) -> DataFrame:
    """Lines and two sums of row hashes for every slice of a branch, equal for equal lines in any order."""
    # Hash functions skip NULLs, so where they stand is hashed as well.
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in VALUE_COLUMNS])
    row = [nulls, *[F.col(c) for c in LINE_COLUMNS]]
    wide = "decimal(38,0)"
    return _sliced(lines, slices).groupBy(*RANGE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*row).cast(wide)).alias("first_sum"),
        F.sum(F.xxhash64(F.lit(1), *row[::-1]).cast(wide)).alias("second_sum"))


def extract_differences(source: DataFrame, lake: DataFrame, slices: int = SLICES) -> DataFrame:
    """Lines that only one extract has, or whose values differ, by line key.

    Each extract has one row per line key. ``missing`` lines are in the source only, ``extra`` ones
    in the lake only; for ``changed`` ones ``changed_columns`` names what differs.
    """
    sums = range_sums(source, slices).withColumn("_side", F.lit(1)).unionByName(
        range_sums(lake, slices).withColumn("_side", F.lit(2)))
    # Equal sums of both sides make one group of two.
    unequal = sums.groupBy(*RANGE, "n", "first_sum", "second_sum").agg(F.count(F.lit(1)).alias("_sides")).where(
        "_sides = 1").select(*RANGE).distinct()
    ranges = checked_broadcast(unequal.checkpoint(eager=True))

    def side(lines: DataFrame, name: str) -> DataFrame:
        return _sliced(lines, slices).join(ranges, RANGE, "left_semi").select(
            *LINE_KEY, F.struct(*VALUE_COLUMNS).alias(name))

    both = side(source, "source").join(side(lake, "lake"), LINE_KEY, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"lake.{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    none = F.array().cast("array<string>")
    difference = F.when(F.col("lake").isNull(), "missing").when(F.col("source").isNull(), "extra").when(
        F.size(differing) > 0, "changed")
    return both.select(*LINE_KEY, difference.alias("difference"), F.when(
        F.col("lake").isNull() | F.col("source").isNull(), none).otherwise(differing).alias("changed_columns")).where(
        "difference is not null")
