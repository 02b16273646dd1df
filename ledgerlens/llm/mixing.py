"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a target number of words from its weight. The ratio of target to size is the
source's repetition rate: each document is taken floor(rate) times, plus once more with a
probability equal to the fraction that is left. The draw is a hash of the seed and the document,
so a rerun, or a task run again on another executor, takes the same copies.

Defined cases: a NULL source is a source of its own, ranked last; NULL and empty texts have size
0 and follow their source's rate; a source without words has target 0 and rate 0; repeated rows
share one draw; an empty table gives an empty mix; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import words
from ledgerlens.operators.lookups import checked_broadcast

BINS = 4096


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code point order; the mix holds ``total_share`` times
    the words of the input, and no source more than ``max_rate`` times its own."""

    weights: tuple[int, ...] = (5, 2, 1)
    total_share: float = 1.5
    max_rate: float = 2.0
    seed: int = 20


def source_targets(sized: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """source, source_size, target and rate, from rows with ``source`` and ``size``.

    Targets follow the weights, capped at ``max_rate`` times the source; what a cap cuts off is
    shared out again by weight. Sorted by the level at which each source reaches its cap, the
    shared level follows from running sums, without a loop. The work after the first sum is on
    one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    capped = ranked.select(
        "source", "source_size",
        F.get(weights, F.col("rank") % len(mix.weights)).alias("weight"),
        (F.col("source_size") * mix.max_rate).alias("cap"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) * mix.total_share
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = capped.withColumn("level", level)
    # The first source that the level does not fill sets it for all that follow.
    shared = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    target = F.coalesce(F.least("cap", F.col("weight") * shared["level"]), F.col("cap"))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def draw(document: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the seed and the document."""
    return F.pmod(F.xxhash64(F.lit(seed), document), F.lit(1 << 53)) / float(1 << 53)


def repetition_plan(sized: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The targets with ``whole``, the copies every document gets, and ``cutoff``: one more copy
    goes to documents whose draw lies below it.

    In expectation the cut-off is the fraction of the rate. Where a few long documents make up a
    source, that alone would miss the target by their size, so the cut-off is set to the step of
    1 / ``BINS`` at which the words drawn come closest to the fraction.
    """
    targets = source_targets(sized, mix).withColumn("whole", F.floor("rate").cast("int"))
    step = F.floor(draw(F.col("id"), mix.seed) * BINS) + 1
    bins = sized.groupBy("source", step.alias("step")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    wanted = (F.col("rate") - F.col("whole")) * F.col("source_size")
    steps = bins.withColumn("words", running).withColumnRenamed("source", "of_source").join(
        targets, F.col("source").eqNullSafe(F.col("of_source")))
    best = steps.groupBy("source", "source_size", "target", "rate", "whole").agg(
        F.min(F.struct(F.abs(F.col("words") - wanted).alias("miss"), "step")).alias("best"))
    cutoff = F.when(F.col("best.miss") < wanted, F.col("best.step") / F.lit(float(BINS))).otherwise(0.0)
    return best.withColumn("cutoff", cutoff).drop("best")


def _with_copies(rows: DataFrame, sized: DataFrame, mix: Mix) -> DataFrame:
    # One row per source: broadcast when their number allows, so documents need not move.
    plan = checked_broadcast(stored(repetition_plan(sized, mix), "source-mix")
                             .withColumnRenamed("source", "of_source"))
    extra = F.when(draw(F.col("id"), mix.seed) < F.col("cutoff"), 1).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "copies", F.col("whole") + extra)


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """id, source and number of words of every document, stored."""
    return stored(docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"),
        F.size(words(docs[text_col])).cast("long").alias("size")), "document-sizes")


def mix_report(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, rate and copies taken."""
    sized = document_sizes(docs, id_col, text_col, source_col)
    return _with_copies(sized, sized, mix).select(
        "id", "source", "size", "source_size", "target", "rate", "copies")


def emit_mix(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``docs``, columns unchanged, each as often as it is taken."""
    sized = document_sizes(docs, id_col, text_col, source_col)
    row = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(row.alias("row"), docs[id_col].alias("id"), docs[source_col].alias("source"))
    taken = _with_copies(rows, sized, mix).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)])
