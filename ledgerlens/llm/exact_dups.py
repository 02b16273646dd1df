"""Exact de-duplication that survives a text shared by a large part of all rows.

Copies are merged in three steps: inside each scan task, then per (digest, salt), then per digest
over the few salt winners. Every step groups by the full normalised content, so the digest only
decides where rows meet. A hot text is spread over ``SALTS`` tasks before its winners meet.

Defined cases: NULL counts as the empty text; of rows with equal texts the one with the largest
id stays, a NULL id only when no other row has the text; of repeated rows (same id, same text)
one stays; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import full_text, lower_ascii
from ledgerlens.operators.lookups import checked_broadcast

# A bit mask remembers which salts a text occurs with, so a long bounds them.
SALTS = 64


def _keyed(docs: DataFrame, id_col: str, text_col: str, normalise: Callable) -> DataFrame:
    content = normalise(full_text(docs[text_col]))
    keyed = docs.select(docs[id_col].alias("id"), content.alias("content"))
    return keyed.select(
        "id", "content",
        F.sha2("content", 256).alias("digest"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"),
    )


def text_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """One row per distinct text: digest, keep_id, group_size, and the mask of its salts."""
    salted = (
        _keyed(docs, id_col, text_col, normalise)
        .groupBy("digest", "salt", "content")
        .agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    return (
        salted.groupBy("digest", "content")
        .agg(
            F.max("id").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        )
        .drop("content")
    )


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """One row per row of ``docs``: id, digest of the text, keep_id, group_size and kept."""
    classes = text_classes(docs, id_col, text_col, normalise)
    # A class meets its members once per salt, so a hot text is no single join key.
    per_salt = classes.select(
        "digest", "keep_id", "group_size",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                           lambda i: F.getbit("salts", i) == 1)).alias("salt"),
    )
    members = _keyed(docs, id_col, text_col, normalise).drop("content")
    joined = members.join(per_salt, ["digest", "salt"])
    repeat = F.row_number().over(Window.partitionBy("digest", "salt", "id").orderBy(F.lit(0)))
    return joined.select(
        "id", "digest", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
) -> DataFrame:
    """``docs`` with one whole row per distinct text, columns unchanged.

    Texts whose digest occurs once have no copy. Only the others are compared, so most texts are not
    moved at all where the repeated digests are few enough to go to every task.
    """
    digest = F.sha2(normalise(full_text(docs[text_col])), 256)
    counted = docs.select(digest.alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    repeated = stored(counted.where("copies > 1").select("digest"), "repeated-digests")
    same = digest == repeated["digest"]
    repeated = checked_broadcast(repeated)
    several = docs.join(repeated, same, "left_semi")
    return docs.join(repeated, same, "left_anti").union(_one_per_text(several, id_col, text_col, normalise))


def _one_per_text(docs: DataFrame, id_col: str, text_col: str, normalise: Callable[[Column], Column]) -> DataFrame:
    row = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(
        row.alias("row"), docs[id_col].alias("id"),
        F.sha2(normalise(full_text(docs[text_col])), 256).alias("digest"),
    )
    winners = text_classes(docs, id_col, text_col, normalise).select(
        F.col("digest").alias("keep_digest"), "keep_id"
    )
    same = (F.col("digest") == F.col("keep_digest")) & F.col("id").eqNullSafe(F.col("keep_id"))
    repeat = F.row_number().over(Window.partitionBy("digest", "id").orderBy(F.lit(0)))
    kept = rows.join(winners, same, "left_semi").withColumn("repeat", repeat).where("repeat = 1")
    return kept.select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)])
