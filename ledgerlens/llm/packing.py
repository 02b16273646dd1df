"""Packing of token sequences by harmonic classes.

A piece of a document belongs to class k when k pieces of its length, and no more, fit into one
sequence. Every sequence of a class takes exactly k of its pieces, so which sequence a piece goes
to follows from its rank in the class alone: tasks count their own pieces, the counts are summed
up, and all sequences are filled at the same time without any task seeing another's pieces.

Documents may be cut, which keeps padding small: whole sequences are cut off first, and a rest
that would leave much of its share of a sequence empty gives off a piece that fills the next
smaller share. The pieces left over when a class's last sequence stays incomplete are packed
together, largest first. They are fewer than the sum of all k, a bound that does not grow with
the corpus.

Defined cases: a document without ids has no piece; repeated rows are packed as often as they
occur; an empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.tokens import Step
from ledgerlens.operators.lookups import checked_broadcast

CAPACITY = 4096
# A rest may leave this part of its share of a sequence empty; otherwise it is cut again.
SLACK = 1 / 32
PIECE = "doc_id long, start long, length long, doc_tokens long, k int, task int, rank long, ids binary"


def cut(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """The lengths of a document's pieces, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        piece = rest if share - rest <= share * SLACK else capacity // (k + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def in_pieces(capacity: int = CAPACITY) -> Step:
    """Cuts the documents of a task into ``PIECE`` rows, each with its class and its rank among the
    class's pieces of the same task."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), Counter()
        names = [c.split()[0] for c in PIECE.split(", ")]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = []
                part = batch.slice(first, 1000)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), part.column("ids")):
                    ids, start = ids.as_py(), 0
                    for length in cut(len(ids) // 4, capacity):
                        k = capacity // length
                        rows.append((doc_id, start, length, len(ids) // 4, k, task, ranks[k],
                                     ids[4 * start : 4 * (start + length)]))
                        ranks[k] += 1
                        start += length
                if rows:
                    types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return split


def _fill_rest(capacity: int):
    """Packs the few left-over pieces, largest first, each into the fullest sequence it fits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        lengths = table.column("length").to_numpy()
        free: list[tuple[int, int]] = []
        opened, bins = 0, np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[i])
            at = bisect_left(free, (length, -1))
            if at == len(free):
                room, bins[i] = capacity, opened
                opened += 1
            else:
                room, bins[i] = free.pop(at)
            if room > length:
                insort(free, (room - length, int(bins[i])))
        placed = table.select(["task", "k", "rank"]).append_column("bin", pa.array(bins))
        yield from placed.combine_chunks().to_batches()

    return pack


def pack_sequences(cut_up: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit
    integers), sequence_id and offset. ``cut_up`` has the pieces that ``in_pieces`` made."""
    pieces = stored(cut_up, "pieces")
    per_task = pieces.groupBy("k", "task").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("k").orderBy("task")
    per_task = per_task.select(
        "k", "task", (F.sum("n").over(by_class) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy("k")) / F.col("k")).alias("bins"))
    classes = per_task.select("k", "bins").distinct()
    bases = {r["k"]: r["bins"] for r in classes.collect()}  # one row per class, at most 2 * sqrt(capacity)
    total, base_of = 0, {}
    for k in sorted(bases):
        base_of[k], total = total, total + bases[k]
    base = F.coalesce(F.element_at(F.create_map(*[F.lit(x).cast("long") for kv in base_of.items() for x in kv]),
                                   F.col("k").cast("long")), F.lit(0)) if base_of else F.lit(0)
    placed = pieces.join(checked_broadcast(stored(per_task, "piece-ranks")), ["k", "task"]).withColumn(
        "bin", F.floor((F.col("before") + F.col("rank")) / F.col("k")))
    full = placed.where("bin < bins").withColumn("sequence_id", base + F.col("bin")).drop("before", "bins", "bin")
    left = placed.where("bin >= bins").drop("before", "bins", "bin")
    rest = stored(left.select("task", "k", "rank", "length").coalesce(1).mapInArrow(
        _fill_rest(capacity), "task int, k int, rank long, bin long"), "left-over-pieces")
    rest = left.join(checked_broadcast(rest), ["task", "k", "rank"]).withColumn(
        "sequence_id", F.col("bin") + total).drop("bin")
    inside = Window.partitionBy("sequence_id").orderBy("task", "k", "rank")
    return full.unionByName(rest).withColumn(
        "offset", F.sum("length").over(inside) - F.col("length")).drop("task", "k", "rank")


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per packed sequence: sequence_id, length, ids (little-endian unsigned 32-bit
    integers) and documents (doc_id, start, offset, length, doc_tokens) in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")))
    packed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    documents = F.transform("parts", lambda p: p.dropFields("ids"))
    return packed.select("sequence_id", "length", ids.alias("ids"), documents.alias("documents"))
