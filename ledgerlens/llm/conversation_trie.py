"""The prefix trie of conversations: which openings they share, and what handling each opening only
once would save.

Every turn becomes an id, a hash of its role and text, so texts leave the plan before anything is
sorted. Conversations are dealt into shards by ranges of their id sequences. Those with a common
opening are neighbours, and equal ones are told apart by conv_id, so however many they are, no shard
gets more than its share. A task lays its shard out as matrices of turn ids, padded where
conversations end and ``WIDTH`` turns wide, so that one long conversation does not widen the rows of
all others. It sorts the rows with a lexical sort and marks where a column changes; marks carried on
from column to column are the starts of the nodes of every depth, and sums between them give each
node's counts.

Only openings of a shard's first or last conversation can go on in another shard. A shard therefore
sees the last conversation before it and the first one after it. It counts what exists once per node
(its text, its place among its parent's children, its being a leaf) only if no shard before or after
does, so the parts of shared nodes add up.

Defined cases: turns are in order of their number, NULL first, then role, then a hash of the text;
NULL roles and texts count as empty; repeated turns stay; conversations without turns belong to the
root alone; turns without conv_id are left out; conversations and texts may have any length; without
conversations there is no node; other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import full_text
from ledgerlens.operators.lookups import lookup_join

# Turns in a row of a matrix, and in a shard on average.
WIDTH = 16
SHARD_TURNS = 200_000

COUNTS = ["n_convs", "n_children", "n_leaves", "saved"]
_PARTS = pa.schema([
    ("shard", pa.int32()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
    ("ends", pa.list_(pa.int64()))])
_PARTS_SQL = ("shard int, depth long, node binary, parent binary, conv_id long, parent_conv_id long, "
              + ", ".join(f"{c} long" for c in COUNTS) + ", ends array<long>")


@dataclass(frozen=True)
class Trie:
    """``nodes``: conv_id (the smallest member, which with the depth names a node), depth,
    parent_conv_id, n_convs, n_children, n_leaves (in the subtree), saved (characters that the
    subtree's conversations repeat) and ends, the conversations that end at the node, ascending.

    ``ends`` is NULL where that list may be long; ``long_ends`` has it, in ascending parts."""

    nodes: DataFrame
    long_ends: DataFrame


class Shard:
    """The conversations of a shard and its two neighbours, as rows of ``conv``, ``side`` (-1 for the
    neighbour before, 1 for the one after, else 0) and ``size``; turns and their lengths in a row."""

    def __init__(self, rows: pa.Table):
        turns = rows.column("turns").combine_chunks()
        self.conv, self.side = rows.column("conv_id").to_numpy(), rows.column("side").to_numpy()
        self.size = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.cumsum(self.size) - self.size
        a, b, chars = (turns.flatten().field(c).to_numpy() for c in ("a", "b", "chars"))
        self.turns, self.chars = np.stack([a, b], axis=1).view(np.uint64), chars.astype(np.int64)

    def matrix(self, rows: np.ndarray, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Turn ids of ``rows`` from turn ``left`` on, padded with 0, and where there is a turn."""
        width = min(WIDTH, int(self.size[rows].max()) - left)
        filled = np.arange(width) < (self.size[rows] - left)[:, None]
        at = np.where(filled, (self.first[rows] + left)[:, None] + np.arange(width), 0)
        return np.where(filled[:, :, None], self.turns[at], np.uint64(0)), filled

    def levels(self) -> Iterator[dict[str, np.ndarray]]:
        """The nodes of each depth, from the root down, in the order of their parents."""
        rows, node = np.arange(len(self.conv)), np.zeros(len(self.conv), np.int64)
        key = np.zeros((1, 2), np.uint64)
        yield self._level(rows, np.zeros(1, np.int64), 0, key, np.zeros(1, np.int64))
        for left in range(0, int(self.size.max()), WIDTH):
            going_on = self.size[rows] > left
            rows, node = rows[going_on], node[going_on]
            ids, filled = self.matrix(rows, left)
            columns = [c for j in range(filled.shape[1]) for c in (filled[:, j], ids[:, j, 0], ids[:, j, 1])]
            order = np.lexsort((*columns[::-1], node))
            rows, node, ids, filled = rows[order], node[order], ids[order], filled[order]
            changed = np.append(True, node[1:] != node[:-1])
            for j in range(filled.shape[1]):
                alive = filled[:, j]
                # A mark on a row that has ended passes to the next row that goes on.
                changed = np.diff(np.cumsum(changed)[alive], prepend=0) > 0
                rows, node, ids, filled = rows[alive], node[alive], ids[alive], filled[alive]
                changed[1:] |= (ids[1:, j] != ids[:-1, j]).any(axis=1)
                starts = np.flatnonzero(changed)
                key, parent = _mixed(key[node[starts]], ids[starts, j]), node[starts]
                node = np.cumsum(changed) - 1
                yield self._level(rows, starts, left + j + 1, key, parent)

    def _level(self, rows: np.ndarray, starts: np.ndarray, depth: int, key: np.ndarray,
               parent: np.ndarray) -> dict[str, np.ndarray]:
        own, side = self.side[rows] == 0, self.side[rows]
        ending = np.flatnonzero(own & (self.size[rows] == depth))
        ends_of = np.append(np.searchsorted(ending, starts), len(ending))
        ending = ending[np.lexsort((self.conv[rows[ending]], np.searchsorted(starts, ending, side="right")))]
        return {
            "key": key, "parent": parent, "own": np.add.reduceat(own.astype(np.int64), starts),
            "conv": np.minimum.reduceat(np.where(own, self.conv[rows], np.iinfo(np.int64).max), starts),
            "before": np.logical_or.reduceat(side < 0, starts), "after": np.logical_or.reduceat(side > 0, starts),
            "chars": self.chars[self.first[rows[starts]] + depth - 1] if depth else np.zeros(1, np.int64),
            "ends": self.conv[rows[ending]], "ends_of": ends_of,
        }


def _mixed(key: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Keys of nodes from their parents' keys and their last turns."""
    mixed = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + turn
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _keys(key: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """Keys as bytes, NULL where not wanted."""
    return pa.array([k.tobytes() if w else None for k, w in zip(key, wanted.tolist())], pa.binary())


def _nodes(rows: pa.Table) -> pa.Table:
    """One shard's part of every node that its own conversations belong to."""
    shard = rows.column("shard")[0].as_py()
    levels = list(Shard(rows).levels())
    for level in levels:
        once = (~level["before"]).astype(np.int64)  # counts a node that began in an earlier shard there
        level["saved"] = level["chars"] * (level["own"] - once) * (level["own"] > 0)
        level["children"], level["going_on"] = np.zeros((2, len(once)), np.int64)
    for upper, level in zip(levels[::-1][1:], levels[:0:-1]):
        here = level["own"] > 0
        np.add.at(upper["children"], level["parent"], here & ~level["before"])
        np.add.at(upper["going_on"], level["parent"], here)
    for level in levels:
        level["leaves"] = ((level["own"] > 0) & ~level["after"] & (level["going_on"] == 0)).astype(np.int64)
    for upper, level in zip(levels[::-1][1:], levels[:0:-1]):
        for total in ("leaves", "saved"):
            np.add.at(upper[total], level["parent"], level[total])
    parts, upper = [], levels[0]
    for depth, level in enumerate(levels):
        here, parent = level["own"] > 0, level["parent"]
        parent_shared = (upper["before"] | upper["after"])[parent] & (depth > 0)
        ends = pa.ListArray.from_arrays(pa.array(level["ends_of"], pa.int32()), pa.array(level["ends"]))
        part = pa.Table.from_arrays([
            pa.array(np.full(len(here), shard), pa.int32()), pa.array(np.full(len(here), depth)),
            _keys(level["key"], level["before"] | level["after"]), _keys(upper["key"][parent], parent_shared),
            pa.array(level["conv"]), pa.array(upper["conv"][parent], mask=np.full(len(here), depth == 0)),
            *[pa.array(level[c]) for c in ("own", "children", "leaves", "saved")], ends], schema=_PARTS)
        parts.append(part.filter(pa.array(here)))
        upper = level
    return pa.concat_tables(parts)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and turns (two hashes and the text's length each) of every conversation."""
    role, text = full_text(turns["role"]), full_text(turns["text"])
    turn = F.struct(turns["turn"].isNotNull().alias("numbered"), turns["turn"].alias("turn"), role.alias("role"),
                    F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.char_length(text).alias("chars"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.array_sort(F.collect_list("turn"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars"))).alias("turns"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text); ``conversations`` names conversations by
    conv_id that may have no turn."""
    sequences = stored(_sequences(turns, conversations), "turn-ids")
    shards = (sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) // SHARD_TURNS + 1
    sharded = stored(sequences.repartitionByRange(shards, "turns", "conv_id").withColumn(
        "shard", F.spark_partition_id()), "turn-shards")
    # One row per shard.
    edges = sharded.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    row = Window.orderBy("shard")
    edges = stored(edges.select("shard", F.lag("high").over(row).alias("before"), F.lead("low").over(row).alias("after")),
                   "shard-edges")
    rows = sharded.withColumn("side", F.lit(0))
    for column, side in (("before", -1), ("after", 1)):
        rows = rows.unionByName(edges.where(F.col(column).isNotNull()).select(
            F.lit(0).cast("long").alias("conv_id"), F.col(column).alias("turns"), "shard", F.lit(side).alias("side")))
    parts = stored(rows.groupBy("shard").applyInArrow(_nodes, _PARTS_SQL), "trie-parts")

    shared = stored(parts.where("node is not null").groupBy("depth", "node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS]),
        "shared-nodes")
    names = shared.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                          F.col("conv_id").alias("shared_parent"))
    single = parts.where("node is null").select("depth", "parent", "conv_id", "parent_conv_id", *COUNTS, "ends")
    several = shared.select("depth", "parent", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), *COUNTS,
                            F.lit(None).cast("array<long>").alias("ends"))
    nodes = lookup_join(single.unionByName(several), names, ["depth", "parent"]).select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), *COUNTS, "ends")
    long_ends = lookup_join(
        parts.where("node is not null and size(ends) > 0").select("depth", "node", F.col("shard").alias("part"), "ends"),
        shared.select("depth", "node", "conv_id"), ["depth", "node"], "inner").drop("node")
    return Trie(nodes, long_ends)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose parts follow each other; holds one part at a time."""
    current, running = None, None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": current[0], "depth": current[1], "digest": running.hexdigest()}])

    for batch in batches:
        for row in batch.to_pylist():
            node = row["conv_id"], row["depth"]
            if node != current:
                if current:
                    yield out()
                current, running = node, hashlib.sha256()
            else:
                running.update(b",")
            running.update(",".join(map(str, row["ends"])).encode())
    if current:
        yield out()


def with_ends_digest(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256`` instead of ``ends``: the SHA-256 of the comma-joined conv_ids."""
    key = ["conv_id", "depth"]
    hashed = stored(trie.long_ends.repartition(*key).sortWithinPartitions(*key, "part").select(*key, "ends").mapInArrow(
        _hash_lists, "conv_id long, depth long, digest string"), "end-digests")
    ends = F.coalesce(F.col("ends").cast("array<string>"), F.array().cast("array<string>"))
    return lookup_join(trie.nodes, hashed, key).withColumn(
        "ends_sha256", F.coalesce("digest", F.sha2(F.array_join(ends, ","), 256))).drop("ends", "digest")
