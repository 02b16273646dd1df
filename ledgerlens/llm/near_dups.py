"""Near-duplicate groups: SuperMinHash signatures, banding, exact verification and union-find.

Documents are compared by their sets of five-word shingles. Texts with equal sets are one class
from the start. A signature brings similar classes together in at least one band's bucket with a
probability that ``Similarity`` fixes, every candidate pair is checked on the full sets, and
linked classes form components.

No bucket is expanded into all its pairs. Documents with so many shingles of their own that no
link is possible leave the buckets first. Then each member is compared with the bucket's first
document, and members outside the bucket's largest component with some member of that component,
another in every bucket; as near copies mostly link to one of them, few components remain. At last
members outside a bucket's largest component are compared with all members of other components.
Pairs that are left out lie in one component already, so no link that could join two components is
lost.

Defined cases: A-Z count as lower case; a text of one to four words is a single shingle; NULL and
empty texts link with nothing; rows with the same id count as one document that has all their
texts' links; rows with a NULL id are kept and link with nothing; an empty table gives an empty
result; other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.stored import stored
from ledgerlens.llm.words import bind, full_text, lower_ascii, words
from ledgerlens.operators.lookups import checked_broadcast

SHINGLE = 5
MAX_SLOTS = 300
BROADCAST_IDS = 500_000
# Shingles that a task turns into signatures at a time, which bounds its memory.
SIGNED_AT_ONCE = 250_000
# Rounds in which documents outside a bucket's largest component meet one member of it per bucket.
PIVOT_ROUNDS = 2


@dataclass(frozen=True)
class Similarity:
    """Links have ``100 * intersection >= percent * union``. A link at exactly this similarity
    shares no bucket with probability ``miss`` at most, one above it still more rarely."""

    percent: int = 80
    miss: float = 1e-5

    @property
    def banding(self) -> tuple[int, int]:
        """Bands and rows per band: the most selective rows that ``MAX_SLOTS`` slots allow."""
        for rows in range(16, 0, -1):
            together = (self.percent / 100) ** rows
            bands = 1 if together >= 1 else math.ceil(math.log(self.miss) / math.log(1 - together))
            if bands * rows <= MAX_SLOTS:
                return bands, rows
        raise ValueError(f"{MAX_SLOTS} slots cannot find links of {self.percent} percent")


def shingles(text: Column) -> Column:
    """The set of the text's five-word shingles, as 64-bit hashes."""

    def of_words(ws: Column) -> Column:
        hashes = F.transform(ws, lambda w: F.xxhash64(w))
        starts = F.sequence(F.lit(0), F.size(ws) - SHINGLE)
        many = bind(hashes, lambda h: F.transform(
            starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(SHINGLE)])))
        return (F.when(F.size(ws) >= SHINGLE, F.array_distinct(many))
                .when(F.size(ws) > 0, F.array(F.xxhash64(F.array_join(ws, " "))))
                .otherwise(F.array().cast("array<bigint>")))

    return bind(words(lower_ascii(full_text(text))), of_words)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def superminhash(elements: np.ndarray, counts: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of consecutive sets of ``counts`` elements; ``slots`` is a prime.

    Every element visits all slots in an order of its own. On its j-th visit it offers the value
    j plus a random fraction, and a slot keeps the smallest offer. Offers of one element thus
    have different ranks, which lowers the variance against independent minima. A set is finished
    once all its slots hold less than the next rank: for long texts after one or two visits.
    The orders are arithmetic progressions modulo the prime, pairwise as random as any order.
    """
    document = np.repeat(np.arange(len(counts)), counts)
    signature = np.full(len(counts) * slots, np.iinfo(np.uint64).max, np.uint64)
    order = _mixed(elements)
    at = (order >> np.uint64(32)).astype(np.int64) % slots
    stride = (order & np.uint64(0xFFFFFFFF)).astype(np.int64) % (slots - 1) + 1
    for rank in range(slots):
        fraction = _mixed(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(32)
        np.minimum.at(signature, document * slots + at, (np.uint64(rank << 32)) | fraction)
        at = (at + stride) % slots
        highest = signature.reshape(-1, slots).max(axis=1)
        going = (highest >= np.uint64((rank + 1) << 32))[document]
        if not going.all():
            elements, document, at, stride = elements[going], document[going], at[going], stride[going]
            if not len(elements):
                break
    return signature.reshape(-1, slots)


def _prime(least: int) -> int:
    return next(n for n in range(max(3, least), 2 * least + 4) if all(n % d for d in range(2, math.isqrt(n) + 1)))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of at most 500 sets, with bounded elements unless one set has more."""
    offsets, start = batch.column("shingles").offsets.to_numpy(), 0
    while start < batch.num_rows:
        fitting = int(np.searchsorted(offsets, offsets[start] + SIGNED_AT_ONCE, "right")) - 1
        end = max(start + 1, min(fitting, start + 500))
        yield batch.slice(start, end - start)
        start = end


def signed(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, two hashes of the whole set, and one bucket key per band."""
    bands, rows = similarity.banding
    slots = _prime(bands * rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                sets = part.column("shingles")
                counts = np.diff(sets.offsets.to_numpy())
                elements = sets.flatten().to_numpy().view(np.uint64)
                signature = superminhash(elements, counts, slots)
                keys = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(counts), 0)
                for row in range(rows):
                    keys = _mixed(keys * np.uint64(31) + signature[:, row : bands * rows : rows])
                wholes = []
                for seed in (1, 2):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(elements ^ np.uint64(seed)))])
                    ends = np.cumsum(counts)
                    wholes.append(pa.array((sums[ends] - sums[ends - counts]).view(np.int64)))
                offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * bands)
                flat = pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts.astype(np.int64)), *wholes,
                     pa.ListArray.from_arrays(offsets, flat)], ["id", "n_shingles", "set_a", "set_b", "keys"])

    sets = docs.select(docs[id_col].cast("long").alias("id"), shingles(docs[text_col]).alias("shingles"))
    return sets.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _similar(one: Column, two: Column, percent: int) -> Column:
    """Whether two full shingle sets reach the similarity."""
    small, large = F.least(F.size(one), F.size(two)), F.greatest(F.size(one), F.size(two))
    common = F.size(F.array_intersect(one, two))
    return F.when(small * 100 < large * percent, False).otherwise(
        common * 100 >= (small + large - common) * percent)


def _links_of(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    linked = pairs.distinct().join(two, "b").join(one, "a").where(_similar(F.col("set_a"), F.col("set_b"), percent))
    return linked.select("a", "b")


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """id, shared and own of the candidates that can have a link at all.

    ``own`` counts the shingles that no other candidate has. They lie outside every intersection,
    so a document with many of them cannot reach the similarity with anything.
    """
    held = sets.select("id", F.explode("shingles").alias("shingle"))
    single = held.groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    own = single.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    sizes = sets.groupBy("id").agg(F.max(F.size("shingles")).alias("size"))
    counted = sizes.join(own, "id", "left").select("id", "size", F.coalesce("own", F.lit(0)).alias("own"))
    return counted.select("id", (F.col("size") - F.col("own")).alias("shared"), "own").where(
        F.col("shared") * 100 >= (F.col("shared") + F.col("own")) * percent)


def _shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (key, id, ...) of buckets with at least two documents, and the smallest id there."""
    shared = members.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return members.join(shared.where("first != last").drop("last"), "key")


def _open_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of buckets that still hold several components, with their component, the bucket's
    largest one (main) and a member of that (pivot), another in every bucket."""
    placed = buckets.where("id != first").join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    parts = placed.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("id", "key")).alias("pivot"))
    main = parts.groupBy("key").agg(
        F.max(F.struct("n", "component", "pivot")).alias("top"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return placed.join(main.select("key", F.col("top.component").alias("main"), "top.pivot"), "key")


def _links_across(open_buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of one bucket that lie in different components.

    The sets travel with the bucket's rows and are compared inside the join, so what leaves it are
    links, not pairs. Documents that share several buckets are compared only in the one with the
    least key; if one of them is first there, they have been compared already.
    """
    rest = stored(open_buckets.join(sets, "id"), "open-buckets")
    names = {"id": "a", "component": "of_a", "shared": "shared_a", "own": "own_a", "keys": "keys_a",
             "shingles": "set_a"}
    strays = rest.where("component != main").select("key", *[F.col(c).alias(n) for c, n in names.items()])
    shared = F.least("shared", "shared_a")
    apart = F.expr("of_a != component and (component = main or a < id)")
    possible = shared * 100 >= (shared + F.col("own") + F.col("own_a")) * percent
    here = F.array_min(F.array_intersect("keys_a", "keys")) == F.col("key")
    links = strays.join(rest, "key").where(
        apart & possible & here & _similar(F.col("set_a"), F.col("shingles"), percent))
    return links.select("a", F.col("id").alias("b"))


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id, the smallest id of its group."""
    rows = stored(signed(docs, similarity, id_col, text_col), "signatures")
    filled = rows.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("id").alias("first_id"), F.first("keys").alias("keys"))
    keyed = classes.select(F.explode("keys").alias("key"), F.col("first_id").alias("id"))
    met = stored(_shared_buckets(keyed).drop("first"), "met-in-buckets")
    # Ids only, so a broadcast of them is small; beyond the limit the texts move instead.
    candidates = checked_broadcast(stored(met.select("id").distinct(), "candidates"), BROADCAST_IDS)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    sets = stored(texts.join(candidates, "id", "left_semi").select("id", shingles(F.col("text")).alias("shingles")),
                  "shingle-sets")
    buckets = stored(_shared_buckets(met.join(_linkable(sets, similarity.percent), "id")), "buckets")
    pairs = buckets.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = stored(_links_of(pairs, sets, similarity.percent), "links")
    for _ in range(PIVOT_ROUNDS):
        strays = _open_buckets(buckets, components(links)).where("component != main")
        pairs = strays.select(F.col("pivot").alias("a"), F.col("id").alias("b"))
        links = links.unionByName(stored(_links_of(pairs, sets, similarity.percent), "pivot-links"))
    rest = _open_buckets(buckets, components(links)).join(
        buckets.groupBy("id").agg(F.collect_set("key").alias("keys")), "id")
    links = links.unionByName(stored(_links_across(rest, sets, similarity.percent), "more-links"))
    labels = components(links).withColumnRenamed("node", "first_id")
    groups = classes.select("set_a", "set_b", "n_shingles", "first_id").join(labels, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    same = ["set_a", "set_b", "n_shingles"]
    linked = filled.drop("keys").join(groups, same).select("id", "n_shingles", F.col("component").alias("component_id"))
    alone = rows.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.unionByName(alone)


def keep_one_per_group(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose document belongs to a group that a smaller id leads."""
    groups = near_duplicates(docs, similarity, id_col, text_col)
    dropped = stored(groups.where("id != component_id").select(F.col("id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(checked_broadcast(dropped, BROADCAST_IDS), docs[id_col] == F.col("dropped_id"), "left_anti")
