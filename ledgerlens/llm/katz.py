"""Scoring texts with a Katz backoff language model trained on a part of the same corpus.

Counts of one to five are discounted by Good-Turing's estimate; what a context loses that way goes
to the words it was not seen with, in proportion to the next shorter context's model, down to the
single words. The backoff weights make every context's probabilities sum to one exactly, with all
words outside the training vocabulary together as one unknown word.

Documents are gathered in blocks of bounded size. A block sends each of its distinct n-grams once
to the n-gram's part of the model; the parts add up the counts, store them with the n-grams' hashes
and answer the blocks. From the answers the blocks sum up what each context has left; the parts add
up these sums too and store them, as the two whole numbers that make a backoff weight. Every token is
then evaluated from its block's answers, so no row per token is ever shuffled, and a frequent n-gram
costs one entry per block. Texts that came later ask the stored parts in the same way.

Words are told apart by 64 bits of hash. Longer n-grams keep as many bits as their number needs for
the chance that one is taken for another to stay under one in 16 million at any size.

Defined cases: NULL and empty texts consist of the end token; where a corpus is too small for
Good-Turing's estimate, half a count is taken off instead; contexts not seen in training use the
shorter context alone; repeated rows are scored one by one; with no training text every token is
unknown; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored, stored_by
from ledgerlens.llm.words import full_text

# Tokens of the longest n-grams.
ORDER = 3
# Counts above this are reliable and stay as they are.
RELIABLE = 5
# What every context sets aside for unseen words, in counts, so that one with reliable counts
# alone can back off too.
SPARE = 0.05
# Discounted counts are multiples of 1 / UNIT, so their sums are exact in any order.
UNIT = 1024
# Words hold no white space, so these cannot be words.
END, START = b"\n", b"\t"
# Tokens of a block (more only if one text has more), and n-grams in a part of the model. Scoring takes
# about 90 bytes for each token of a block.
BLOCK_TOKENS = 2_200_000
PART_GRAMS = 250_000
# Tokens that are evaluated at a time.
SLICE = 1 << 16
# Bits of hash for an n-gram within its part: 18 to number the part's n-grams, and 24 against mix-ups.
PART_BITS = 18 + 24

BLOCK = ("block long, ids array<long>, training array<boolean>, sizes array<long>, "
         "n_tokens long, n_words long, words binary, tokens binary")
SUMS = "order long, part long, block long, lost binary, shorter binary"
ANSWER = SUMS + ", answers binary"
SCORED = "id long, training boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Discounts:
    """What the counts of one order keep, its n-grams and tokens, and the share left for others."""

    factors: tuple[float, ...]
    grams: int
    tokens: int
    unknown: float

    def kept(self, counts: np.ndarray) -> np.ndarray:
        kept = np.array([0.0, *self.factors, 1.0])[np.minimum(counts, RELIABLE + 1)]
        kept *= counts
        return kept


def discounts(tokens: int, grams: int, *n: int) -> Discounts:
    """Good-Turing's discounts for the counts 1 to ``RELIABLE``; ``n``: n-grams by small count."""
    def rounded(shares: Iterable[float]) -> tuple[float, ...]:
        return tuple(round(f * UNIT) / UNIT for f in shares)

    factors = ()
    if all(n):
        common = (RELIABLE + 1) * n[RELIABLE] / n[0]
        if common != 1:
            factors = rounded(((r + 1) * n[r] / (r * n[r - 1]) - common) / (1 - common) for r in range(1, RELIABLE + 1))
    if not factors or not all(0 < f < 1 for f in factors):
        factors = rounded((r - 0.5) / r for r in range(1, RELIABLE + 1))
    lost = sum((1 - f) * r * n[r - 1] for r, f in enumerate(factors, 1))
    # One more token than seen keeps some probability for the unknown word in any corpus.
    return Discounts(factors, grams, tokens, (lost + 1) / (tokens + 1))


def pack(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, bytes of equal weight together."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item went when sorted by ``order``."""
    places = np.empty(len(order), np.uint32)
    places[order] = np.arange(len(order), dtype=np.uint32)
    return places


def _block(number: int, known: dict[bytes, int], texts: list[np.ndarray], docs: list[tuple]) -> pa.RecordBatch:
    """One block as a row; its words are sorted by frequency, then hash, and tokens are places among them."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    tokens = np.concatenate(texts)
    order = np.lexsort((hashes, -np.bincount(tokens)))
    tokens = _places(order)[tokens]
    values = [number, *map(list, zip(*docs)), [len(t) for t in texts], len(tokens), len(order),
              pack(np.diff(hashes[order], prepend=np.uint64(0))), pack(tokens)]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()),
             pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                      [c.split()[0] for c in BLOCK.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a task in blocks."""

    def empty() -> tuple[dict, list, list]:
        known = defaultdict()
        known.default_factory = known.__len__
        return known, [], []

    number, held = TaskContext.get().partitionId() << 32, 0
    known, texts, docs = empty()
    for batch in batches:
        text = batch.column("text").cast(pa.binary())
        about = [batch.column(c).to_pylist() for c in ("id", "training")]
        for i, doc in enumerate(zip(*about)):
            # On bytes, lower() and split() know ASCII letters and white space only.
            words = [START, *text[i].as_py().lower().split(), END]
            if texts and held + len(words) > BLOCK_TOKENS:
                yield _block(number, known, texts, docs)
                number, held = number + 1, 0
                known, texts, docs = empty()
            texts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
            docs.append(doc)
            held += len(words)
    if texts:
        yield _block(number, known, texts, docs)


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of n-grams from those of their contexts and last words."""
    mixed = context * np.uint64(0x9E3779B97F4A7C15)
    mixed += word
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _start(order: int) -> np.ndarray:
    """The hash of the n-gram of start marks alone, which is a context but never a token."""
    mark = np.array([xxhash.xxh3_64_intdigest(START)], np.uint64)
    return reduce(_longer, [mark] * order)


def _short(hashes: np.ndarray, order: int, parts: int) -> np.ndarray:
    """The hashes with no more bits than n-grams in so many parts need; the others are zero."""
    spare = 0 if order == 1 else max(0, 64 - PART_BITS - parts.bit_length())
    return hashes & np.uint64((1 << 64) - (1 << spare))


def find_distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, where each comes first, and every hash's place among them.

    Hashes are sorted with their positions in the low bits, which is much faster than sorting
    positions by hash. The few that differ only in those bits are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~low
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= low
    order = order.view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        again = np.argsort(hashes, kind="stable")
        order, hashes = order[again], hashes[again]
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    number = np.cumsum(new, dtype=np.int32)
    number -= 1
    place = np.empty(len(hashes), np.int32)
    place[order] = number
    del number
    first = order[new]
    del order
    return hashes[new], first, place


class Tokens:
    """A block's tokens, each text's start mark included: each one's document, word and n-grams.

    The context of a token is the n-gram that ends one token earlier.
    """

    def __init__(self, row: dict):
        words = np.cumsum(unpack(row["words"], np.uint64), dtype=np.uint64)
        order = np.argsort(words)
        self.words = words[order]
        self.word = _places(order)[unpack(row["tokens"], np.uint32)].astype(np.int32)
        sizes = np.array(row["sizes"])
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.training = np.array(row["training"], bool)[self.doc]
        self.starts = np.cumsum(sizes) - sizes
        self.real = np.ones(len(self.word), bool)
        self.real[self.starts] = False

    def grams(self, order: int, parts: int) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """The distinct n-grams, for longer ones a token of each, and every token's place among them."""
        if order == 1:
            return self.words, None, self.word
        return find_distinct(self._hashes(order, parts))  # which frees the hashes when they are sorted

    def _hashes(self, order: int, parts: int) -> np.ndarray:
        words = hashes = self.words[self.word]
        for n in range(2, order + 1):
            hashes = _longer(np.roll(hashes, 1), words)
            hashes[self.starts] = _start(n)
        return _short(hashes, order, parts)


def _cuts(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the model begins in sorted n-grams, and their number."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(grams, starts), len(grams))


def _asked(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """part, block, grams and counts: the distinct n-grams of each block by part of the model."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(row)
                grams, _, place = tokens.grams(order, parts)
                counts = np.bincount(place[tokens.training], minlength=len(grams)).astype(np.uint32)
                del tokens, place
                cuts = _cuts(grams, parts)
                filled = np.flatnonzero(np.diff(cuts))
                spans = [slice(cuts[i], cuts[i + 1]) for i in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array([row["block"]] * len(filled), pa.int64()),
                     pa.array([pack(np.diff(grams[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                     pa.array([pack(counts[s]) for s in spans], pa.binary())], ["part", "block", "grams", "counts"])

    return blocks.select("block", "sizes", "training", "words", "tokens").mapInArrow(
        ask, "part long, block long, grams binary, counts binary")


def _add_up(order: int, parts: int, contexts: bool):
    """Adds up the counts of one part of the model and answers each block in the order in which it asked.

    The row without a block is the model's: the n-grams seen in training, their counts, and in
    ``totals`` tokens, n-grams and n-grams by small count. An answer is twice the count, plus one
    for the one block that answers for the n-gram where distinct n-grams are summed up; ``places``,
    for n-grams that are contexts, has their places in the model, from 1.
    """

    def add_up(asked: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpack(g.as_py(), np.uint64), dtype=np.uint64) for g in asked.column("grams")]
        counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in asked.column("counts")])
        distinct, first, place = find_distinct(np.concatenate(grams))
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)
        answers = 2 * sums[place]
        answers[first] += 1
        seen = sums > 0
        ends = np.cumsum([len(g) for g in grams])[:-1]
        none = [None] * len(grams)
        at = np.split(np.cumsum(seen).astype(np.uint32)[place], ends)
        places = [pack(np.diff(p, prepend=np.uint32(0))) for p in at] if contexts else none
        words = sums[distinct != _short(_start(order), order, parts)]
        small = np.bincount(np.minimum(words, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2]
        totals = [int(words.sum()), int((words > 0).sum()), *small.tolist()]
        return pa.table({
            "part": pa.array([asked.column("part")[0].as_py()] * (len(grams) + 1), pa.int64()),
            "block": pa.array([None, *asked.column("block").to_pylist()], pa.int64()),
            "grams": pa.array([pack(np.diff(distinct[seen], prepend=np.uint64(0))), *none], pa.binary()),
            "counts": pa.array([pack(sums[seen]), *none], pa.binary()),
            "totals": pa.array([totals, *none], pa.list_(pa.int64())),
            "answers": pa.array([None, *[pack(a) for a in np.split(answers, ends)]], pa.binary()),
            "places": pa.array([None, *places], pa.binary())})

    return add_up


@dataclass(frozen=True)
class Model:
    """A trained model: by order and part ``counts`` has the n-grams' hashes and counts, and
    ``sums`` what makes their backoff weights as contexts. ``parts`` and ``kept`` are by order."""

    counts: DataFrame
    sums: DataFrame
    parts: tuple[int, ...]
    kept: tuple[Discounts, ...]


def count_grams(blocks: DataFrame, order: int, contexts: bool) -> tuple[DataFrame, int, Discounts]:
    """The stored counts of one order and the answers to the blocks, the number of parts, and the discounts."""
    grams = blocks.agg(F.sum("n_words" if order == 1 else "n_tokens")).first()[0] or 0
    parts = grams // PART_GRAMS + 1
    counted = stored(_asked(blocks, order, parts).groupBy("part").applyInArrow(
        _add_up(order, parts, contexts), "part long, block long, grams binary, counts binary, totals array<long>, "
                                         "answers binary, places binary"), f"counts-{order}")
    totals = counted.agg(*[F.sum(F.get("totals", F.lit(i))) for i in range(RELIABLE + 3)]).first()
    return counted.withColumn("order", F.lit(order).cast("long")), parts, discounts(*[n or 0 for n in totals])


def _answers(found: list[dict], order: int, column: str, dtype: type) -> np.ndarray:
    return np.concatenate([unpack(a[column], dtype) for a in found if a["order"] == order and a[column]])


def _with_answers(blocks: DataFrame, answers: DataFrame, *columns: str) -> DataFrame:
    """``blocks`` with ``found``: the answers of all parts by order and part."""
    found = answers.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("order", "part", *columns))).alias("found"))
    return blocks.join(found, "block")


def _sum_up(kept: tuple[Discounts, ...], parts: tuple[int, ...]):
    """What a block knows of its contexts, by order and part: for the n-grams that it answers for,
    the counts that the discounts take off (``lost``) and what the shorter n-grams keep
    (``shorter``), both in units; and whether a token backs off."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(row)
                grams, _, place = tokens.grams(1, parts[0])
                answers = _answers(row["found"], 1, "answers", np.int64)
                for order in range(1, len(kept)):
                    longer, first, longer_place = tokens.grams(order + 1, parts[order])
                    longer_answers = _answers(row["found"], order + 1, "answers", np.int64)
                    n, own = len(grams), (longer_answers > 1) & (longer_answers % 2 == 1) & tokens.real[first]
                    at, counts = first[own], longer_answers[own] >> 1
                    del first, own
                    context = place[at - 1]
                    lost = _units(np.bincount(context, counts - kept[order].kept(counts), n))
                    del counts
                    shorter = _units(np.bincount(context, kept[order - 1].kept(answers[place[at]] >> 1), n))
                    del at, context, answers
                    back = np.flatnonzero(tokens.real & (longer_answers < 2)[longer_place])
                    wanted = np.zeros(n, np.uint8)
                    wanted[place[back - 1]] = 1
                    del back
                    cuts = _cuts(grams, parts[order - 1])
                    mine = [a for a in row["found"] if a["order"] == order]
                    spans = [slice(cuts[a["part"]], cuts[a["part"] + 1]) for a in mine]
                    yield pa.RecordBatch.from_pydict({
                        "order": pa.array([order] * len(mine), pa.int64()),
                        "part": pa.array([a["part"] for a in mine], pa.int64()),
                        "block": pa.array([row["block"]] * len(mine), pa.int64()),
                        "places": pa.array([a["places"] for a in mine], pa.binary()),
                        **{c: pa.array([pack(v[s]) for s in spans], pa.binary()) for c, v in (
                            ("lost", lost), ("shorter", shorter), ("wanted", wanted))}})
                    del lost, shorter, wanted
                    grams, place, answers = longer, longer_place, longer_answers

    return sum_up


def _units(counts: np.ndarray) -> np.ndarray:
    return np.rint(counts * UNIT).astype(np.int64)


def _add_sums(sums: pa.Table) -> pa.Table:
    """The sums of one part's contexts, for the model and for the blocks' tokens that back off."""

    def every(column: str, dtype: type) -> list[np.ndarray]:
        return [unpack(v.as_py(), dtype) for v in sums.column(column)]

    places = [np.cumsum(p, dtype=np.int64) for p in every("places", np.uint32)]
    wanted, at, n = every("wanted", np.uint8), np.concatenate(places), len(places) + 1
    table = {"order": pa.array([sums.column("order")[0].as_py()] * n, pa.int64()),
             "part": pa.array([sums.column("part")[0].as_py()] * n, pa.int64()),
             "block": pa.array([None, *sums.column("block").to_pylist()], pa.int64())}
    for column in ("lost", "shorter"):
        # Whole numbers below 2 ** 53 stay exact as floats.
        total = np.bincount(at, np.concatenate(every(column, np.int64))).astype(np.int64)
        table[column] = pa.array([pack(total[1:]), *[pack(total[p] * w) for p, w in zip(places, wanted)]], pa.binary())
    return pa.table(table)


def train(blocks: DataFrame, order: int = ORDER) -> tuple[Model, DataFrame]:
    """The model of the blocks' training texts, and its answers to all blocks."""
    counted, parts, kept = zip(*[count_grams(blocks, n, n < order) for n in range(1, order + 1)])
    every = reduce(DataFrame.unionByName, counted)
    answers = every.where("block is not null").select("order", "part", "block", "answers", "places")
    sums = stored(_with_answers(blocks, answers, "answers", "places").mapInArrow(_sum_up(kept, parts), (
        "order long, part long, block long, places binary, lost binary, shorter binary, wanted binary"
    )).groupBy("order", "part").applyInArrow(_add_sums, SUMS), "sums")
    model = Model(every.where("block is null").select("order", "part", "grams", "counts"),
                  sums.where("block is null").drop("block"), parts, kept)
    return model, answers.drop("places").unionByName(sums.where("block is not null"), allowMissingColumns=True)


def _look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
    """One part's answers to blocks that the model was not trained with."""
    held = model.to_pylist()[0] if model.num_rows else defaultdict(lambda: None)
    known = np.cumsum(unpack(held["grams"], np.uint64), dtype=np.uint64) if held["grams"] else np.array([], np.uint64)
    # One more place, with nothing in it, is for n-grams that the model does not know.
    values = {name: np.append(unpack(held[column], np.int64) if len(known) else np.array([], np.int64), 0)
              for name, column in (("answers", "counts"), ("lost", "lost"), ("shorter", "shorter"))
              if not len(known) or held[column]}
    values["answers"] *= 2
    replies = {c: [] for c in ("lost", "shorter", "answers")}
    for packed in asked.column("grams"):
        grams = np.cumsum(unpack(packed.as_py(), np.uint64), dtype=np.uint64)
        at = np.searchsorted(known, grams)
        at[np.append(known, np.uint64(0))[at] != grams] = len(known)
        for column, reply in replies.items():
            reply.append(pack(values[column][at]) if column in values else None)
    return pa.table({**{c: asked.column(c) for c in ("order", "part", "block")},
                     **{c: pa.array(reply, pa.binary()) for c, reply in replies.items()}})


def look_up(model: Model, blocks: DataFrame) -> DataFrame:
    """The model's answers to blocks of any texts."""
    asked = reduce(DataFrame.unionByName, [
        _asked(blocks, n, parts).withColumn("order", F.lit(n).cast("long")) for n, parts in enumerate(model.parts, 1)])
    held = model.counts.join(model.sums, ["order", "part"], "left")
    return asked.groupBy("order", "part").cogroup(held.groupBy("order", "part")).applyInArrow(_look_up, ANSWER)


def _evaluate(kept: tuple[Discounts, ...], parts: tuple[int, ...]):
    """Scores the documents of blocks."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = kept[0]
        for batch in batches:
            for row in batch.to_pylist():
                tokens, docs = Tokens(row), len(row["ids"])
                words = count = _answers(row["found"], 1, "answers", np.int64) >> 1
                place = tokens.word
                p = np.where(count > 0, single.kept(count) / (single.tokens + 1), single.unknown)[place]
                under = np.full(len(p), single.tokens + 1.0)
                for order in range(2, len(kept) + 1):
                    # The first token of a block is a start mark, so its context does not matter.
                    contexts, rooms = np.roll(place, 1), count
                    del place
                    _, _, place = tokens.grams(order, parts[order - 1])
                    count = _answers(row["found"], order, "answers", np.int64) >> 1
                    shares = kept[order - 1].kept(count)
                    losses, shorters = (_answers(row["found"], order - 1, c, np.int64) for c in ("lost", "shorter"))
                    # A few tokens at a time, as each takes many numbers on the way.
                    for begin in range(0, len(p), SLICE):
                        s = slice(begin, begin + SLICE)
                        context, gram = contexts[s], place[s]
                        room = rooms[context]
                        # A context's counts sum up to its own: it has left what was taken off and set aside.
                        weight = (losses[context] / UNIT + SPARE) / (room + SPARE) * under[s] / (
                            under[s] - shorters[context] / UNIT)
                        under[s] = room + SPARE
                        p[s] = np.where(count[gram] > 0, shares[gram] / under[s], np.where(room > 0, weight, 1.0) * p[s])
                    del contexts, rooms, shares, losses, shorters
                del place, count, under
                real = tokens.real
                doc, word, p = tokens.doc[real], tokens.word[real], p[real]
                base = np.log10((words + 1) / (single.tokens + single.grams + 1))[word]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(row["ids"], pa.int64()), "training": pa.array(row["training"], pa.bool_()),
                    "n_tokens": np.bincount(doc, minlength=docs).astype(np.int64),
                    "n_known": np.bincount(doc, (words > 0)[word], docs).astype(np.int64),
                    "base_score": np.bincount(doc, base, docs), "score": np.bincount(doc, np.log10(p), docs)})

    return evaluate


def _scored(blocks: DataFrame, answers: DataFrame, model: Model) -> DataFrame:
    return _with_answers(blocks, answers, "answers", "lost", "shorter").mapInArrow(
        _evaluate(model.kept, model.parts), SCORED).select(
        "id", "training", "n_tokens", "n_known", F.lit(model.kept[0].tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def text_blocks(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in stored blocks."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       full_text(docs[text_col]).alias("text"))
    return stored_by(rows.mapInArrow(_blocks, BLOCK), "blocks", "block")


def score(docs: DataFrame, training: Column, order: int = ORDER, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per document: id, training, n_tokens, n_known, train_tokens, base_score (add-one
    unigrams) and score, both log10 probabilities of the whole text."""
    blocks = text_blocks(docs, training, id_col, text_col)
    model, answers = train(blocks, order)
    return _scored(blocks, answers, model)


def score_others(model: Model, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``score`` for documents that the model was not trained with."""
    blocks = text_blocks(docs, F.lit(False), id_col, text_col)
    return _scored(blocks, look_up(model, blocks), model)
