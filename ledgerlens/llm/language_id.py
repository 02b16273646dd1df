"""The language of texts, by how few phrases of labelled text they can be put together from.

For every language, excerpts of labelled texts become one reference text, and its suffix automaton
knows every stretch of letters that occurs there. A text is parsed against each reference: the
longest stretch known to it is a phrase, and the next phrase starts behind it. In its own language
a text falls into few long phrases. The number of phrases, weighed by the bits that it takes to
point into the reference and divided by the text's letters, estimates the cross entropy between
text and language; the language with the lowest estimate wins.

References are a sample, bounded per language by ``excerpts`` and ``letters``; everything is
predicted from whole texts, which are parsed in blocks of ``BLOCK`` letters, all at the same time.
The references are small enough to go along with the tasks, where each Python worker builds the
automata once.

Letters count without case; everything else, digits and marks included, only separates words.
Letters outside the ``OWN`` most frequent ones share a symbol with others of the same script, so any
number of letters fits into automata of fixed width.

Defined cases: NULL texts and texts without a letter get ``und`` and a score of 0, as do all texts
when there is nothing to learn from; ties go to the language with more labelled texts, then to the
first by name; labelled rows without letters teach nothing; repeated rows are judged one by one;
texts of any length are parsed whole; an empty table gives an empty result; other columns, the
labels of judged texts among them, play no part.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import slices
from ledgerlens.llm.words import full_text

UNKNOWN = "und"
# Letters with a symbol of their own, and symbols that the others share. 0 is the gap between words.
OWN, SHARED = 47, 16
SYMBOLS = 1 + OWN + SHARED
# Letters of a block: the parse of a longer text starts a new phrase here.
BLOCK = 1024
_FLAG = np.int32(-(1 << 31))


@dataclass(frozen=True)
class References:
    """What was learnt: languages by falling number of labelled texts, and a text for each."""

    languages: tuple[str, ...]
    texts: tuple[str, ...]


def learn(docs: DataFrame, label: Column, excerpts: int = 400, letters: int = 150, text_col: str = "text") -> References:
    """References from the rows of ``docs`` whose ``label`` is not NULL.

    Per language, about ``excerpts`` texts drawn by hash give ``letters`` characters each, from a
    place drawn by hash too. What reaches the driver is bounded by these two per language.
    """
    text = full_text(docs[text_col])
    rows = docs.select(label.alias("lang"), text.alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    rows = rows.withColumn("draw", F.xxhash64("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return References((), ())
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, excerpts / n))])
    start = F.pmod(F.shiftrightunsigned("draw", 20), F.greatest(F.length("text") - letters, F.lit(0)) + 1)
    drawn = rows.where(F.pmod("draw", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select(
        "lang", F.substring("text", (start + 1).cast("int"), F.lit(letters)).alias("excerpt"))
    found: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in drawn.distinct().collect():
        found[row["lang"]].append(row["excerpt"])
    languages = sorted((lang for lang in sizes if found[lang]), key=lambda lang: (-sizes[lang], lang))
    return References(tuple(languages), tuple("\n".join(sorted(found[lang])) for lang in languages))


def automaton(text: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``text`` (symbols) as one flat table: at state + symbol stands the next
    state. Where a stretch cannot go on, the entry is flagged and leads to where the symbol alone
    leads. States are multiples of ``SYMBOLS``; in state 0 every symbol starts a phrase."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new, p = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and symbol not in step[p]:
            step[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = step[p][symbol]
            if length[q] != length[p] + 1:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(symbol) == q:
                    step[p][symbol] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    table = np.zeros((len(step), SYMBOLS), np.int32)
    table[:, list(step[0])] = np.array(list(step[0].values())) * SYMBOLS
    table |= _FLAG
    sizes = [len(s) for s in step[1:]]
    table[np.repeat(np.arange(1, len(step)), sizes), [c for s in step[1:] for c in s]] = np.array(
        [t for s in step[1:] for t in s.values()]) * SYMBOLS
    return table.reshape(-1)


class Parser:
    """Counts the phrases of texts against every language's reference."""

    def __init__(self, references: References):
        codes = np.arange(sys.maxunicode + 1)
        letter = np.array([chr(c).isalpha() for c in codes])
        self.symbol = np.where(letter, 1 + OWN + (codes >> 7) % SHARED, 0).astype(np.uint8)
        common = Counter(c for text in references.texts for c in text.lower() if c.isalpha()).most_common(OWN)
        for i, (c, _) in enumerate(common, 1):
            for form in {c, c.upper(), c.title()}:
                if len(form) == 1:
                    self.symbol[ord(form)] = i
        texts = [self.symbols(text) for text in references.texts]
        self.tables = [automaton(text) for text in texts]
        self.bits = np.log2([len(text) + 1 for text in texts])

    def symbols(self, text: str) -> np.ndarray:
        """The letters of a text as symbols, with one gap before, between and after words."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        found = self.symbol[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
        return found[(found > 0) | (np.append(found[1:], 1) > 0) | (np.arange(len(found)) == len(found) - 1)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of every text (rows) in every language."""
        blocks = np.array([-(-len(t) // BLOCK) for t in texts])
        sizes = np.full(int(blocks.sum()), BLOCK)
        sizes[np.cumsum(blocks) - 1] = [len(t) - (n - 1) * BLOCK for t, n in zip(texts, blocks.tolist())]
        order = np.argsort(-sizes, kind="stable")  # blocks that end drop off the tail
        grid = np.zeros((len(sizes), BLOCK), np.uint8)
        grid[np.arange(BLOCK) < sizes[:, None]] = np.concatenate(texts)
        grid = np.ascontiguousarray(grid[order].T)
        running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
        counts = np.zeros((len(sizes), len(self.tables)), np.int64)
        for language, table in enumerate(self.tables):
            state, ended = np.zeros((2, len(sizes)), np.int32)
            for symbols, n in zip(grid, running.tolist()):
                step = table[state[:n] + symbols[:n]]
                ended[:n] -= step >> 31
                state[:n] = step & ~_FLAG
            counts[order, language] = ended
        return np.add.reduceat(counts, np.cumsum(blocks) - blocks)


@cache
def load_parser(references: References) -> Parser:
    """One parser per Python worker, kept between tasks."""
    return Parser(references)


def predict(docs: DataFrame, references: References, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, language and score, the winner's share when every phrase more halves
    a language's odds."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = load_parser(references)
        names = np.array([*references.languages, UNKNOWN], object)
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                winner, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                found = [parser.symbols(text) for text in texts]
                known = [i for i, symbols in enumerate(found) if symbols.any()]
                if known and parser.tables:
                    counts = parser.phrases([found[i] for i in known])
                    cost = counts * parser.bits
                    winner[known] = best = np.argmin(cost, axis=1)
                    more = (cost - cost[np.arange(len(best)), best][:, None]) / parser.bits.max()
                    score[known] = 1 / np.exp2(-more).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array(names[winner], pa.string()), pa.array(score)],
                    ["id", "language", "score"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), full_text(docs[text_col]).alias("text"))
    return rows.mapInArrow(judge, "id long, language string, score double")
