"""Stretches of words that repeat with a fixed period, found through a dictionary of basic factors.

A basic factor is a stretch of 1, 2, 4, ... words. Factors get names, equal ones the same: a
factor's name follows from the names of its two halves, so each length costs one sort. Where a
text repeats itself with period p, every factor of p or more words in there occurs again exactly
p words later. Neighbouring factors whose successors lie equally far ahead, within twice their
length, therefore form a progression and propose a period. Each proposal is extended in both
directions as long as the words agree, and proposals of several lengths for the same run are
merged. Factors that occur only once in a document cannot be part of a longer repetition, so
their places are left out of the following, longer lengths.

Defined cases: NULL and empty texts have no run and stay as they are, empty; texts of any length
are searched whole; repeated rows are searched one by one; an empty table gives an empty result;
other columns play no part. Words are compared exactly, upper and lower case included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import slices
from ledgerlens.llm.words import full_text

# A run has at least so many words, and repeats its period at least so many times.
MIN_WORDS = 6
MIN_TIMES = 4

RUNS = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _named(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names for places with equal keys, from 0, and how often each name occurs."""
    key = keys[0] if len(keys) == 1 else keys[0] * (int(keys[1].max(initial=0)) + 1) + keys[1]
    _, name, count = np.unique(key, return_inverse=True, return_counts=True)
    return name, count


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Progressions among factors of ``size`` words: first place, place after the last word, period.

    ``at`` has the factors' places in ascending order, ``name`` their names.
    """
    order = np.argsort(name, kind="stable")
    ahead = np.zeros(len(at), np.int64)
    same = name[order[1:]] == name[order[:-1]]
    ahead[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
    ahead[ahead > 2 * size] = 0
    breaks = np.flatnonzero((np.diff(ahead) != 0) | (np.diff(at) != 1)) + 1
    first = np.concatenate([[0], breaks])
    last = np.concatenate([breaks, [len(at)]]) - 1
    period = ahead[first]
    end = at[last] + period + size
    long_enough = (period > 0) & (end - at[first] >= np.maximum(MIN_WORDS, MIN_TIMES * period))
    return at[first][long_enough], end[long_enough], period[long_enough]


def _agreeing(words: np.ndarray, at: int, stop: int, period: int, step: int) -> int:
    """How many words in a row from ``at`` towards ``stop`` equal the word ``period`` before them."""
    done, size = 0, 16
    while left := min(size, (stop - at) * step - done):
        i = at + step * np.arange(done, done + left)
        if len(differs := np.flatnonzero(words[i] != words[i - period])):
            return done + int(differs[0])
        done, size = done + left, 2 * size
    return done


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of texts of ``sizes`` word numbers each, in a row: rows of text, start, length and
    period, by text, start and period."""
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words))
    name, count = _named(text_of, words)
    size, found = 1, set()
    while len(at):
        for start, end, period in zip(*(c.tolist() for c in _proposals(at, name, size))):
            text = text_of[start]
            low, high = int(ends[text] - sizes[text]), int(ends[text])
            start -= _agreeing(words, start + period - 1, low + period - 1, period, -1)
            end += _agreeing(words, end, high, period, 1)
            found.add((int(text), start - low, end - start, period))
        # Two neighbouring factors that both occur again make one of twice the length.
        again = np.flatnonzero(count[name] > 1)
        at, name = at[again], name[again]
        other = np.searchsorted(at, at + size)
        fits = other < len(at)
        fits[fits] = at[other[fits]] == at[fits] + size
        fits &= at + 2 * size <= ends[text_of[at]]
        at, (name, count) = at[fits], _named(name[fits], name[other[fits]])
        size *= 2
    runs = np.array(sorted(found), np.int64).reshape(-1, 4)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _searched(texts: list[str]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and the texts with each run cut down to its first period."""
    # On bytes, split() knows ASCII white space only.
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(ws) for ws in split])
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    words = np.fromiter((number[w] for ws in split for w in ws), np.int64, int(sizes.sum()))
    runs: list[list[dict]] = [[] for _ in texts]
    repeats: dict[int, np.ndarray] = {}
    for text, start, length, period in find_runs(words, sizes).tolist():
        runs[text].append({"start": start, "length": length, "period": period})
        repeats.setdefault(text, np.zeros(sizes[text], bool))[start + period : start + length] = True
    kept = [ws if i not in repeats else [ws[j] for j in np.flatnonzero(~repeats[i])] for i, ws in enumerate(split)]
    return runs, [b" ".join(ws).decode() for ws in kept]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id; runs (start and length in words, period), by start and period; and
    collapsed, the text's words joined by single spaces without those that only repeat a run's
    first period."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                runs, collapsed = _searched(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array(runs, _RUN), pa.array(collapsed)],
                    ["id", "runs", "collapsed"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), full_text(docs[text_col]).alias("text"))
    return rows.mapInArrow(search, RUNS)
