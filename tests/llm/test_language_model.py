"""The language model against a plain one over dictionaries."""

import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import katz
from rows import ROWS, WORD, lower


def plain_model(texts, order):
    """p(word, context) of a Katz model; None stands for the unknown word."""
    runs = [["<s>"] * (order - 1) + [*WORD.findall(lower(t)), "</s>"] for t in texts]
    grams = {n: Counter(tuple(r[i - n + 1 : i + 1]) for r in runs for i in range(order - 1, len(r)))
             for n in range(1, order + 1)}

    def kept(counts):
        n = Counter(counts.values())
        d = katz.discounts(0, 0, *[n[r] for r in range(1, 7)])
        return {k: c * (d.factors[c - 1] if c <= 5 else 1) for k, c in counts.items()}

    left = {n: kept(counts) for n, counts in grams.items()}
    total = sum(grams[1].values())
    unknown = 1 - sum(left[1].values()) / (total + 1)
    room, followers = Counter(), defaultdict(list)
    for n in range(2, order + 1):
        for gram, c in grams[n].items():
            room[gram[:-1]] += c
            followers[gram[:-1]].append(gram[-1])

    def p(word, context):
        if not context:
            return left[1][word,] / (total + 1) if (word,) in left[1] else unknown
        if (*context, word) in left[len(context) + 1]:
            return left[len(context) + 1][(*context, word)] / (room[context] + katz.SPARE)
        return weight(context) * p(word, context[1:])

    @cache
    def weight(context):
        if context not in room:
            return 1
        seen = followers[context]
        return (1 - sum(p(w, context) for w in seen)) / (1 - sum(p(w, context[1:]) for w in seen))

    return p, Counter({w: c for (w,), c in grams[1].items()}), room


def walks():
    """Made-up sentences: a random walk over forty words, with some rare ones."""
    rng = np.random.default_rng(4)
    rows, word = [], 0
    for i in range(400):
        text = []
        for _ in range(25):
            word = (word * 3 + int(rng.geometric(0.4))) % 40
            text.append(f"V{word}" if rng.random() < 0.97 else f"rare{rng.integers(300)}")
        rows.append((i, " ".join(text)))
    return rows


@pytest.mark.parametrize("order,block,part", [
    (2, 3_000_000, 250_000), (2, 500, 100), (3, 3_000_000, 250_000), (3, 500, 100), (1, 500, 100), (4, 500, 100)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, block, part):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    monkeypatch.setattr(katz, "PART_GRAMS", part)
    rows = walks()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.id: r for r in katz.score(df, F.col("doc_id") % 5 != 0, order).collect()}
    p, one, room = plain_model([t for i, t in rows if i % 5], order)
    total, vocabulary = sum(one.values()), len(one)
    for i, text in rows:
        run = [*WORD.findall(lower(text)), "</s>"]
        padded = ["<s>"] * (order - 1) + run
        r = got[i]
        assert (r.training, r.n_tokens, r.train_tokens) == (i % 5 != 0, len(run), total)
        assert r.n_known == sum(w in one for w in run)
        assert r.base_score == pytest.approx(sum(math.log10((one[w] + 1) / (total + vocabulary + 1)) for w in run))
        assert r.score == pytest.approx(sum(
            math.log10(p(w, tuple(padded[j : j + order - 1]))) for j, w in enumerate(run)))
    for h in [*room, ("never seen",) * (order - 1)]:
        assert sum(p(w, h) for w in [*one, None]) == pytest.approx(1)
    held_out = [r for r in got.values() if not r.training]
    assert 0 > sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_distinct_hashes(size):
    # Low numbers differ only in the bits that hold positions while sorting.
    rng = np.random.default_rng(size)
    hashes = np.where(rng.random(size) < 0.5, rng.integers(0, 50, size), rng.integers(0, 1 << 63, size)).astype(np.uint64)
    want = np.unique(hashes, return_index=True, return_inverse=True)
    for got, expected in zip(katz.find_distinct(hashes), want):
        assert got.tolist() == expected.tolist()


def test_a_trained_model_scores_other_texts(spark, monkeypatch):
    monkeypatch.setattr(katz, "PART_GRAMS", 100)
    df = spark.createDataFrame(walks(), "doc_id long, text string")
    held_out = F.col("doc_id") % 5 == 0
    want = {r.id: r for r in katz.score(df, ~held_out).collect()}
    model, _ = katz.train(katz.text_blocks(df.where(~held_out), F.lit(True)))
    got = katz.score_others(model, df.where(held_out)).collect()
    assert len(got) == 80
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.id][2:5]
        assert (r.base_score, r.score) == pytest.approx(want[r.id][5:])


def test_odd_rows(docs, no_docs):
    for training in (F.lit(True), F.lit(False)):
        scored = katz.score(docs, training).collect()
        assert len(scored) == len(ROWS) and all(math.isfinite(r.score) for r in scored)
        assert sorted(r.n_tokens for r in scored) == sorted(len(WORD.findall(t or "")) + 1 for _, t, _ in ROWS)
    assert katz.score(no_docs, F.lit(True)).count() == 0


def test_finding_distinct_hashes_takes_little_memory():
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 1 << 18).astype(np.uint64)
    tracemalloc.start()
    katz.find_distinct(hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All hashes are distinct, so what comes back takes 20 bytes for each.
    assert peak < 32 * len(hashes)


def test_stored_texts_are_not_shuffled_again(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        scored = katz.score(spark.createDataFrame(walks(), "doc_id long, text string"), F.col("doc_id") % 5 != 0)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert scored.count() == 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the model's answers move to the blocks.
    assert plan.count("Exchange hashpartitioning") == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]
