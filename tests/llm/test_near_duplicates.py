"""Near duplicates against all pairs, signatures against their theory, and components."""

import random

import numpy as np
import pytest

from ledgerlens.llm import near_dups
from ledgerlens.llm.components import components
from rows import ROWS, WORD, lower


def sets_of(rows):
    out = {}
    for doc_id, text, *_ in rows:
        w = WORD.findall(lower(text))
        out[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    return out


def grouped(sets, percent):
    parent = {i: i for i in sets if i is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in parent:
        for b in parent:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in parent}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    # Made-up texts: chains of edits, so that many pairs lie just above and below the limit.
    rng = random.Random(5)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(14):
            words = list(words)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            rows.append((len(rows), " ".join(words)))
    sets = sets_of(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.component_id, r.n_shingles) for r in near_dups.near_duplicates(df, near_dups.Similarity(percent)).collect()}
    assert got == {i: (c, len(sets[i])) for i, c in grouped(sets, percent).items()}


def test_odd_rows(docs, no_docs):
    got = near_dups.near_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    want = grouped(sets_of(ROWS), 80)
    assert all(r.component_id == want.get(r.id) for r in got)
    kept = near_dups.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(
        i for i, *_ in ROWS if i is not None and want[i] == i)
    assert near_dups.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("size", [6, 60, 900])
def test_signatures_estimate_similarity(size):
    rng = np.random.default_rng(2)
    found = []
    for _ in range(60):
        x = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        both = np.concatenate([x[: size + size // 2], x[size // 2 :]])
        a, b = near_dups.superminhash(both, np.array([size + size // 2, 2 * size - size // 2]), 307)
        found.append((a == b).mean())
    assert np.mean(found) == pytest.approx(0.5, abs=0.03)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 400) if i % 100 != 99] + [(1000, 5), (1000, 250)]
    random.Random(1).shuffle(edges)
    df = spark.createDataFrame(edges, "a long, b long").repartition(7)
    got = {r.node: r.component for r in components(df).collect()}
    want = {i: i // 100 * 100 for i in range(400)}
    want |= {i: 0 for i in range(200, 300)} | {1000: 0}
    assert got == want
