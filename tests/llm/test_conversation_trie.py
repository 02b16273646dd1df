"""The conversation trie against one built in plain Python, with shards of a few turns each."""

import random

import pytest

from ledgerlens.llm import conversation_trie, jobs
from tries import trie_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations(seed):
    """Made-up chats that share openings: a third are equal, some are long, some have no turn."""
    rng = random.Random(seed)
    long_chat = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é" * 9])) for _ in range(45)]
    chats = {}
    for conv_id in rng.sample(range(-50, 1000), 150):
        kind = rng.random()
        if kind < 0.35:
            chats[conv_id] = long_chat[:3]
        elif kind < 0.5:
            chats[conv_id] = long_chat[: rng.randint(0, 45)]
        else:
            chats[conv_id] = long_chat[: rng.randint(0, 20)] + [
                (rng.choice("ab"), rng.choice(["", "x", "yy"])) for _ in range(rng.randint(0, 4))]
    return chats


@pytest.mark.parametrize("shard_turns", [30, 400, 1_000_000])
def test_trie_equals_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    chats = conversations(shard_turns)
    rows = [(c, i or None, role, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as shard", "'x' as node", "2 as depth", "3 as ends")
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = jobs.conversation_nodes(turns, everyone).collect()
    assert sorted(map(tuple, got), key=str) == sorted(trie_rows(chats), key=str)


def test_odd_rows(spark):
    # Made-up turns: no conv_id, repeated rows, equal numbers, NULL roles and texts.
    rows = [(None, 1, "user", "lost"), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, None, None, None),
            (2, 0, "user", "hi"), (3, 4, "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = jobs.conversation_nodes(turns, turns.select("conv_id")).collect()
    hi = ("user", "hi")
    assert sorted(map(tuple, got), key=str) == sorted(trie_rows({1: [hi, hi], 2: [("", ""), hi], 3: [("", "")]}), key=str)
    assert jobs.conversation_nodes(turns.where("false"), turns.select("conv_id").where("false")).count() == 0
    alone = jobs.conversation_nodes(turns.where("false"), turns.select("conv_id").where("conv_id = 3")).collect()
    assert [tuple(r) for r in alone] == trie_rows({3: []})
