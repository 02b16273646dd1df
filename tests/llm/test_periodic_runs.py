"""Periodic runs of words against a search of all periods and places."""

import random

from ledgerlens.llm import jobs
from ledgerlens.llm.periodic_runs import periodic_runs
from rows import WORD


def runs_of(words):
    """All runs as (start, length, period), found by trying every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inner = words[start : start + length]
            if end > start and length >= max(6, 4 * period) and not any(
                    inner[p:] == inner[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words):
    repeats = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def check(df, **columns):
    texts = {r["id"]: r["text"] for r in df.selectExpr("doc_id as id", "text").collect()}
    got = periodic_runs(df, **columns).collect()
    assert len(got) == df.count()
    for row in got:
        words = WORD.findall(texts[row["id"]] or "")
        assert [tuple(r) for r in row["runs"]] == runs_of(words)
        assert row["collapsed"] == collapsed(words)


def test_random_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += (unit * 8)[: rng.randint(0, 7 * len(unit))]
            words += [str(rng.random()) for _ in range(rng.randint(0, 3))]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_odd_rows(docs, no_docs):
    check(docs.where("length(text) < 20000 or text is null"))
    long_text = periodic_runs(docs.where("length(text) > 20000")).first()
    assert [tuple(r) for r in long_text["runs"]] == [(0, 6000, 1)] and long_text["collapsed"] == "word end"
    assert periodic_runs(no_docs).count() == 0


def test_report_names_the_run_that_repeats_most(spark):
    # 7 / 1 beats 13 / 2 and 12 / 3; of equal ones the first wins.
    text = "a b " * 6 + "a " + "x y z " * 4 + "q " * 7 + "- " + "r " * 7
    row = jobs.run_report(spark.createDataFrame([(5, text), (6, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (4, 25, 7, 1, 7000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] is not None
