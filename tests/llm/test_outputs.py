"""Token files, packing and archives by exact round trip; URL filter by hand and by plain recursion."""

import hashlib
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlens.llm import huffman, packing, token_files, tokens, url_filter, warc
from ledgerlens.llm.stored import stored
from ledgerlens.session import new_work_dir
from rows import ROWS


@pytest.mark.parametrize("ids", [[0], [3, 3, 3], [1, 2] * 700, list(range(3000)) + [7] * 5000])
def test_huffman_round_trip(ids):
    ids = np.array(ids)
    lengths = huffman.code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    counts = np.array([1, len(ids) - 1]) if len(ids) > 1 else np.array([1])
    code = huffman.Code(lengths)
    packed, sizes, marks = code.encode(ids, counts, 64)
    assert code.decode(packed, counts, sizes, marks, 64).tolist() == ids.tolist()


@pytest.fixture(scope="module")
def encoded(docs):
    return stored(tokens.tokenised(docs, tokens.default_tokenizer(), 1), "test-tokens")


def counted(encoded):
    return stored(encoded.mapInArrow(token_files.with_counts, token_files.COUNTED), "test-counted")


def test_tokens_equal_the_tokenizer(encoded):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokens.default_tokenizer())
    want = sorted(plain.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _ in ROWS)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()) == want
    loaded = tokens.load_tokenizer(tokens.default_tokenizer())
    odd = ["it's. a.b, x.. <|endoftext|> A", "É. é, 12. ß.", "don't, 's. 'S,", "a\u0301. \u0130, K.",
           "well!!! (see) a1! ab'. ab!' x-ray's, e.g., a\u0338! U.S.A...! ### l'ab,'s"]
    for text, ids in zip(odd, loaded.encode(odd)):
        assert np.frombuffer(ids, loaded.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, encoded):
    path = new_work_dir(spark, "test-files")
    token_files.write_token_files(counted(encoded), path)
    back = stored(token_files.read_token_files(spark, path).withColumn("n_tokens", F.octet_length("ids") / 4), "back")
    got = token_files.with_corpus_start(back).orderBy("start").collect()
    want = sorted(((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in encoded.collect()))
    assert [(r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0] + [len(w[2]) // 4 for w in want])[:-1].tolist()
    empty = new_work_dir(spark, "test-files")
    token_files.write_token_files(counted(encoded.where("false")), empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_files_are_ordered_by_number(spark):
    names = [f"/x/part-{n}-a.txt" for n in ("00002", "99999", "100000")]
    rows = spark.createDataFrame([(f, 0, 5) for f in names], "file string, file_start long, n_tokens long")
    assert [r.start for r in token_files.with_corpus_start(rows).orderBy("start").collect()] == [0, 5, 10]
    got = {r.file: r.start for r in token_files.with_corpus_start(rows).collect()}
    assert [got[f] for f in names] == [0, 5, 10]


def test_words_are_forgotten_when_they_take_too_much_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    loaded = tokens.WordTokenizer(tokens.default_tokenizer())
    texts = [f"some words {n} again élan{n}" for n in range(60)]
    got = [np.frombuffer(ids, loaded.dtype).tolist() for t in texts for ids in loaded.encode([t])]
    assert got == [loaded.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert loaded.held < 4000


def test_repeated_words_are_looked_up_once():
    class Watched(dict):
        asked = 0

        def get(self, *key):
            Watched.asked += 1
            return super().get(*key)

        def __getitem__(self, key):
            Watched.asked += 1
            return super().__getitem__(key)

    loaded = tokens.WordTokenizer(tokens.default_tokenizer())
    text = "the house and the garden of the house " * 500
    want = loaded.encode([text])
    loaded.known = Watched(loaded.known)
    assert loaded.encode([text]) == want
    assert Watched.asked <= 5


def test_repeated_words_do_not_become_objects():
    loaded = tokens.WordTokenizer(tokens.default_tokenizer())
    text = "the house and the garden of the house " * 50_000
    loaded.encode([text])
    tracemalloc.start()
    try:
        encoded = loaded.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(encoded[0]) == loaded.dtype.itemsize * 8 * 50_000
    assert peak < 4 * len(text)


def test_texts_are_split_in_bounded_stretches():
    sizes = [0, 3, 0, 40, 5, 4, 1, 0, 9, 10, 2, 7, 0]
    parts = tokens.stretches(pa.array(["x" * n for n in sizes]), 10)
    assert [i for start, rows in parts for i in range(start, start + rows)] == list(range(len(sizes)))
    assert len(parts) > 4 and all(sum(sizes[start + 1 : start + rows]) <= 10 for start, rows in parts)
    assert tokens.stretches(pa.array([], pa.string())) == []


def test_special_tokens_count_only_as_they_are_spelt():
    loaded = tokens.WordTokenizer(tokens.default_tokenizer())
    texts = ["", " \n", "A <|ENDOFTEXT|>x b", "a <|endoftext|>x B", " a\x1cb\xa0c \x0b D\x85e\x00 "]
    got = [np.frombuffer(ids, loaded.dtype).tolist() for ids in loaded.encode(texts)]
    assert got == [loaded.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_id_once(spark):
    sizes = [1, 2, 63, 64, 65, 1365, 2047, 2048, 2049, 4095, 4096, 4097, 9000] * 9
    rows = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(sizes)]

    def packed(rows):
        tokens = spark.createDataFrame(rows, "doc_id long, ids binary").repartition(5)
        return packing.pack_sequences(tokens.mapInArrow(packing.in_pieces(), packing.PIECE))

    pieces = stored(packed(rows), "p")
    cover, filled = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        assert r.ids == rows[r.doc_id][1][4 * r.start : 4 * (r.start + r.length)]
        cover[r.doc_id].append((r.start, r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    for spans, limits in ((cover, dict(enumerate(sizes))), (filled, None)):
        for key, found in spans.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at == limits[key] if limits else at <= packing.CAPACITY
    assert len(filled) <= 1.04 * sum(sizes) / packing.CAPACITY + 1
    whole = packing.sequences(pieces).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(sizes)
    assert packed([]).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://b/\n", "short"), (4, "", "short"), (5, "x", None),
            (None, "http://c/", long), (6, "http://d/", "\r\n\r\nWARC/1.1\r\n")]
    rows += [(100 + i, f"http://e/{i}", f"<html>{i} {long[:40]}</html>") for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.plan_records(pages)
    path = new_work_dir(spark, "test-archives")
    dictionary = warc.train_dictionary(pages)
    assert dictionary
    warc.write_archives(records, path, dictionary)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page_id != 2
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload == (b"" if revisit else payload)


@pytest.mark.parametrize("n", [1, 5, 150])
def test_small_tables_get_a_dictionary_from_anywhere_in_their_pages(spark, n):
    # Made-up pages that have only their ends in common.
    shared = "".join(hashlib.sha256(f"footer {i}".encode()).hexdigest() for i in range(100))
    rows = [(i, f"http://a/{i}", "".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(200)) + shared)
            for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    dictionary = warc.train_dictionary(pages)
    assert 0 < len(dictionary) <= warc.DICTIONARY_BYTES
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.plan_records(pages), path, dictionary)
    assert {(r.page_id, r.payload.decode()) for r in warc.read_archives(spark, path).collect()} == {(r[0], r[2]) for r in rows}
    if n == 150:
        assert shared[2000:2100].encode() in dictionary
    assert warc.train_dictionary(pages.where("false")) == b""


def test_damaged_payloads_are_refused():
    page = b"<p>a page</p>"
    record = warc.record_bytes(1, "http://a/", page, hashlib.sha1(page).hexdigest(), None)
    whole, = warc._records(zstandard.compress(record))
    assert (whole["payload_bytes"], whole["payload"]) == (len(page), page)
    # The page is changed on purpose, its headers are not.
    with pytest.raises(ValueError, match="damaged payload"):
        list(warc._records(zstandard.compress(record.replace(b"a page", b"a pagf"))))


def test_url_filter(spark):
    rules = (url_filter.UrlRule("allow", "org", "/"), url_filter.UrlRule("block", "x.org", "/ads/"),
             url_filter.UrlRule("block", "x.org", "/t/s"))
    urls = [(1, "http://X.org/ads/1?q"), (2, "https://a.x.org/news#f"), (3, "no scheme"), (4, None),
            (5, "http://xx.org"), (6, "http://u?v://w/"), (7, "http://notorg/ads/")]
    # Most pages under /t/ are blocked by the longer rule, so the template is rejected for others.
    pages = spark.createDataFrame(urls, "page_id long, url string")
    got = {r.id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("x.org", "/ads/1", "x.org/ads/", "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow")
    assert (got[3].host, got[3].path, got[4].host, got[5].path) == ("", "", "", "")
    assert (got[5].rule, got[6].host, got[7].rule) == (None, "u", None)
    assert url_filter.filter_urls(pages.where("false"), rules).count() == 0


def test_url_templates_learn_from_labelled_pages(spark):
    rules = (url_filter.UrlRule("block", "h.net", "/ads/1"), url_filter.UrlRule("allow", "h.net", "/news/1"))
    urls = [f"http://h.net/{part}/{n}" for part in ("ads", "news") for n in range(100, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r.id]: r.verdict for r in url_filter.filter_urls(pages, rules).collect()}
    assert verdicts["http://h.net/ads/250"] == "block" and verdicts["http://h.net/news/250"] == "allow"


def test_small_labelled_branches_stay_apart(spark):
    rules = (url_filter.UrlRule("block", "h.com", "/de/"), url_filter.UrlRule("allow", "h.com", "/fr/"))
    paths = ["de/shop"] * 18 + ["fr/news"] * 15 + ["it/shop"] * 30 + [f"s{chr(97 + i % 26)}/page" for i in range(940)]
    pages = spark.createDataFrame([(i, f"http://h.com/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdicts = {paths[r.id]: r.verdict for r in url_filter.filter_urls(pages, rules).collect()}
    assert verdicts.pop("de/shop") == "block" and set(verdicts.values()) == {"allow"}


def test_templates_learn_at_any_depth(spark):
    rules = (url_filter.UrlRule("block", "h.net", "/a/b/c/d/ads/1"), url_filter.UrlRule("allow", "h.net", "/a/b/c/d/news/1"))
    urls = [f"http://h.net/a/b/c/d/{part}/{n}/x" for part in ("ads", "news") for n in range(100, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.id]: r for r in url_filter.filter_urls(pages, rules).collect()}
    ads, news = (got[f"http://h.net/a/b/c/d/{part}/250/x"] for part in ("ads", "news"))
    assert (ads.verdict, ads.template) == ("block", "/*/*/*/*/ads/*/*")
    assert (news.verdict, news.template) == ("allow", "/*/*/*/*/news/*/*")


def plain_templates(branches, tree=url_filter.Tree()):
    """The template of every (segments, labelled, blocked) branch of one host, by plain recursion."""
    found = {}

    def split(members, depth, name):
        deeper = [m for m in members if len(m[0]) > depth]
        found.update({m[0]: name for m in members if len(m[0]) == depth})
        children = {}
        for m in deeper:
            children.setdefault(m[0][depth], []).append(m)
        sums = {k: (sum(m[1] for m in c), sum(m[2] for m in c)) for k, c in children.items()}
        n, bad = (sum(v[i] for v in sums.values()) for i in (0, 1))
        merged = {}
        for k, (labelled, blocked) in sums.items():
            others = n - labelled
            apart = False
            if labelled and others:
                mean = bad / n
                error = math.sqrt(mean * (1 - mean) * (1 / labelled + 1 / others))
                apart = abs(blocked / labelled - (bad - blocked) / others) > tree.z * error
            merged.setdefault(k if apart else "*", []).extend(children[k])
        for k, c in merged.items():
            split(c, depth + 1, f"{name}/{k}")

    split(branches, 0, "")
    return found


def test_templates_equal_plain_recursion(spark):
    # Made-up paths: each section has its own share of blocked pages, some have subsections that differ.
    draw, rows = random.Random(5), {}
    for _ in range(4000):
        path = (draw.choice("abcdef"), draw.choice(["x", "y", "*"]), *draw.choice([(), ("end",), ("*", "more")]))
        share = 0.9 if path[0] in "ab" or path[:2] == ("c", "x") else 0.1
        known = draw.random() < 0.6 and path[0] != "f"
        pages, labelled, blocked = rows.get(path, (0, 0, 0))
        rows[path] = pages + 1, labelled + known, blocked + (known and draw.random() < share)
    branches = spark.createDataFrame(
        [("h", list(k), *v) for k, v in rows.items()],
        "host string, segments array<string>, pages long, labelled long, blocked long")
    got = {tuple(r.segments): r for r in url_filter.learn_templates(branches).collect()}
    want = plain_templates([(k, v[1], v[2]) for k, v in rows.items()])
    assert {k: r.template for k, r in got.items()} == want and len(set(want.values())) > 5
    total = sum(v[2] for v in rows.values()) / sum(v[1] for v in rows.values())
    for template in set(want.values()):
        members = [k for k in rows if want[k] == template]
        labelled, blocked = (sum(rows[k][i] for k in members) for i in (1, 2))
        # One host only, so its smoothed share is the corpus' share.
        assert {got[k].rejected for k in members} == {(blocked + 10 * total) / (labelled + 10) >= 0.8}
