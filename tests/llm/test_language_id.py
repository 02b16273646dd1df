"""Language identification: phrases against a plain search, and accuracy on texts held out."""

import os
import random

from ledgerlens.llm import jobs
from ledgerlens.llm.language_id import References, load_parser, learn, predict
from pyspark.sql import functions as F


def test_phrases_are_the_longest_known_stretches():
    rng = random.Random(3)
    reference = "".join(rng.choice("aabcd ") for _ in range(200))
    parser = load_parser(References(("x",), (reference,)))
    known = bytes(parser.symbols(reference))
    for _ in range(200):
        text = bytes(symbols := parser.symbols("".join(rng.choice("abcde ,") for _ in range(rng.randint(1, 40)))))
        at = phrases = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in known:
                size += 1
            at, phrases = at + size, phrases + 1
        assert parser.phrases([symbols])[0, 0] == phrases


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = jobs.document_languages(spark, folder)
    assert judged.count() == languages.count()
    held_out = judged.where("held_out and lang_pred <> 'und'").join(languages.where("lang is not null"), "doc_id")
    right, all_ = held_out.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert all_ > 100 and right >= 0.97 * all_
    assert judged.where("score < 0 or score > 1 or score is null").isEmpty()
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    assert judged.where(F.col("held_out") != (part == 0)).isEmpty()


def test_odd_rows(spark, docs, no_docs):
    # Made-up labels; the rows without letters and without labels teach nothing.
    label = F.when(F.col("text").startswith("the"), "en").when(F.col("doc_id") == 6, "none")
    references = learn(docs, label)
    assert references.languages == ("en",)
    got = {(r["id"], r["language"]) for r in predict(docs, references).collect()}
    assert {(5, "und"), (6, "und"), (8, "und"), (1, "en"), (11, "en"), (None, "en")} <= got
    assert predict(docs, references).count() == docs.count()
    nothing = learn(no_docs, F.lit("en"))
    assert {r["language"] for r in predict(docs, nothing).collect()} == {"und"}
    assert predict(no_docs, references).count() == 0


def test_other_scripts_and_case(spark):
    # Made-up sentences.
    texts = {"ru": "мы идём домой и поём песни о море", "el": "πάμε σπίτι και τραγουδάμε για τη θάλασσα",
             "en": "we walk home and sing songs about the sea"}
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(0, "ПЕСНИ О МОРЕ"), (1, "για τη θάλασσα"), (2, "Songs, home 12")], "doc_id long, text string")
    got = {r["id"]: r["language"] for r in predict(asked, learn(docs, F.col("lang"))).collect()}
    assert got == {0: "ru", 1: "el", 2: "en"}
