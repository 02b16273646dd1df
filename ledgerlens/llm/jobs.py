"""Corpus jobs by folder: each reads whole tables of ``data_dir`` and returns one row per document,
page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    conversation_trie, exact_dups, katz, language_id, mixing, near_dups, packing, periodic_runs, quality, secrets,
    token_files, url_filter, warc,
)
from ledgerlens.llm.stored import stored
from ledgerlens.llm.tokens import default_tokenizer, tokenised
from ledgerlens.llm.words import words
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import table_path

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    groups = near_dups.near_duplicates(read(spark, data_dir, "documents"), near_dups.Similarity(85))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as token files and read back: place, size and checksum per document."""
    tokens = stored(tokenised(read(spark, data_dir, "documents"), default_tokenizer(), end_id=1,
                              then=token_files.with_counts, schema=token_files.COUNTED), "tokens")
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(tokens, path)
    documents = stored(token_files.read_token_files(spark, path).select(
        "file", "file_start", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-index")
    return token_files.with_corpus_start(documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record."""
    pages = read(spark, data_dir, "pages")
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.plan_records(pages), path, warc.train_dictionary(pages))
    return warc.read_archives(spark, path, payloads=False)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; a seventh of them is held out of the training."""
    docs = read(spark, data_dir, "documents")
    part = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 7
    return katz.score(docs, part != 2).select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document in the mixed corpus."""
    docs = read(spark, data_dir, "documents")
    report = mixing.mix_report(docs)
    mixed = mixing.emit_mix(docs).select(
        F.col("doc_id").alias("id"), "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    # Rows that agree in all three are taken equally often, so they share what was emitted.
    key = ["id", "source", "size"]
    rows = report.select(*key, F.lit(1).alias("held"), F.lit(0).alias("emitted")).unionByName(
        mixed.select(*key, F.lit(0).alias("held"), F.lit(1).alias("emitted")))
    copies = rows.groupBy(*[F.col(c).alias(f"of_{c}") for c in key]).agg(
        (F.sum("emitted") / F.sum("held")).alias("times"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in key]
    return report.join(copies, same).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.round(F.col("size") * F.col("times")).cast("long").alias("taken"), "source", "rate")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    m = F.col("v.measures")
    base_failed = (m.n_words < 10) | (m.n_repeat_words * 100 > m.n_words * 20)
    return docs.select("doc_id", quality.verdict(docs["text"], docs["lang"]).alias("v")).select(
        "doc_id", m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
        m.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"), (~base_failed & F.col("v.kept")).alias("kept"),
        F.col("v.failed").alias("failed_rules"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    marked = exact_dups.mark_copies(read(spark, data_dir, "documents"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    findings = secrets.document_findings(secrets.find_spans(read(spark, data_dir, "documents")))

    def number(kind: str):
        return F.size(F.filter("marked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return findings.select(
        F.col("id").alias("doc_id"), number("assign"), number("access"), number("hex"),
        F.sha2(secrets.span_text(F.col("marked")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule or learned verdict for every page's URL."""
    judged = url_filter.filter_urls(read(spark, data_dir, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template")


def training_sequences(docs: DataFrame) -> DataFrame:
    """The documents, each with an end id, packed into training sequences."""
    pieces = tokenised(docs, default_tokenizer(), end_id=2, then=packing.in_pieces(), schema=packing.PIECE)
    return packing.sequences(packing.pack_sequences(pieces))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, as found in the sequences."""
    sequences = training_sequences(read(spark, data_dir, "documents"))
    placed = sequences.select("sequence_id", "ids", F.explode("documents").alias("piece")).select(
        "sequence_id", "ids", "piece.*")
    ids = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return placed.select(
        "doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs of words, the one that repeats most often, and digests of all
    runs and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)

    def before(a, b):
        """Order by falling length / period, compared as whole products, then by place."""
        more = b["length"] * a["period"] - a["length"] * b["period"]
        place = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, more).otherwise(place)).cast("int")

    best = F.get(F.array_sort("runs", before), F.lit(0))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(F.col("id").alias("doc_id"), "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of the training."""
    docs = read(spark, data_dir, "documents")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0

    references = language_id.learn(docs, F.when(~held_out("doc_id"), F.col("lang")))
    return language_id.predict(docs, references).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score")


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared opening of conversations, with what handling it once would save."""
    trie = conversation_trie.conversation_trie(turns, conversations)
    return conversation_trie.with_ends_digest(trie).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        "ends_sha256")
