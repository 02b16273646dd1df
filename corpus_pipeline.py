"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the data folder, and works
on whole texts. Its result is written before the next stage reads it, so a failure repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import exact_dups, jobs, mixing, near_dups, quality
from ledgerlens.llm.stored import stored
from ledgerlens.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs, lang_col="lang")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dups.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of near duplicates."""
    return near_dups.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out until their sources have their target weights."""
    return mixing.emit_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: sequence_id, length, ids and the documents they hold."""
    return jobs.training_sequences(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
