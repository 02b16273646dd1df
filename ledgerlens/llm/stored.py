"""Lineage cuts: intermediate tables written to the cluster's shared folder and read back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds what the JVM and a Python worker hold of the rows that pass between them."""
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs only its own tasks, and values that
    depend on how rows were dealt out (partition numbers, row ranks) stay fixed.
    """
    path = new_work_dir(df.sparkSession, name)
    with _small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` as ``stored`` does it, in buckets by ``key``, so that joins on it do not shuffle these rows again."""
    spark = df.sparkSession
    table = f"spark_catalog.default.stored_{uuid.uuid4().hex}"
    with _small_batches(spark):
        df.write.format("parquet").option("compression", "zstd").option("path", new_work_dir(spark, name)).bucketBy(
            int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
    rows = spark.table(table)
    # Only the catalogue's entry goes; the files stay where they are, and ``rows`` reads them.
    spark.sql(f"DROP TABLE {table}")
    return rows
