"""Binary files written and read by Spark's own file sources.

Rows of a binary column go through the text writer, which puts each value's bytes into the task's
file as they are, followed by a separator. The files therefore land in any store Spark can write
to, under its commit protocol: a task that is run again leaves no half or double file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary_files(blocks: DataFrame, path: str, separator: str, suffix: str = "") -> None:
    """One file per partition of ``blocks`` (a single binary column), its rows in order."""
    value = F.col(blocks.columns[0]).cast("string").alias("value")
    blocks.select(value).write.option("lineSep", separator).text(path)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """path and content, one row per file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(
        "path", "content")
