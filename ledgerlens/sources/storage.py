"""Stored tables: create-once tables, versioned tables and run folders.

Parquet folders cannot be updated in place, and overwriting a folder that a plan still reads
destroys it. A versioned table therefore writes every new version into its own sub-folder;
Spark's commit marker (``_SUCCESS``) appears only once all files are in place, and readers
take the newest committed version. A reader sees the old version or the new one, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder, false for a file; fails when there is neither."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its commit marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def count_files(spark: SparkSession, path: str) -> int:
    """The number of files in the folder at ``path`` and in its sub-folders."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in order and cast to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def create_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write a new table at ``path`` and return it read back; fails, leaving it untouched,
    when anything already exists there."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    out = conform(df, schema) if schema is not None else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


class VersionedTable:
    """A table stored as numbered, individually committed versions under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if is_committed(self.spark, f"{self.path}/{name}"):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one below ``before``."""
        v = [n for n in self._versions() if before is None or n < before]
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Store ``df`` as the next version, replacing what readers see once it is committed.

        A stream numbers its versions itself: a repeated batch then writes its version again, and
        must not read it.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        out = conform(df, self.schema) if self.schema is not None else df
        out.write.mode("overwrite").parquet(self.version_path(version))
        return version

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))
