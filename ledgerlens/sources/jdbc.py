"""Parallel extraction of the dealer tables from the operational database over JDBC.

Each table is split into ``num_partitions`` disjoint slices by a ``MOD`` predicate on an
integer column, so every slice is one concurrent query and no single task pulls a whole
table. Rows whose split column is NULL go with slice 0. Results are cast to the declared
schemas, with column names mapped from the database's to ours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class SourceTable:
    """Where one of our tables lives in the database and how to slice it."""

    name: str
    db_table: str
    split_column: str
    columns: dict[str, str] | None = None  # our name -> database column name


def slice_predicates(split_column: str, num_partitions: int) -> list[str]:
    """Disjoint WHERE clauses covering every row, NULLs in the first slice."""
    # MOD of a negative value is negative in SQL; shift it into 0..n-1.
    bucket = f"MOD(MOD({split_column}, {num_partitions}) + {num_partitions}, {num_partitions})"
    preds = [f"{bucket} = {k}" for k in range(num_partitions)]
    preds[0] = f"({preds[0]} OR {split_column} IS NULL)"
    return preds


def read_source_table(
    spark: SparkSession, url: str, source: SourceTable, num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One table read as ``num_partitions`` concurrent slices, conformed to our schema."""
    props = dict(properties or {})
    df = spark.read.jdbc(
        url, source.db_table, predicates=slice_predicates(source.split_column, num_partitions),
        properties=props,
    )
    mapping = source.columns or {}
    present = {c.lower(): c for c in df.columns}
    schema = TABLE_SCHEMAS[source.name]
    named = {f.name: mapping.get(f.name, f.name).lower() for f in schema.fields}
    if missing := [c for c in named.values() if c not in present]:
        raise ValueError(f"{source.db_table} lacks the columns {', '.join(missing)}")
    cols = [df[present[named[f.name]]].cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def extract_from_database(
    spark: SparkSession, url: str, sources: list[SourceTable], num_partitions: int = 16,
    properties: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Lines, headers and units (or any declared tables) as typed DataFrames."""
    return {s.name: read_source_table(spark, url, s, num_partitions, properties) for s in sources}
