"""Scans of the dealer extracts with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """The files at ``paths`` as the table ``name``; a missing column would read as all NULL."""
    present = {c.lower() for c in spark.read.parquet(*paths).columns}
    if missing := [c for c in TABLE_SCHEMAS[name].fieldNames() if c.lower() not in present]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; fails when the files lack one of its columns."""
    return read_declared(spark, name, table_path(data_dir, name))


@dataclass
class AuditInputs:
    """The tables one audit run reads."""

    lines: DataFrame
    headers: DataFrame
    units: DataFrame
    rules: DataFrame
    routes: DataFrame | None = None
    changes: DataFrame | None = None


def scan_invoice_tables(spark: SparkSession, data_dir: str) -> AuditInputs:
    """Lines, headers, units and both rule tables of one extract folder."""
    return AuditInputs(
        lines=read_table(spark, data_dir, "invoice_lines"),
        headers=read_table(spark, data_dir, "invoice_headers"),
        units=read_table(spark, data_dir, "units"),
        rules=read_table(spark, data_dir, "account_rules"),
        routes=read_table(spark, data_dir, "routing_rules"),
        changes=read_table(spark, data_dir, "line_changes"),
    )
