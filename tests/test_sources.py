"""Table scans, versioned storage and the JDBC slicing, without a database."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.schemas import INVOICE_LINES
from ledgerlens.sources.jdbc import slice_predicates
from ledgerlens.sources.storage import VersionedTable, create_table
from ledgerlens.sources.tables import read_table


@pytest.mark.parametrize("n", [1, 3, 16])
def test_slices_cover_every_value_once(spark, n):
    values = spark.range(-40, 41).select(F.col("id").cast("int").alias("k")).union(
        spark.createDataFrame([(None,)], "k int"))
    preds = slice_predicates("k", n)
    hits = values.select(*[F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END").alias(f"s{i}") for i, p in enumerate(preds)])
    total = hits.select(sum(F.col(c) for c in hits.columns).alias("t"))
    assert {r.t for r in total.collect()} == {1}


def test_declared_schema_scan(spark, small_dir):
    df = read_table(spark, small_dir, "invoice_lines")
    assert df.schema == INVOICE_LINES


def test_versioned_table_reads_latest_committed_version(spark):
    path = tempfile.mkdtemp(prefix="ledgerlens-vt-") + "/t"
    table = VersionedTable(spark, path)
    assert table.latest_version() is None
    table.write(spark.range(3))
    table.write(spark.range(5))
    assert table.latest_version() == 1 and table.read().count() == 5
    # An uncommitted folder (no marker) is ignored by readers.
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(table.version_path(2))
    assert table.latest_version() == 1


def test_create_table_refuses_existing_path(spark):
    path = tempfile.mkdtemp(prefix="ledgerlens-ct-") + "/t"
    assert create_table(spark.range(2), path).count() == 2
    with pytest.raises(FileExistsError):
        create_table(spark.range(4), path)
    assert spark.read.parquet(path).count() == 2


def test_a_missing_column_stops_the_scan(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="ledgerlens-drift-")
    read_table(spark, small_dir, "invoice_lines").drop("allowance_acct").write.parquet(f"{folder}/invoice_lines.parquet")
    with pytest.raises(ValueError, match="allowance_acct"):
        read_table(spark, folder, "invoice_lines")
