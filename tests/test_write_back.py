"""Merging journals into the stored lines and writing corrections back into edited lines."""

import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators import journal, stored_lines
from ledgerlens.plans import jobs
from ledgerlens.schemas import LINE_COLUMNS, LINE_KEY
from ledgerlens.sources.storage import VersionedTable
from ledgerlens.sources.tables import scan_invoice_tables

from util import bag


def test_parts_of_the_journal_merge_in_any_order(spark, odd_dir):
    i = scan_invoice_tables(spark, odd_dir)
    snapshot = stored_lines.from_snapshot(i.lines)
    parts = [i.changes.where(F.crc32(F.col("change_id").cast("string").cast("binary")) % 3 == n) for n in range(3)]
    whole = bag(journal.merge_line_changes(i.lines, i.changes).collect())
    for order in ((0, 1, 2), (2, 0, 1, 2)):
        stored = snapshot
        for n in order:
            stored = stored_lines.upsert_changes(stored, parts[n]).checkpoint()
        assert bag(stored_lines.current_lines(stored).collect()) == whole
        assert stored.agg(F.max("last_change_id")).first()[0] == i.changes.agg(F.max("change_id")).first()[0]


def test_merging_again_starts_from_the_stored_lines(spark, small_dir):
    store = tempfile.mkdtemp(prefix="merge-")
    first = bag(jobs.merge_line_changes(spark, small_dir, store_dir=store).collect())
    assert bag(jobs.merge_line_changes(spark, small_dir, store_dir=store).collect()) == first
    assert VersionedTable(spark, f"{store}/current_lines").latest_version() == 1


def stored_now(spark, store):
    return stored_lines.current_lines(VersionedTable(spark, f"{store}/current_lines").read())


def test_edits_are_never_overwritten(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    store = tempfile.mkdtemp(prefix="write-back-")
    outcomes = jobs.write_back_corrections(spark, small_dir, store_dir=store).cache()
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert counts["applied"] > 0 and counts["stale"] > 0
    assert outcomes.count() == jobs.change_set(spark, small_dir).count()
    review = spark.read.parquet(f"{store}/corrections_to_review")
    assert bag(review.collect()) == bag(outcomes.where("outcome <> 'applied'").collect())

    written = stored_now(spark, store)
    merged = journal.merge_line_changes(i.lines, i.changes)
    differing = written.exceptAll(merged).select(*LINE_KEY)
    assert bag(differing.collect()) == bag(outcomes.where("outcome = 'applied'").select(*LINE_KEY).collect())

    before = bag(written.collect())
    jobs.write_back_corrections(spark, small_dir, store_dir=store)
    assert bag(stored_now(spark, store).collect()) == before


def test_without_edits_every_correction_is_applied(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    changes = jobs.change_set(spark, small_dir)
    stored = stored_lines.from_snapshot(i.lines)
    outcomes = stored_lines.correction_outcomes(changes, i.lines, stored)
    assert outcomes.where("outcome <> 'applied'").isEmpty() and outcomes.count() == changes.count()
    repaired = stored_lines.current_lines(stored_lines.write_accounts(stored, outcomes))
    assert bag(repaired.collect()) == bag(jobs.apply_corrections(spark, small_dir).select(*LINE_COLUMNS).collect())
