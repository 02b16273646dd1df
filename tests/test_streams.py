"""Streaming jobs: the final tables equal the batch results, across restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import journal
from ledgerlens.plans import jobs
from ledgerlens.settings import DEFAULT_SETTINGS
from ledgerlens.sources.tables import scan_invoice_tables
from ledgerlens.streaming import journal_stream as streams

from util import bag


def split_journal(spark, changes, parts: int) -> list[str]:
    """Write the journal as ``parts`` files in arrival order; returns them in that order."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-journal-")
    ordered = changes.repartitionByRange(parts, "arrival_ts").sortWithinPartitions("arrival_ts")
    ordered.write.mode("overwrite").parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return [f"{folder}/all/{f}" for f in files]


def feed(src: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))


def test_merge_stream_restart_and_replay(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    files = split_journal(spark, i.changes, 6)
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, files[:3])
    streams.start_merge_stream(streams.journal_stream(spark, src), state, ckpt, fold_every=3)
    # Simulate a crash after the last batch wrote its output but before it was committed.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    feed(src, files[3:])
    streams.start_merge_stream(streams.journal_stream(spark, src), state, ckpt, fold_every=3)
    got = streams.current_lines(spark, i.lines, state)
    assert os.listdir(f"{state}/folded")
    want = journal.merge_line_changes(i.lines, i.changes)
    assert bag(got.collect()) == bag(want.collect())


def counted(changes):
    return (journal.dedupe_line_changes(changes)
            .groupBy(F.date_trunc("hour", "entry_ts").alias("window_start"), "op")
            .agg(F.count(F.lit(1)).alias("changes")))


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [0, 1, 4, 2, 3]])
def test_change_counts_stream_counts_every_entry_in_any_file_order(spark, small_dir, order):
    i = scan_invoice_tables(spark, small_dir)
    files = split_journal(spark, i.changes, 5)
    for at, k in enumerate(order):  # the stream takes files by modification time
        os.utime(files[k], (1_700_000_000 + at * 60,) * 2)
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, [files[k] for k in order[:2]])
    streams.start_change_counts_stream(streams.journal_stream(spark, src), state, ckpt)
    feed(src, [files[k] for k in order[2:]])
    streams.start_change_counts_stream(streams.journal_stream(spark, src), state, ckpt)
    assert bag(streams.change_counts(spark, state).collect()) == bag(counted(i.changes).collect())


def test_stream_jobs_read_a_journal_stored_as_a_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="ledgerlens-extract-")
    for name in os.listdir(small_dir):
        if name != "line_changes.parquet":
            os.symlink(f"{small_dir}/{name}", f"{folder}/{name}")
    with pytest.raises(Exception):
        jobs.stream_change_counts(spark, folder)
    i = scan_invoice_tables(spark, small_dir)
    i.changes.repartition(3).write.parquet(f"{folder}/line_changes.parquet")
    merged = journal.merge_line_changes(i.lines, i.changes)
    assert bag(jobs.stream_change_counts(spark, folder).collect()) == bag(counted(i.changes).collect())
    assert bag(jobs.stream_merge_line_changes(spark, folder).collect()) == bag(merged.collect())
    want = A.audit_accounts(merged, i.headers, i.units, i.rules, DEFAULT_SETTINGS)
    assert bag(jobs.stream_audit_findings(spark, folder).collect()) == bag(want.collect())


def test_findings_stream_equals_audit_of_merged_lines(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    files = split_journal(spark, i.changes, 4)
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, files[:2])
    args = (i.lines, i.headers, i.units, i.rules, DEFAULT_SETTINGS, state, ckpt)
    streams.start_findings_stream(streams.journal_stream(spark, src), *args)
    feed(src, files[2:])
    streams.start_findings_stream(streams.journal_stream(spark, src), *args)
    got = streams.current_findings(spark, state)
    merged = journal.merge_line_changes(i.lines, i.changes)
    want = A.audit_accounts(merged, i.headers, i.units, i.rules, DEFAULT_SETTINGS)
    assert bag(got.collect()) == bag(want.collect())


def test_counts_are_corrected_a_bounded_number_of_times_however_many_files_wait(spark, small_dir):
    changes = scan_invoice_tables(spark, small_dir).changes
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, split_journal(spark, changes, 9))
    streams.start_change_counts_stream(streams.journal_stream(spark, src), state, ckpt)
    assert 1 < len(os.listdir(f"{state}/entries")) <= streams.BATCHES_PER_RUN
    assert bag(streams.change_counts(spark, state).collect()) == bag(counted(changes).collect())


def test_merged_entries_are_stored_in_a_bounded_number_of_batches(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, split_journal(spark, i.changes, 9))
    streams.start_merge_stream(streams.journal_stream(spark, src), state, ckpt)
    assert 1 < len(os.listdir(f"{state}/applied")) <= streams.BATCHES_PER_RUN
    want = journal.merge_line_changes(i.lines, i.changes)
    assert bag(streams.current_lines(spark, i.lines, state).collect()) == bag(want.collect())


def test_findings_are_audited_again_a_bounded_number_of_times(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    src, state, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "state-", "ckpt-"))
    feed(src, split_journal(spark, i.changes, 9))
    streams.start_findings_stream(
        streams.journal_stream(spark, src), i.lines, i.headers, i.units, i.rules, DEFAULT_SETTINGS, state, ckpt)
    assert 1 < len(os.listdir(f"{state}/findings")) <= streams.BATCHES_PER_RUN
    assert sorted(os.listdir(f"{state}/lines")) == sorted(os.listdir(f"{state}/findings"))
    merged = journal.merge_line_changes(i.lines, i.changes)
    want = A.audit_accounts(merged, i.headers, i.units, i.rules, DEFAULT_SETTINGS)
    assert bag(streams.current_findings(spark, state).collect()) == bag(want.collect())
