"""Branch totals and editing sessions kept by streams equal a full recount, in any order of arrival."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import journal
from ledgerlens.sources.tables import scan_invoice_tables
from ledgerlens.streaming import activity_stream as activity
from ledgerlens.streaming import journal_stream as streams

from test_streams import feed, split_journal
from util import bag

GAP = 1800


def sessions_of(changes):
    """Sessions counted in plain Python."""
    by_user = {}
    for r in changes.select("user_id", "company", "division", "branch", "entry_ts", "change_id", "invoice_no").distinct().collect():
        by_user.setdefault(tuple(r)[:4], []).append(tuple(r)[4:])
    found = []
    for user, entries in by_user.items():
        entries.sort()
        groups = [[entries[0]]]
        for entry in entries[1:]:
            if (entry[0] - groups[-1][-1][0]).total_seconds() > GAP:
                groups.append([])
            groups[-1].append(entry)
        found += [(*user, g[0][0], g[-1][0], len({e[1] for e in g}), len({e[2] for e in g})) for g in groups]
    return found


def consumed(start, files, order, checkpoint):
    """Runs the stream over the files in the given order, stopping once and repeating the last batch."""
    for at, k in enumerate(order):  # the stream takes files by modification time
        os.utime(files[k], (1_700_000_000 + at * 60,) * 2)
    source = tempfile.mkdtemp(prefix="source-")
    half = len(order) // 2 + 1
    feed(source, [files[k] for k in order[:half]])
    start(source)
    # The last batch wrote its output, but its commit was lost.
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    feed(source, [files[k] for k in order[half:]])
    start(source)


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 0, 2, 1]])
def test_branch_totals(spark, odd_dir, order):
    i = scan_invoice_tables(spark, odd_dir)
    state, checkpoint = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="checkpoint-")

    def start(source):
        activity.start_totals_stream(streams.journal_stream(spark, source), i.lines, state, checkpoint)

    consumed(start, split_journal(spark, i.changes, 4), order, checkpoint)
    merged = journal.merge_line_changes(i.lines, i.changes)
    assert bag(activity.current_totals(spark, state).collect()) == bag(activity.branch_totals(merged).collect())


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 0, 2, 1]])
def test_editing_sessions(spark, small_dir, order):
    i = scan_invoice_tables(spark, small_dir)
    # A fifth of the time between entries, so that many lie close together.
    start_of_all = F.unix_micros(F.lit("2026-07-01 06:00:00").cast("timestamp"))
    changes = i.changes.withColumn("entry_ts", F.timestamp_micros(
        (start_of_all + (F.unix_micros("entry_ts") - start_of_all) / 5).cast("long")))
    state, checkpoint = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="checkpoint-")

    def start(source):
        activity.start_sessions_stream(streams.journal_stream(spark, source), GAP, state, checkpoint)

    consumed(start, split_journal(spark, changes, 4), order, checkpoint)
    got = activity.current_sessions(spark, state).collect()
    assert bag(got) == bag(sessions_of(changes)) and any(r.changes > 1 for r in got)


def test_sessions_are_stored_a_bounded_number_of_times_however_many_files_wait(spark, small_dir):
    changes = scan_invoice_tables(spark, small_dir).changes
    source, state, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("source-", "state-", "checkpoint-"))
    feed(source, split_journal(spark, changes, 9))
    activity.start_sessions_stream(streams.journal_stream(spark, source), GAP, state, checkpoint)
    assert len(os.listdir(f"{state}/sessions")) <= 1 + streams.BATCHES_PER_RUN
    assert bag(activity.current_sessions(spark, state).collect()) == bag(sessions_of(changes))
