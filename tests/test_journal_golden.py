"""Journal cases on made-up entries: replay order, deletes, re-inserts, late arrival, and the
findings delta that re-audits only touched segments."""

import datetime as dt

from ledgerlens.operators import analysis, journal
from ledgerlens.operators import audit as A
from ledgerlens.schemas import INVOICE_LINES, LINE_CHANGES, SEGMENT_KEY
from ledgerlens.settings import DEFAULT_SETTINGS as S

from builders import SALE, TRADE, allowance, inputs, rows
from util import bag

T0 = dt.datetime(2026, 7, 2, 8, 0, 0)


def entry(change_id, op, base, minutes, late_hours=0, **values):
    d = dict(base)
    d.update(values)
    d.update(change_id=change_id, op=op, user_id="u1",
             entry_ts=T0 + dt.timedelta(minutes=minutes),
             arrival_ts=T0 + dt.timedelta(minutes=minutes, hours=late_hours))
    return d


def frames(spark, lines, changes):
    return (spark.createDataFrame(rows(INVOICE_LINES, lines), INVOICE_LINES),
            spark.createDataFrame(rows(LINE_CHANGES, changes), LINE_CHANGES))


def key(r):
    return (r.invoice_no, r.segment, r.line_type, r.seq)


def test_latest_change_id_wins_whatever_the_arrival_order(spark):
    changes = [
        entry(3, "UP", TRADE, 30, allowance_acct="33333"),
        entry(1, "UP", TRADE, 10, late_hours=48, allowance_acct="11111"),  # arrives last
        entry(2, "DL", SALE, 20),
        entry(2, "DL", SALE, 20),  # delivered twice
    ]
    lines, ch = frames(spark, [SALE, TRADE, TRADE], changes)
    got = {key(r): r.allowance_acct for r in journal.merge_line_changes(lines, ch).collect()}
    assert got == {("0000001", 1, "T", 2): "33333"}


def test_delete_then_insert_and_point_in_time(spark):
    new = dict(TRADE, seq=100)
    changes = [
        entry(1, "DL", TRADE, 10),
        entry(2, "PT", new, 20, allowance_acct="44444"),
        entry(3, "PT", TRADE, 40, allowance_acct="55555"),
    ]
    lines, ch = frames(spark, [SALE, TRADE], changes)
    at = lambda m: {key(r): r.allowance_acct for r in journal.lines_as_of_time(lines, ch, T0 + dt.timedelta(minutes=m)).collect()}
    assert at(0) == {("0000001", 1, "L", 1): "", ("0000001", 1, "T", 2): "99999"}
    assert at(15) == {("0000001", 1, "L", 1): ""}
    assert at(25) == {("0000001", 1, "L", 1): "", ("0000001", 1, "T", 100): "44444"}
    assert at(60) == {("0000001", 1, "L", 1): "", ("0000001", 1, "T", 100): "44444",
                      ("0000001", 1, "T", 2): "55555"}


def test_replay_problems(spark):
    other = dict(TRADE, seq=7)
    changes = [
        entry(1, "PT", SALE, 1),      # insert of a present line
        entry(2, "DL", TRADE, 2),
        entry(3, "DL", TRADE, 3),     # delete of a deleted line
        entry(4, "PT", TRADE, 4),     # fine after the delete
        entry(5, "UP", other, 5),     # update of a line that never existed
        entry(6, "UP", other, 6),     # present now: the update above inserted it
    ]
    lines, ch = frames(spark, [SALE, TRADE], changes)
    got = {(r.change_id, r.problem) for r in journal.validate_line_changes(lines, ch).collect()}
    assert got == {(1, "insert_existing"), (3, "missing_target"), (5, "missing_target")}


def test_history_versions_and_late_entries(spark):
    changes = [
        entry(5, "UP", TRADE, 50, allowance_acct="55555"),
        entry(2, "UP", TRADE, 20, late_hours=3, allowance_acct="22222"),
        entry(2, "UP", TRADE, 20, late_hours=3, allowance_acct="22222"),
    ]
    lines, ch = frames(spark, [SALE, TRADE], changes)
    hist = sorted((r.version, r.allowance_acct, r.change_id)
                  for r in journal.line_account_history(lines, ch).collect())
    assert hist == [(0, "99999", None), (1, "22222", 2), (2, "55555", 5)]
    late = journal.late_line_changes(ch, 3600).collect()
    assert [(r.change_id, r.lag_seconds) for r in late] == [(2, 3 * 3600)]


def test_delta_over_touched_segments_equals_full_reaudit(spark):
    s2, t2, s3 = dict(SALE, segment=2), dict(TRADE, segment=2), dict(SALE, segment=3)
    t3 = dict(TRADE, segment=3, seq=7)
    changes = [
        entry(1, "UP", TRADE, 5, allowance_acct=allowance("201")[0], allowance_cc="201"),  # fixes segment 1
        entry(2, "PT", t3, 6),
        entry(2, "PT", t3, 6),  # delivered twice
    ]
    i = inputs(spark, lines=[SALE, TRADE, s2, t2, t2, s3])
    ch = spark.createDataFrame(rows(LINE_CHANGES, changes), LINE_CHANGES)

    def audit(lines):
        return A.audit_accounts(lines, i.headers, i.units, i.rules, S)

    before = audit(i.lines)
    full = analysis.findings_delta(before, audit(journal.merge_line_changes(i.lines, ch)))
    touched = ch.select(*SEGMENT_KEY).distinct()
    seg_lines = journal.merge_latest(i.lines.join(touched, SEGMENT_KEY, "left_semi"), journal.latest_changes(ch))
    part = analysis.findings_delta(before, audit(seg_lines), touched)
    got = part.collect()
    assert bag(got) == bag(full.collect())
    assert {(r.segment, r.change, r.current_before, r.current_after) for r in got} == {
        (1, "resolved", "99999999", None),
        (2, "persisting", "99999999", "99999999"),
        (3, "new", None, "99999999"),
    }
