"""Many runs in one pass equal the same runs made one after another; rule proposals; report settings."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit, history, journal, repair, rules
from ledgerlens.plans import jobs
from ledgerlens.schemas import INVOICE_KEY
from ledgerlens.settings import DEFAULT_SETTINGS, SHORT_REPORT, RunCalendar
from ledgerlens.sources.tables import scan_invoice_tables

from util import bag

WEEK = RunCalendar(dt.date(2026, 7, 2), dt.date(2026, 7, 7))
RUNS = history.weekday_runs(WEEK.first, WEEK.last, WEEK.at)
COMPARED = [*history.IDENTITY, "current_account", "expected_account"]


def audited(i, lines, run):
    settings = DEFAULT_SETTINGS.with_(as_of=run.date())
    partners = audit.audit_partners(lines, i.units, i.rules)
    return partners, audit.audit_accounts(lines, i.headers, i.units, i.rules, settings, partners)


def test_runs_are_weekdays():
    assert [r.day for r in RUNS] == [2, 3, 6, 7]
    assert all(r.hour == 16 and r.tzinfo is dt.timezone.utc for r in RUNS)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_equals_runs_made_in_turn(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    i = scan_invoice_tables(spark, data_dir)
    lines, since, found = i.lines, None, {}
    for run in RUNS:
        new = i.changes.where(F.col("entry_ts") <= F.lit(run))
        new = new if since is None else new.where(F.col("entry_ts") > F.lit(since))
        lines = journal.merge_line_changes(lines, new).checkpoint()
        partners, findings = audited(i, lines, run)
        for r in findings.select(*history.IDENTITY, "status").distinct().collect():
            found.setdefault(tuple(r), []).append(run.date())
        values = repair.correction_values(findings, audit.segment_expectations(partners))
        lines = repair.apply_corrections(lines, values).checkpoint()
        since = run
    got = jobs.findings_history(spark, data_dir, calendar=WEEK).collect()
    assert {tuple(r)[:10]: r.run_dates for r in got} == found
    assert len(got) == len(found) > 0
    assert any(len(r.run_dates) == 1 for r in got) and any(len(r.run_dates) == len(RUNS) for r in got)


@pytest.mark.parametrize("job", [jobs.findings_history, jobs.restate_findings])
def test_only_lines_that_a_run_can_report_are_merged_and_audited(spark, small_dir, monkeypatch, job):
    seen, partners = [], history._partners
    monkeypatch.setattr(history, "_partners", lambda lines, *args: seen.append(lines) or partners(lines, *args))
    job(spark, small_dir, calendar=WEEK)
    headers = scan_invoice_tables(spark, small_dir).headers
    scope = audit.invoices_in_scope(headers, audit.lookback_cutoff(WEEK.first, DEFAULT_SETTINGS.lookback_days))
    assert {r[0] for r in seen[0].select("line_type").distinct().collect()} == {"L", "T"}
    assert seen[0].join(scope, INVOICE_KEY, "left_anti").count() == 0


def test_storing_a_run_again_replaces_only_its_own_findings(spark, small_dir):
    store = tempfile.mkdtemp(prefix="history-")
    whole = bag(jobs.findings_history(spark, small_dir, calendar=WEEK, store_dir=store).collect())
    jobs.findings_history(spark, small_dir, calendar=RunCalendar(WEEK.first, WEEK.first), store_dir=store)
    assert bag(jobs.findings_history(spark, small_dir, calendar=WEEK, store_dir=store).collect()) == whole


def test_a_rerun_without_findings_leaves_none(spark, small_dir):
    store, first = tempfile.mkdtemp(prefix="history-"), RunCalendar(WEEK.first, WEEK.first)
    assert jobs.findings_history(spark, small_dir, calendar=first, store_dir=store).count() > 0
    empty = tempfile.mkdtemp(prefix="no-rows-")
    for name in ("invoice_lines", "invoice_headers", "units", "account_rules", "routing_rules", "line_changes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").where("false").write.parquet(f"{empty}/{name}.parquet")
    assert jobs.findings_history(spark, empty, calendar=first, store_dir=store).count() == 0


def test_digests_leave_out_columns_that_findings_lack(spark, small_dir):
    digest = jobs.auditor_digests(spark, small_dir, SHORT_REPORT).first().html_body
    head, row = digest.split("</thead>")[0], digest.split("<tbody>")[1].split("</tr>")[0]
    assert head.count("<th>") == row.count("<td>") == len(SHORT_REPORT.report_columns) - 1
    assert "Retail" not in head


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restated_findings_equal_two_audits_a_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    i = scan_invoice_tables(spark, data_dir)
    want = set()
    for run in RUNS:
        sets = []
        for moment in ("arrival_ts", "entry_ts"):
            lines = journal.merge_line_changes(i.lines, i.changes.where(F.col(moment) <= F.lit(run)))
            sets.append({tuple(r) for r in audited(i, lines, run)[1].select(*COMPARED).collect()})
        known, actual = sets
        want |= {(run.date(), *f, "missed") for f in actual - known} | {(run.date(), *f, "wrong") for f in known - actual}
    got = [tuple(r) for r in jobs.restate_findings(spark, data_dir, calendar=WEEK).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_present_rules_change_nothing_and_exchanged_rules_exchange_the_arrays(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    new = rules.propose_rules(i.rules, {"2U": "441102"}, [("2R", "RENTAL AGRI", "441192")])

    def preview(a, b):
        return rules.preview_rule_change(i.lines, i.headers, i.units, a, b, 20260601, 0.01).collect()

    assert preview(i.rules, i.rules) == []
    there, back = preview(i.rules, new), preview(new, i.rules)
    assert there and bag(there) == bag([(*r[:-2], r[-1], r[-2]) for r in back])
    with pytest.raises(ValueError, match="prefix_length"):
        preview(i.rules, rules.propose_rules(i.rules, {"2U": "44"}, []))


def test_report_settings_shape_rows_and_documents(spark, small_dir):
    store = tempfile.mkdtemp(prefix="report-")
    report = jobs.configured_report(spark, small_dir, store_dir=store).collect()
    columns = [c for c in SHORT_REPORT.report_columns if c != "retail"]
    by_recipient = {}
    for r in report:
        by_recipient.setdefault(r.recipient, {})[r.position] = r
    assert by_recipient
    order = {"Released": 0, "Invoiced": 1, "Pending": 2}
    colours = {"Released": "#F0E0D0", "Invoiced": "#D0E0F0", "Pending": None}
    for rows in by_recipient.values():
        assert sorted(rows) == list(range(len(rows))) and rows[0].cells == columns and rows[0].color is None
        statuses = [rows[p].cells[1] for p in range(1, len(rows))]
        assert statuses == sorted(statuses, key=order.get)
        assert all(rows[p].color == colours[rows[p].cells[1]] for p in range(1, len(rows)))
    for d in spark.read.parquet(f"{store}/report_documents").collect():
        assert d.html_body.startswith("<table><tr><th>invoice_no</th><th>status</th>")
        assert d.html_body.count("<tr") == len(by_recipient[d.recipient])
    short = DEFAULT_SETTINGS.with_(report_columns=("invoice_no", "trade_in"))
    for d in jobs.auditor_digests(spark, small_dir, short).collect():
        assert "<th>Invoice</th><th>Trade-in</th></tr>" in d.html_body
        assert d.html_body.count("<td>") == 2 * d.total
