"""Properties of the whole run and of the repair on the small extract."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import repair
from ledgerlens.plans import jobs, reconcile
from ledgerlens.schemas import LINE_COLUMNS, LINE_KEY
from ledgerlens.settings import DEFAULT_SETTINGS
from ledgerlens.sources.storage import VersionedTable
from ledgerlens.sources.tables import scan_invoice_tables

from util import bag

S = DEFAULT_SETTINGS


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-run-")


def test_repair_changes_only_open_allowance_columns_and_is_idempotent(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    partners = A.audit_partners(i.lines, i.units, i.rules)
    found = A.audit_accounts(i.lines, i.headers, i.units, i.rules, S, partners)
    values = repair.correction_values(found, A.segment_expectations(partners))
    fixed = repair.apply_corrections(i.lines, values).checkpoint()
    base = i.lines.dropDuplicates(LINE_KEY)
    assert fixed.count() == base.count()
    j = base.alias("b").join(fixed.alias("f"), LINE_KEY)
    others = [c for c in LINE_COLUMNS if c not in LINE_KEY + ["allowance_acct", "allowance_cc"]]
    assert j.where(" OR ".join(f"NOT (b.{c} <=> f.{c})" for c in others)).count() == 0
    changed = j.where("NOT (b.allowance_acct <=> f.allowance_acct) OR NOT (b.allowance_cc <=> f.allowance_cc)")
    invoiced = found.where(F.col("status") == "Invoiced").select(*LINE_KEY)
    opened = repair.open_lines(found)
    assert changed.select(*[F.col(f"b.{c}") for c in LINE_KEY]).join(opened, LINE_KEY, "left_anti").count() == 0
    assert changed.join(invoiced, LINE_KEY, "left_semi").join(opened, LINE_KEY, "left_anti").count() == 0
    # A second repair of the corrected lines changes nothing.
    again = A.audit_accounts(fixed, i.headers, i.units, i.rules, S)
    values2 = repair.correction_values(again, A.segment_expectations(A.audit_partners(fixed, i.units, i.rules)))
    assert repair.change_set(fixed, values2).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    one = A.audit_accounts(i.lines.coalesce(1), i.headers.coalesce(1), i.units, i.rules, S)
    many = A.audit_accounts(i.lines.repartition(13), i.headers.repartition(7), i.units.repartition(5), i.rules, S)
    assert bag(one.collect()) == bag(many.collect())


def test_run_counts_add_up(spark, small_dir):
    (s,) = reconcile.run_reconciliation(spark, small_dir, fresh_dir(), S).collect()
    found = jobs.route_findings(spark, small_dir)
    assert s.findings == found.count() == s.pending + s.released + s.invoiced
    assert s.lines_corrected == jobs.change_set(spark, small_dir).count()
    assert s.lines_corrected + s.lines_held == found.where(
        F.col("status").isin("Pending", "Released")).select(*LINE_KEY).distinct().count()
    assert s.unrouted == found.where(F.col("email").isNull()).count()
    assert s.recipients == jobs.recipient_directory(spark, small_dir).count()
    assert s.messages == s.recipients + (1 if s.invoiced else 0)
    counts = jobs.recipient_counts(spark, small_dir).agg(F.sum("total")).first()[0]
    unreported = jobs.unrouted_findings(spark, small_dir).count()
    assert counts + unreported == s.findings


def stored(spark, out):
    return {
        "findings": bag(VersionedTable(spark, f"{out}/findings").read().collect()),
        "lines": bag(VersionedTable(spark, f"{out}/lines").read().collect()),
        "digest_pages": bag(spark.read.parquet(f"{out}/digest_pages").collect()),
        "outbox": bag(spark.read.parquet(f"{out}/outbox").collect()),
        "summary": bag(spark.read.parquet(f"{out}/summary").collect()),
    }


def test_resume_after_any_write_equals_one_run(spark, small_dir):
    whole = fresh_dir()
    reconcile.run_reconciliation(spark, small_dir, whole, S)
    expected = stored(spark, whole)
    assert expected["digest_pages"] == bag(jobs.digest_pages(spark, small_dir).collect())
    for step in reconcile.STEPS[:-1]:
        out = fresh_dir()
        try:
            reconcile.run_reconciliation(spark, small_dir, out, S, stop_after=step)
        except reconcile.RunInterrupted:
            pass
        reconcile.resume_reconciliation(spark, small_dir, out, S)
        assert stored(spark, out) == expected, step


def test_refresh_replaces_stored_findings(spark, small_dir):
    store = fresh_dir()
    first = jobs.refresh_findings(spark, small_dir, store_dir=store).count()
    again = jobs.refresh_findings(spark, small_dir, store_dir=store)
    assert again.count() == first
    assert VersionedTable(spark, f"{store}/findings").latest_version() == 1


def test_create_findings_table_refuses_existing(spark, small_dir):
    store = fresh_dir()
    assert jobs.create_findings_table(spark, small_dir, store_dir=store).count() >= 0
    try:
        jobs.create_findings_table(spark, small_dir, store_dir=store)
        raise AssertionError("second create must fail")
    except FileExistsError:
        pass


def test_invalid_rules_stop_the_run(spark, small_dir):
    rules = spark.createDataFrame([("2N", "X", "71100"), ("2N", "Y", "711002")], "rule_key string, sold_type string, account_prefix string")
    routes = spark.createDataFrame([("01", "A", "a@example.com")], "route_key string, name string, email string")
    try:
        reconcile.check_rule_tables(rules, routes)
        raise AssertionError("must refuse")
    except reconcile.InvalidRules:
        pass


def test_resume_refuses_a_changed_input(spark, small_dir):
    folder, out = fresh_dir(), fresh_dir()
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", f"{folder}/{name}")
    with pytest.raises(reconcile.RunInterrupted):
        reconcile.run_reconciliation(spark, folder, out, stop_after="findings")
    shutil.copyfile(f"{small_dir}/units.parquet", f"{folder}/invoice_lines.parquet")
    with pytest.raises(reconcile.InputChanged, match="invoice_lines"):
        reconcile.run_reconciliation(spark, folder, out)


def test_settings_mean_utc_wherever_the_driver_runs(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamp = spark.range(1).select(F.date_format(F.lit(S.generated_at), "yyyy-MM-dd HH:mm:ss")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stamp == "2026-07-01 16:30:00"
