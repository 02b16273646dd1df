"""Job entry points: each takes a session and the folder holding the dealer extracts.

A scheduler or notebook calls these with the folder of one extract; the optional ``settings``
carry the run date and the dealer's routing and mail configuration. Jobs that store results
write under the session's shared work folder (``spark.checkpoint.dir``) and return what they
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    analysis, audit as A, chains, change_points, checks, conflicts, dependencies, digests, history, journal, lifetimes, repair, risk,
    routing, rules, serials, stored_lines,
)
from ledgerlens.plans import reconcile
from ledgerlens.schemas import FINDINGS, INVOICE_KEY, LINE_COLUMNS, LINE_KEY, SEGMENT_KEY, UNIT_KEY
from ledgerlens.settings import (
    DEFAULT_JOURNAL, DEFAULT_PROPOSAL, DEFAULT_SAMPLE, DEFAULT_SETTINGS, HISTORY_RUNS, RESTATED_RUNS, SHORT_REPORT,
    AuditSettings, JournalSettings, RuleProposal, RunCalendar, SampleSettings,
)
from ledgerlens.session import new_work_dir
from ledgerlens.operators.lookups import checked_broadcast
from ledgerlens.sources.storage import VersionedTable, create_table
from ledgerlens.sources.tables import AuditInputs, read_table, scan_invoice_tables, table_path
from ledgerlens.streaming import activity_stream as activity
from ledgerlens.streaming import journal_stream as streams

S = AuditSettings


# ---------------------------------------------------------------- shared steps

def _inputs(spark: SparkSession, data_dir: str) -> AuditInputs:
    return scan_invoice_tables(spark, data_dir)


def _cutoff(s: AuditSettings) -> int:
    return A.lookback_cutoff(s.as_of, s.lookback_days)


def _partners(i: AuditInputs, s: AuditSettings) -> DataFrame:
    return A.audit_partners(i.lines, i.units, i.rules, s.hot_key_share)


def _findings(i: AuditInputs, s: AuditSettings, partners: DataFrame | None = None) -> DataFrame:
    return A.audit_accounts(i.lines, i.headers, i.units, i.rules, s, partners)


def _routed(i: AuditInputs, s: AuditSettings) -> DataFrame:
    return routing.route_findings(_findings(i, s), i.routes, s.override_salespeople)


def _routed_snapshot(i: AuditInputs, s: AuditSettings) -> DataFrame:
    """Routed findings written to the checkpoint folder: jobs that sort them read them more
    than once (range bounds, then the sort), and must not audit twice."""
    return _routed(i, s).checkpoint(eager=True)


def _corrections(i: AuditInputs, s: AuditSettings) -> DataFrame:
    partners = _partners(i, s)
    return repair.correction_values(
        _findings(i, s, partners), A.segment_expectations(partners), s.on_conflict
    )


def _store_findings(spark: SparkSession, findings: DataFrame, store_dir: str | None) -> DataFrame:
    table = VersionedTable(spark, f"{store_dir or new_work_dir(spark, 'store')}/findings", FINDINGS)
    table.write(findings)
    return table.read()


# ---------------------------------------------------------------- the audit

def sales_with_units(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Every distinct sale line with its unit's condition and salesperson (NULL without a unit)."""
    i = _inputs(spark, data_dir)
    return A.sales_with_units(
        A.sale_lines(i.lines), i.units, "left", settings.hot_key_share, A.raw_sale_lines(i.lines))


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale lines with the columns the audit reads."""
    return A.sale_lines(read_table(spark, data_dir, "invoice_lines"))


def account_mismatches(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Audit pairs whose current account differs from the expected one, before projection."""
    i = _inputs(spark, data_dir)
    pairs = A.account_mismatches(A.audit_pairs(i.lines, i.headers, i.units, i.rules, settings))
    return pairs.select(
        *LINE_KEY, "sale_seq", "sold_unit", "status_code", "invoice_ymd", "current_account",
        "expected_account",
    )


def trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trade-in lines that carry an over-allowance account."""
    return A.trade_lines(read_table(spark, data_dir, "invoice_lines"))


def invoices_in_scope(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Headers the audit may look at on the run date."""
    return A.invoices_in_scope(read_table(spark, data_dir, "invoice_headers"), _cutoff(settings))


def trades_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade lines with their header's status and date (no date or status filter)."""
    i = _inputs(spark, data_dir)
    return A.trades_with_headers(A.trade_lines(i.lines), i.headers)


def pair_trades_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade line with every sale line of its segment."""
    return A.pair_trades_with_sales(read_table(spark, data_dir, "invoice_lines"))


def expected_accounts(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per sale line: rule key, sold type and the account its trade-ins should carry."""
    i = _inputs(spark, data_dir)
    return A.expected_accounts(sales_with_units(spark, data_dir, settings), i.rules, "left").select(
        *LINE_KEY, "rule_key", "sold_type", "expected_account"
    )


def audit_accounts(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """The audit: findings stored as the new version of the findings table, read back."""
    return _store_findings(spark, _findings(_inputs(spark, data_dir), settings), store_dir)


def create_findings_table(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Create the findings table once, filled with this audit; refuses an existing table."""
    path = f"{store_dir or new_work_dir(spark, 'store')}/findings_table"
    return create_table(_findings(_inputs(spark, data_dir), settings), path, FINDINGS)


def refresh_findings(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Replace the stored findings with this run's audit and return the stored copy."""
    return _store_findings(spark, _findings(_inputs(spark, data_dir), settings), store_dir)


# ---------------------------------------------------------------- repair

def correction_values(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per open line: the replacement account, or held when its sale lines disagree."""
    return _corrections(_inputs(spark, data_dir), settings)


def correctable_lines(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct lines with a finding on a pending or released invoice, all columns as stored."""
    i = _inputs(spark, data_dir)
    base = i.lines.select(*LINE_COLUMNS).distinct()
    return base.join(repair.open_lines(_findings(i, settings)), LINE_KEY, "left_semi")


def change_set(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per corrected line, the over-allowance values before and after the repair."""
    i = _inputs(spark, data_dir)
    return repair.change_set(i.lines, _corrections(i, settings))


def apply_corrections(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Corrected lines, written as a new version of the lines table and read back."""
    i = _inputs(spark, data_dir)
    corrected = repair.apply_corrections(i.lines, _corrections(i, settings))
    table = VersionedTable(spark, f"{store_dir or new_work_dir(spark, 'store')}/lines")
    table.write(corrected)
    return table.read()


def verify_repair(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Audit of the corrected lines, each finding flagged when its line was held."""
    i = _inputs(spark, data_dir)
    # Read twice below, for the repair and for the held lines.
    values = _corrections(i, settings).checkpoint(eager=True)
    corrected = repair.apply_corrections(i.lines, values).checkpoint(eager=True)
    again = A.audit_accounts(corrected, i.headers, i.units, i.rules, settings)
    held = values.where(F.col("held")).select(*LINE_KEY).withColumn("held", F.lit(True))
    return again.join(held, LINE_KEY, "left").select(
        *FINDINGS.fieldNames(), F.coalesce(F.col("held"), F.lit(False)).alias("held")
    )


def ambiguous_trade_lines(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """In-scope trade lines whose sale lines imply different accounts."""
    i = _inputs(spark, data_dir)
    scoped = A.scoped_trades(i.lines, i.headers, _cutoff(settings), with_uncoded=True)
    return repair.ambiguous_trade_lines(scoped, A.segment_expectations(_partners(i, settings)))


def repair_to_fixed_point(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, sample: SampleSettings = DEFAULT_SAMPLE,
) -> DataFrame:
    """Lines changed by repeated audit-and-repair rounds; flags lines still changing at the end."""
    i = _inputs(spark, data_dir)
    scoped = A.scoped_trades(i.lines, i.headers, _cutoff(settings))
    return repair.repair_to_fixed_point(
        scoped, A.segment_expectations(_partners(i, settings)), sample.fixed_point_rounds
    )


def trade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoiced sale with the sale that its chain of trade-ins started from."""
    i = _inputs(spark, data_dir)
    return chains.trade_chains(i.lines, i.headers)


def closest_stock_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock number of every machine counted in the yards, slips in its serial number allowed for."""
    return serials.closest_stock_numbers(read_table(spark, data_dir, "yard_counts"), read_table(spark, data_dir, "units"))


def miscoding_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with a steady share of miscoded trade lines, per branch."""
    return change_points.miscoding_change_points(read_table(spark, data_dir, "past_audits"))


def account_dependencies(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """For every number of traits of a deal, those that best explain the accounts in use."""
    return dependencies.account_dependencies(
        read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "units"), settings.hot_key_share)


def correction_journal_summary(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Corrected lines per branch and account move."""
    i = _inputs(spark, data_dir)
    return analysis.correction_journal_summary(repair.change_set(i.lines, _corrections(i, settings)))


# ---------------------------------------------------------------- routing and reports

def route_findings(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Findings with the responsible auditor's name and address."""
    return _routed(_inputs(spark, data_dir), settings)


def invoiced_findings(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Invoiced findings with the report columns."""
    return routing.invoiced_findings(_routed(_inputs(spark, data_dir), settings))


def findings_for_recipient(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, sample: SampleSettings = DEFAULT_SAMPLE,
) -> DataFrame:
    """One auditor's findings, the address matched loosely."""
    return routing.findings_for_recipient(_routed(_inputs(spark, data_dir), settings), sample.lookup_address)


def recipient_directory(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Auditors with findings this run, one cleaned address and display name each."""
    return routing.recipient_directory(
        _routed(_inputs(spark, data_dir), settings), settings.recipient_role, settings.recipient_branch
    )


def complete_recipients(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Directory entries complete enough to receive a digest."""
    return routing.complete_recipients(recipient_directory(spark, data_dir, settings))


def digest_headings(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per auditor: the subject, title and subtitle of the digest, and its time stamp."""
    routed = _routed(_inputs(spark, data_dir), settings)
    names = routing.recipient_directory(routed, settings.recipient_role, settings.recipient_branch)
    counts = routing.recipient_counts(routed)
    j = names.join(counts, "email")
    subject, title, subtitle = digests.auditor_headings(F.col("name"), F.col("total"), F.col("open"))
    stamp = F.date_format(F.lit(settings.generated_at).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
    return j.select(
        F.col("email").alias("recipient"), subject.alias("subject"), title.alias("title"),
        subtitle.alias("subtitle"), stamp.alias("generated"),
    )


def recipient_counts(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per auditor: findings in total and on pending or released invoices."""
    return routing.recipient_counts(_routed(_inputs(spark, data_dir), settings))


def invoiced_count(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """The number of invoiced findings, or no row when there are none."""
    return routing.invoiced_count(_findings(_inputs(spark, data_dir), settings))


def prioritize_findings(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Each auditor's findings numbered in digest order."""
    ranked = routing.prioritize_findings(_routed_snapshot(_inputs(spark, data_dir), settings), settings.status_priority)
    return ranked.select(
        "recipient", "position", "status", *INVOICE_KEY, "segment", "line_type", "seq",
        "sold_unit", "sale_account",
    )


def sorted_recipients(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """The auditor directory in address order."""
    return routing.sorted_recipients(recipient_directory(spark, data_dir, settings))


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing contacts with a comparable address and a display name."""
    return routing.clean_contacts(read_table(spark, data_dir, "routing_rules"))


def unrouted_findings(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Findings that reach no auditor, with the reason."""
    return routing.unrouted_findings(_routed(_inputs(spark, data_dir), settings))


def render_rows(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Each routed finding as escaped cells and an HTML table row."""
    rows = digests.render_rows(_routed(_inputs(spark, data_dir), settings), settings.status_colors, settings.report_columns)
    return rows.select(*LINE_KEY, "sold_unit", "sale_account", "cells", "html_row")


def auditor_digests(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """One prioritised HTML digest per auditor address."""
    return digests.auditor_digests(
        _routed_snapshot(_inputs(spark, data_dir), settings), settings.status_priority, settings.status_colors,
        settings.generated_at, settings.recipient_role, settings.recipient_branch, columns=settings.report_columns,
    )


def digest_pages(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Each auditor's digest rows as numbered pages of bounded size."""
    return digests.digest_pages(
        _routed_snapshot(_inputs(spark, data_dir), settings), settings.status_priority, settings.status_colors,
        settings.recipient_role, settings.recipient_branch, columns=settings.report_columns,
    )


def configured_report(
    spark: SparkSession, data_dir: str, settings: S = SHORT_REPORT, store_dir: str | None = None,
) -> DataFrame:
    """Each auditor's report by the settings' columns, order and colours, as rows of cells; the
    HTML tables built from them are stored as ``report_documents``."""
    base = store_dir or new_work_dir(spark, "store")
    digests.configured_report(
        _routed_snapshot(_inputs(spark, data_dir), settings), settings.report_columns, settings.status_priority,
        settings.status_colors,
    ).write.mode("overwrite").parquet(f"{base}/report_rows")
    report = spark.read.parquet(f"{base}/report_rows")
    digests.report_documents(report).write.mode("overwrite").parquet(f"{base}/report_documents")
    return report


def reviewer_digest(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """One HTML digest of all invoiced findings for the reviewer."""
    return digests.reviewer_digest(
        _routed_snapshot(_inputs(spark, data_dir), settings), settings.reviewer, settings.status_priority,
        settings.status_colors, settings.generated_at, columns=settings.report_columns,
    )


def build_outbox(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Outbound messages for every digest, written to the outbox table and read back."""
    routed = _routed_snapshot(_inputs(spark, data_dir), settings)
    auditor = digests.auditor_digests(
        routed, settings.status_priority, settings.status_colors, settings.generated_at,
        settings.recipient_role, settings.recipient_branch, columns=settings.report_columns,
    )
    reviewer = digests.reviewer_digest(
        routed, settings.reviewer, settings.status_priority, settings.status_colors, settings.generated_at,
        columns=settings.report_columns,
    )
    path = f"{store_dir or new_work_dir(spark, 'store')}/outbox"
    digests.build_outbox(auditor, reviewer, settings.cc).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_reconciliation(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, output_dir: str | None = None,
) -> DataFrame:
    """The whole run into a fresh (or given) output folder; returns the run summary."""
    return reconcile.run_reconciliation(
        spark, data_dir, output_dir or new_work_dir(spark, "run"), settings
    )


def resume_reconciliation(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, output_dir: str | None = None,
) -> DataFrame:
    """A run stopped after each of its writes in turn and resumed until complete."""
    out = output_dir or new_work_dir(spark, "run")
    for step in reconcile.STEPS[:-1]:
        try:
            reconcile.run_reconciliation(spark, data_dir, out, settings, stop_after=step)
        except reconcile.RunInterrupted:
            pass
    return reconcile.resume_reconciliation(spark, data_dir, out, settings)


# ---------------------------------------------------------------- extract checks

def ingest_invoice_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the distinct lines with the checks that they fail, and the failing ones as a quarantine; returns that."""
    base = store_dir or new_work_dir(spark, "ingest")
    checked = checks.line_issues(read_table(spark, data_dir, "invoice_lines"),
                                 read_table(spark, data_dir, "invoice_headers"))
    checked.select(*LINE_COLUMNS, "issues").write.mode("overwrite").parquet(f"{base}/invoice_lines")
    quarantine = spark.read.parquet(f"{base}/invoice_lines").where(F.size("issues") > 0).select(*LINE_KEY, "issues")
    quarantine.write.mode("overwrite").parquet(f"{base}/invoice_lines_quarantine")
    return spark.read.parquet(f"{base}/invoice_lines_quarantine")


def ingest_invoice_headers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store distinct headers with parsed dates and quarantine unusable ones; returns all headers."""
    base = store_dir or new_work_dir(spark, "ingest")
    checked = checks.header_issues(read_table(spark, data_dir, "invoice_headers")).select(
        *INVOICE_KEY, "status_code", "invoice_ymd", "invoice_date", "issues"
    )
    checked.write.mode("overwrite").parquet(f"{base}/invoice_headers")
    stored = spark.read.parquet(f"{base}/invoice_headers")
    stored.where(F.size("issues") > 0).write.mode("overwrite").parquet(f"{base}/invoice_headers_quarantine")
    return stored


def ingest_units(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the unit master; returns units that cannot drive the audit or routing."""
    base = store_dir or new_work_dir(spark, "ingest")
    checked = checks.unit_issues(read_table(spark, data_dir, "units"))
    checked.drop("issues").write.mode("overwrite").parquet(f"{base}/units")
    return checked.where(F.size("issues") > 0).select(*UNIT_KEY, "issues")


def validate_account_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the account rule table; empty when usable."""
    return checks.validate_account_rules(read_table(spark, data_dir, "account_rules"))


def validate_routing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the routing table."""
    return checks.validate_routing_rules(read_table(spark, data_dir, "routing_rules"))


# ---------------------------------------------------------------- the line journal

def dedupe_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journal with repeated deliveries removed."""
    return journal.dedupe_line_changes(read_table(spark, data_dir, "line_changes"))


def _merged_lines(spark: SparkSession, data_dir: str, base: str) -> VersionedTable:
    """The stored lines table with the folder's journal merged in; created from its extract if new."""
    table = VersionedTable(spark, f"{base}/current_lines")
    new = table.latest_version() is None
    stored = stored_lines.from_snapshot(read_table(spark, data_dir, "invoice_lines")) if new else table.read()
    table.write(stored_lines.upsert_changes(stored, read_table(spark, data_dir, "line_changes")))
    return table


def merge_line_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current lines: the journal merged into the stored lines table, as a new version of it.

    Every stored line keeps the ``change_id`` that it was last changed by, and the highest one is
    recorded beside the table. Journals may be merged in any order and more than once.
    """
    base = store_dir or new_work_dir(spark, "store")
    table = _merged_lines(spark, data_dir, base)
    table.read().agg(F.max("last_change_id").alias("last_change_id")).withColumn(
        "lines_version", F.lit(table.latest_version())
    ).write.mode("overwrite").parquet(f"{base}/current_lines_applied")
    return stored_lines.current_lines(table.read())


def write_back_corrections(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Write the audit's corrections into lines that were edited since; what no longer fits stays as edited.

    Returns what became of every correction. Those not applied are also stored for review.
    """
    base = store_dir or new_work_dir(spark, "store")
    i = _inputs(spark, data_dir)
    # The corrections are read more than once, and must not be audited twice.
    repair.change_set(i.lines, _corrections(i, settings)).write.mode("overwrite").parquet(f"{base}/corrections")
    table = _merged_lines(spark, data_dir, base)
    stored = table.read()
    stored_lines.correction_outcomes(spark.read.parquet(f"{base}/corrections"), i.lines, stored) \
        .write.mode("overwrite").parquet(f"{base}/correction_outcomes")
    written = spark.read.parquet(f"{base}/correction_outcomes")
    table.write(stored_lines.write_accounts(stored, written))
    written.where("outcome <> 'applied'").write.mode("overwrite").parquet(f"{base}/corrections_to_review")
    return written


def edit_conflicts(spark: SparkSession, data_dir: str, js: JournalSettings = DEFAULT_JOURNAL) -> DataFrame:
    """Edits by different users to one segment within minutes of each other."""
    return conflicts.edit_conflicts(read_table(spark, data_dir, "line_changes"), js.conflict_within_seconds)


def validate_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal entries inconsistent with the lines they target."""
    return journal.validate_line_changes(
        read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "line_changes")
    )


def late_line_changes(spark: SparkSession, data_dir: str, js: JournalSettings = DEFAULT_JOURNAL) -> DataFrame:
    """Journal entries that arrived more than an hour after they were made."""
    return journal.late_line_changes(read_table(spark, data_dir, "line_changes"), js.late_after_seconds)


def line_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each trade line's over-allowance account."""
    return journal.line_account_history(
        read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "line_changes")
    )


def lines_as_of_time(spark: SparkSession, data_dir: str, js: JournalSettings = DEFAULT_JOURNAL) -> DataFrame:
    """The lines as they stood at the configured moment."""
    return journal.lines_as_of_time(
        read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "line_changes"),
        js.as_of_time,
    )


def miscoding_changes_by_user(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Per journal user: trade-line edits and those that set a wrong account."""
    i = _inputs(spark, data_dir)
    exp = A.segment_expectations(_partners(i, settings)).where(F.col("n_expected") == 1).select(
        *SEGMENT_KEY, F.element_at("expected_accounts", 1).alias("expected")
    )
    return journal.miscoding_changes_by_user(i.changes, exp)


def findings_delta(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """New, resolved and persisting findings once the journal is applied.

    Only segments the journal touches can change, so the audit after the journal runs on
    those segments alone; every other segment keeps its findings as they were.
    """
    i = _inputs(spark, data_dir)
    touched = checked_broadcast(i.changes.select(*SEGMENT_KEY).distinct().checkpoint(eager=True))
    latest = journal.latest_changes(journal.without_text(i.changes))
    seg_lines = journal.merge_latest(journal.without_text(i.lines).join(touched, SEGMENT_KEY, "left_semi"), latest)
    # The audit reads its lines more than once (hot keys, trade and sale sides).
    seg_lines = seg_lines.checkpoint(eager=True)
    after = A.audit_accounts(seg_lines, i.headers, i.units, i.rules, settings)
    return analysis.findings_delta(_findings(i, settings), after, touched)


def finding_lifetimes(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """How long each trade line carried a wrong account while the journal ran, and whose edits
    caused and cured it."""
    i = _inputs(spark, data_dir)
    return lifetimes.finding_lifetimes(
        i.lines, i.changes, i.headers, i.units, i.rules, _cutoff(settings), settings.hot_key_share)


def restate_findings(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, calendar: RunCalendar = RESTATED_RUNS,
) -> DataFrame:
    """Findings that past runs missed or reported wrongly because journal entries arrived late."""
    i = _inputs(spark, data_dir)
    return history.restate_findings(
        i.lines, i.changes, i.headers, i.units, i.rules,
        history.weekday_runs(calendar.first, calendar.last, calendar.at), settings.lookback_days, settings.hot_key_share,
    )


def findings_history(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, calendar: RunCalendar = HISTORY_RUNS,
    store_dir: str | None = None,
) -> DataFrame:
    """Successive audit-and-repair runs side by side: which findings repeat, and which age out.

    Each run's findings are stored under its date, with a row of NULLs that stands for the run
    itself. Storing a run again therefore replaces its own findings, even by none, and no others.
    """
    i = _inputs(spark, data_dir)
    runs = history.weekday_runs(calendar.first, calendar.last, calendar.at)
    found = history.findings_by_run(
        i.lines, i.changes, i.headers, i.units, i.rules, runs, settings.lookback_days, settings.hot_key_share,
    )
    path = f"{store_dir or new_work_dir(spark, 'store')}/findings_by_run"
    made = spark.createDataFrame([(r.date(),) for r in runs], "run_date date")
    found = found.unionByName(made, allowMissingColumns=True)
    found.hint("rebalance", "run_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_date").parquet(path)
    stored = spark.read.schema(found.schema).parquet(path).where(
        F.col("company").isNotNull() & F.col("run_date").between(calendar.first, calendar.last))
    return history.findings_history(stored, runs, settings.lookback_days)


# ---------------------------------------------------------------- account rules

def preview_rule_change(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, proposal: RuleProposal = DEFAULT_PROPOSAL,
) -> DataFrame:
    """Trade lines that proposed account rules would newly flag, clear or send to another account."""
    i = _inputs(spark, data_dir)
    proposed = rules.propose_rules(i.rules, dict(proposal.prefixes), proposal.added)
    return rules.preview_rule_change(
        i.lines, i.headers, i.units, i.rules, proposed, _cutoff(settings), settings.hot_key_share
    )


def suggest_account_rules(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """The account prefix in use for each product family and unit condition, beside its rule."""
    i = _inputs(spark, data_dir)
    return rules.suggest_account_rules(i.lines, i.units, i.rules, settings.hot_key_share)


# ---------------------------------------------------------------- streams over the journal

def _journal_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stored_journal_stream(spark, table_path(data_dir, "line_changes"))


def stream_merge_line_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the journal stream to the stored lines and return them once it is consumed."""
    base = store_dir or new_work_dir(spark, "stream")
    streams.start_merge_stream(_journal_source(spark, data_dir), f"{base}/state", f"{base}/checkpoint")
    return streams.current_lines(spark, read_table(spark, data_dir, "invoice_lines"), f"{base}/state")


def stream_change_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None,
) -> DataFrame:
    """Entries per hour and operation from the journal stream, late entries included."""
    base = store_dir or new_work_dir(spark, "stream")
    streams.start_change_counts_stream(
        _journal_source(spark, data_dir), f"{base}/state", f"{base}/checkpoint"
    )
    return streams.change_counts(spark, f"{base}/state")


def stream_audit_findings(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, store_dir: str | None = None,
) -> DataFrame:
    """Findings kept current while journal entries stream in."""
    base = store_dir or new_work_dir(spark, "stream")
    i = _inputs(spark, data_dir)
    streams.start_findings_stream(
        _journal_source(spark, data_dir), i.lines, i.headers, i.units, i.rules, settings,
        f"{base}/state", f"{base}/checkpoint",
    )
    return streams.current_findings(spark, f"{base}/state")


def live_branch_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each branch's invoices, sales and trade-ins, kept current while journal entries stream in."""
    base = store_dir or new_work_dir(spark, "stream")
    activity.start_totals_stream(
        _journal_source(spark, data_dir), read_table(spark, data_dir, "invoice_lines"), f"{base}/state", f"{base}/checkpoint")
    return activity.current_totals(spark, f"{base}/state")


def editing_sessions(
    spark: SparkSession, data_dir: str, js: JournalSettings = DEFAULT_JOURNAL, store_dir: str | None = None,
) -> DataFrame:
    """Users' working sessions from the journal stream; late entries extend and join them."""
    base = store_dir or new_work_dir(spark, "stream")
    activity.start_sessions_stream(
        _journal_source(spark, data_dir), js.session_gap_seconds, f"{base}/state", f"{base}/checkpoint")
    return activity.current_sessions(spark, f"{base}/state")


# ---------------------------------------------------------------- analysis

def findings_by_branch_status(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.findings_by_branch_status(_findings(_inputs(spark, data_dir), settings))


def salesperson_error_rates(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    i = _inputs(spark, data_dir)
    return analysis.salesperson_error_rates(A.audit_pairs(i.lines, i.headers, i.units, i.rules, settings))


def miscoding_matrix(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.miscoding_matrix(_findings(_inputs(spark, data_dir), settings))


def unaudited_trade_lines(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    i = _inputs(spark, data_dir)
    return analysis.unaudited_trade_lines(i.lines, i.headers, i.units, i.rules, _cutoff(settings), settings.hot_key_share)


def units_missing_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.units_missing_from_master(
        read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "units")
    )


def invoiced_findings_aging(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.invoiced_findings_aging(
        _findings(_inputs(spark, data_dir), settings), settings.as_of, settings.lookback_days
    )


def lookback_sweep(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, sample: SampleSettings = DEFAULT_SAMPLE,
) -> DataFrame:
    i = _inputs(spark, data_dir)
    widest = settings.with_(as_of=sample.sweep_start)
    mismatches = A.account_mismatches(A.audit_pairs(i.lines, i.headers, i.units, i.rules, widest))
    return analysis.lookback_sweep(mismatches, sample.sweep_start, sample.sweep_end, settings.lookback_days)


def duplicate_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.duplicate_line_rows(read_table(spark, data_dir, "invoice_lines"))


def approx_distinct_miscoded_units(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.approx_distinct_miscoded_units(_findings(_inputs(spark, data_dir), settings))


def approx_change_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_change_lag_quantiles(read_table(spark, data_dir, "line_changes"))


def heavy_hitter_stock_numbers(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.heavy_hitter_stock_numbers(
        read_table(spark, data_dir, "invoice_lines"), settings.hot_key_share
    )


def review_sample(
    spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS, sample: SampleSettings = DEFAULT_SAMPLE,
) -> DataFrame:
    routed = routing.with_recipient(_routed(_inputs(spark, data_dir), settings))
    routed = routed.where(F.col("recipient").isNotNull())
    return analysis.review_sample(routed, sample.per_recipient, sample.seed)


def miscoding_risk_model(spark: SparkSession, data_dir: str, settings: S = DEFAULT_SETTINGS) -> DataFrame:
    """Risk of a wrong account for each open trade line, learnt from invoiced deals."""
    i = _inputs(spark, data_dir)
    partners = _partners(i, settings)
    history = A.trades_on(i.lines, A.headers_with_status(i.headers, ["I"])).join(partners, SEGMENT_KEY)
    open_ = A.trades_on(i.lines, A.headers_with_status(i.headers, ["P", "R"])).join(partners, SEGMENT_KEY)
    return risk.miscoding_risk(history, open_)
