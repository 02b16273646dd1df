"""The reconciliation run: audit, store findings, repair open lines, route, build digests and
the outbox, then write the run summary, all from one input snapshot.

Every write goes to its own folder under the run's output folder and is committed by Spark's
marker file, which is the durable record of progress. Started again with the same output
folder, a run skips the writes already committed and reads their stored results, so a run
stopped after any write finishes with exactly the outputs of an uninterrupted one. The first
attempt records the input files it read; later attempts read those same files, and refuse to go
on when one has changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import checks, digests, repair, routing
from ledgerlens.schemas import FINDINGS, LINE_KEY, RUN_SUMMARY
from ledgerlens.settings import AuditSettings, DEFAULT_SETTINGS
from ledgerlens.sources.storage import VersionedTable, is_committed
from ledgerlens.sources.tables import AuditInputs, read_declared, table_path

RUN_TABLES = ["invoice_lines", "invoice_headers", "units", "account_rules", "routing_rules"]
STEPS = ("inputs", "partners", "findings", "change_set", "lines", "digest_pages", "outbox", "summary")


class RunInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a run stopped right after one of its writes."""


class InputChanged(RuntimeError):
    """An input file is no longer the one that the run's first attempt read."""


class InvalidRules(ValueError):
    """The rule or routing table cannot drive an audit."""


def _input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """table, path, size and modification time of every input file."""
    tables = [
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(data_dir, name))
        .select(F.lit(name).alias("table"), "path", "length", F.unix_micros("modificationTime").alias("modified"))
        for name in RUN_TABLES
    ]
    return reduce(DataFrame.unionByName, tables)


def _load_recorded_inputs(spark: SparkSession, data_dir: str, path: str) -> AuditInputs:
    """The recorded input files; fails when one has changed or gone since it was recorded."""
    recorded = spark.read.parquet(path)
    changed = recorded.join(_input_files(spark, data_dir), recorded.columns, "left_anti").select("path").take(5)
    if changed:
        raise InputChanged(f"changed since the run began: {', '.join(r['path'] for r in changed)}")
    # One row per input file: bounded by the file count, which Spark lists on the driver anyway.
    files: dict[str, list[str]] = {}
    for r in recorded.select("table", "path").collect():
        files.setdefault(r["table"], []).append(r["path"])

    def load(name: str) -> DataFrame:
        return read_declared(spark, name, *sorted(files[name]))

    return AuditInputs(
        lines=load("invoice_lines"),
        headers=load("invoice_headers"),
        units=load("units"),
        rules=load("account_rules"),
        routes=load("routing_rules"),
    )


def check_rule_tables(rules: DataFrame, routes: DataFrame) -> None:
    """Refuse rule tables with duplicate keys or malformed prefixes, and duplicate route keys."""
    bad_rules = checks.validate_account_rules(rules).collect()
    bad_routes = (
        checks.validate_routing_rules(routes).where(F.col("problem") == "duplicate_key").collect()
    )
    if bad_rules or bad_routes:
        raise InvalidRules(
            f"rule problems: {[tuple(r) for r in bad_rules]}; "
            f"route problems: {[tuple(r) for r in bad_routes]}"
        )


def run_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) a reconciliation into ``output_dir``; returns the stored summary row."""
    out = output_dir.rstrip("/")

    def done(step: str) -> None:
        if stop_after == step:
            raise RunInterrupted(f"stopped after {step}")

    if not is_committed(spark, f"{out}/inputs"):
        _input_files(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{out}/inputs")
    done("inputs")
    inputs = _load_recorded_inputs(spark, data_dir, f"{out}/inputs")
    check_rule_tables(inputs.rules, inputs.routes)

    # The sale lines that drive the audit feed both the findings and the repair: store them
    # once rather than joining sales, units and rules twice.
    partners_path = f"{out}/partners"
    if not is_committed(spark, partners_path):
        A.audit_partners(inputs.lines, inputs.units, inputs.rules, settings.hot_key_share) \
            .write.mode("overwrite").parquet(partners_path)
    done("partners")
    partners = spark.read.parquet(partners_path)

    findings_table = VersionedTable(spark, f"{out}/findings", FINDINGS)
    if findings_table.latest_version() is None:
        findings_table.write(
            A.audit_accounts(inputs.lines, inputs.headers, inputs.units, inputs.rules, settings, partners)
        )
    done("findings")
    findings = findings_table.read()

    change_path = f"{out}/change_set"
    if not is_committed(spark, change_path):
        values = repair.correction_values(
            findings, A.segment_expectations(partners), settings.on_conflict
        )
        repair.change_set(inputs.lines, values).write.mode("overwrite").parquet(change_path)
    done("change_set")
    changes = spark.read.parquet(change_path)

    lines_table = VersionedTable(spark, f"{out}/lines")
    routed = routing.route_findings(findings, inputs.routes, settings.override_salespeople)
    outbox_path = f"{out}/outbox"

    def write_lines() -> None:
        if lines_table.latest_version() is None:
            lines_table.write(repair.apply_changes(inputs.lines, changes))

    def write_outbox() -> None:
        if is_committed(spark, outbox_path):
            return
        auditor = digests.auditor_digests(
            routed, settings.status_priority, settings.status_colors, settings.generated_at,
            settings.recipient_role, settings.recipient_branch, fixed_lines=changes,
            columns=settings.report_columns,
        )
        reviewer = digests.reviewer_digest(
            routed, settings.reviewer, settings.status_priority, settings.status_colors,
            settings.generated_at, columns=settings.report_columns,
        )
        digests.build_outbox(auditor, reviewer, settings.cc).write.mode("overwrite").parquet(outbox_path)

    def write_pages() -> None:
        # The outbox has one document per auditor; a very long one can be sent as these pages instead.
        if not is_committed(spark, f"{out}/digest_pages"):
            digests.digest_pages(
                routed, settings.status_priority, settings.status_colors, settings.recipient_role,
                settings.recipient_branch, columns=settings.report_columns,
            ).write.mode("overwrite").parquet(f"{out}/digest_pages")

    # All depend only on the stored findings and change set: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        for f in [pool.submit(write_lines), pool.submit(write_pages), pool.submit(write_outbox)]:
            f.result()
    done("lines")
    done("digest_pages")
    done("outbox")

    summary_path = f"{out}/summary"
    if not is_committed(spark, summary_path):
        summarise(spark, findings, changes, routed, spark.read.parquet(outbox_path)).coalesce(1) \
            .write.mode("overwrite").parquet(summary_path)
    done("summary")
    return spark.read.schema(RUN_SUMMARY).parquet(summary_path)


def summarise(
    spark: SparkSession, findings: DataFrame, changes: DataFrame, routed: DataFrame, outbox: DataFrame,
) -> DataFrame:
    """The run's counts as one row. Each count is one aggregate, run as concurrent jobs; only
    scalars reach the driver."""
    tasks = {
        "f": lambda: findings.agg(
            F.count(F.lit(1)).alias("findings"),
            F.count_if(F.col("status") == "Pending").alias("pending"),
            F.count_if(F.col("status") == "Released").alias("released"),
            F.count_if(F.col("status") == "Invoiced").alias("invoiced"),
        ).first(),
        "corrected": changes.count,
        "held": lambda: repair.open_lines(findings)
        .join(changes.select(*LINE_KEY), LINE_KEY, "left_anti").count(),
        "unrouted": lambda: routed.where(F.col("email").isNull()).count(),
        "box": lambda: outbox.agg(
            F.count_if(F.col("kind") == "auditor").alias("recipients"),
            F.count(F.lit(1)).alias("messages"),
        ).first(),
    }
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        got = {k: fut.result() for k, fut in futures.items()}
    f, box = got["f"], got["box"]
    row = (
        f["findings"], f["pending"], f["released"], f["invoiced"], got["corrected"], got["held"],
        got["unrouted"], box["recipients"], box["messages"],
    )
    return spark.createDataFrame([row], RUN_SUMMARY)


def resume_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Finish a run stopped part way; the same call as a fresh run, on the same output folder."""
    return run_reconciliation(spark, data_dir, output_dir, settings)
