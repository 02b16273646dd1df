"""Findings of many runs over one snapshot of the lines and its journal.

Auditing every run on its own would read all lines once per run. Between runs only the segments
that the journal touches change, so each segment is cut into spans of runs in which its lines
stay the same, and all spans are audited in one pass. A segment without entries has one span.

Most invoices were invoiced before any run's lookback, and most lines are neither sale nor trade
lines. Neither can be part of a finding, so both are left out before the lines are multiplied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators import audit as A
from ledgerlens.schemas import INVOICE_KEY, LINE_KEY, SEGMENT_KEY

AUDITED = ["stock_no", "sale_acct", "sale_cc", "allowance_acct", "allowance_cc"]
IDENTITY = [*LINE_KEY, "sold_unit", "sale_account"]
SPAN = ["first_run", "next_run"]


def weekday_runs(first: dt.date, last: dt.date, at: dt.time) -> list[dt.datetime]:
    """The run times from ``first`` to ``last``, Monday to Friday, in UTC."""
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    return [dt.datetime.combine(d, at, dt.timezone.utc) for d in days if d.weekday() < 5]


def cutoff_ymd(run_date: str | Column, lookback_days: int) -> Column:
    return F.date_format(F.date_sub(run_date, lookback_days), "yyyyMMdd").cast("int")


def in_scope(run_date: str | Column, lookback_days: int) -> Column:
    """Invoiced invoices leave the audit when their date falls behind the run's lookback."""
    return (F.col("status_code") != "I") | (F.col("invoice_ymd") >= cutoff_ymd(run_date, lookback_days))


def _auditable(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """The sale and trade lines, or entries for such lines, on the given headers' invoices."""
    return rows.where(F.col("line_type").isin("L", "T")).join(headers, INVOICE_KEY, "left_semi")


def _headers_in_scope(headers: DataFrame, runs: Sequence[dt.datetime], lookback_days: int) -> DataFrame:
    """The headers that at least one run looks at: the earliest run looks back the furthest."""
    first = min((r.date() for r in runs), default=dt.date.max)
    return A.invoices_in_scope(headers, A.lookback_cutoff(first, lookback_days))


def _last_entry(entries: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    entry = F.struct(*order, "op", *AUDITED)
    return entries.groupBy(*keys, *LINE_KEY).agg(F.max_by(entry, F.struct(*order)).alias("last"))


def _versions(lines: DataFrame, last: DataFrame, keys: list[str]) -> DataFrame:
    """The lines of each segment version, their last entry applied and kept in ``last``."""
    merged = lines.join(last, [*keys, *LINE_KEY], "full_outer")
    edited = F.col("last").isNotNull()
    return merged.where(~edited | F.col("last.op").isin("PT", "UP")).select(
        *keys, *LINE_KEY, *[F.when(edited, F.col("last")[c]).otherwise(F.col(c)).alias(c) for c in AUDITED], "last",
    )


def _partners(lines: DataFrame, units: DataFrame, rules: DataFrame, keys: list[str], hot_share: float) -> DataFrame:
    sales = lines.where(F.col("line_type") == "L").select(*keys, *LINE_KEY, "stock_no", "sale_acct", "sale_cc")
    with_units = A.sales_with_units(sales, units, "inner", hot_share)
    return A.expected_accounts(with_units, rules, "inner").select(
        *keys, *SEGMENT_KEY, F.col("stock_no").alias("sold_unit"),
        X.compose_codes("sale_acct", "sale_cc").alias("sale_account"), "expected_account",
    )


def _trades(lines: DataFrame, headers: DataFrame) -> DataFrame:
    coded = (F.col("line_type") == "T") & ~X.blank_or_null("allowance_acct") & F.col("allowance_cc").isNotNull()
    return (
        lines.where(coded)
        .withColumn("current_account", X.compose_codes("allowance_acct", "allowance_cc"))
        .join(headers, INVOICE_KEY)
    )


def restate_findings(
    lines: DataFrame, changes: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame,
    runs: Sequence[dt.datetime], lookback_days: int, hot_share: float,
) -> DataFrame:
    """Findings that a run missed or reported wrongly because journal entries arrived late.

    For each run the lines known by then (by arrival) are compared with the actual ones (by entry
    time). Only segments with an entry that one of the two lacks can differ, so only those are
    audited.
    """
    keys = ["run_date", "version"]
    times = F.array(*[F.struct(F.lit(r.date()).alias("run_date"), F.lit(r).alias("run_ts")) for r in runs])
    headers = _headers_in_scope(headers, runs, lookback_days)
    changes = _auditable(changes, headers)
    known, actual = F.col("arrival_ts") <= F.col("run_ts"), F.col("entry_ts") <= F.col("run_ts")
    late = changes.select(*SEGMENT_KEY, "entry_ts", "arrival_ts", F.inline(times)).where(known != actual)
    segments = late.select("run_date", "run_ts", *SEGMENT_KEY).distinct().checkpoint()
    entries = changes.join(segments, SEGMENT_KEY).withColumn(
        "version", F.explode(F.array_compact(F.array(F.when(known, F.lit("known")), F.when(actual, F.lit("actual")))))
    )
    versions = segments.select(
        "run_date", *SEGMENT_KEY, F.explode(F.array(F.lit("known"), F.lit("actual"))).alias("version")
    )
    base = _auditable(lines, headers).select(*LINE_KEY, *AUDITED).distinct().join(versions, SEGMENT_KEY)
    audited = _versions(base, _last_entry(entries, keys, ["change_id"]), keys).checkpoint()
    pairs = _trades(audited, headers).where(in_scope("run_date", lookback_days)).join(
        _partners(audited, units, rules, keys, hot_share), [*keys, *SEGMENT_KEY]
    )
    found = A.account_mismatches(pairs).groupBy("run_date", *IDENTITY, "current_account", "expected_account")
    return (
        found.agg(F.collect_set("version").alias("_in"))
        .where(F.size("_in") == 1)
        .withColumn("error", F.when(F.array_contains("_in", "actual"), "missed").otherwise("wrong"))
        .drop("_in")
    )


def _spans(entries: DataFrame, n_runs: int) -> DataFrame:
    """Per segment with entries, the runs from which its lines change, each with the run of the next change."""
    grouped = entries.groupBy(*SEGMENT_KEY).agg(F.collect_set("run").alias("_runs"))
    starts = F.array_sort(F.array_union("_runs", F.array(F.lit(0))))
    return grouped.withColumn("_runs", starts).select("*", F.posexplode("_runs").alias("_pos", "first_run")).select(
        *SEGMENT_KEY, "first_run", F.coalesce(F.get("_runs", F.col("_pos") + 1), F.lit(n_runs)).alias("next_run")
    )


def _repaired(trades: DataFrame, partners: DataFrame) -> DataFrame:
    """Each trade line's account in the first run of a span (``before``) and in its later runs
    (``after``): a repair holds until an entry writes the line again."""
    agreed = partners.groupBy(*SPAN, *SEGMENT_KEY).agg(
        F.min("expected_account").alias("_least"), F.max("expected_account").alias("_most")
    )
    is_open = F.col("status_code") != "I"
    expected = F.when(is_open & (F.col("_least") == F.col("_most")), F.col("_least"))
    span = F.struct(
        *SPAN, F.coalesce(F.col("last.run") == F.col("first_run"), F.lit(False)).alias("written"),
        "current_account", expected.alias("expected"),
    )
    lines = trades.join(agreed, [*SPAN, *SEGMENT_KEY], "left").groupBy(*LINE_KEY, "status_code", "invoice_ymd").agg(
        F.array_sort(F.collect_list(span)).alias("_spans")
    )
    seen = "array<struct<first_run:int,next_run:int,before:string,after:string>>"

    def step(done, s):
        carried = F.coalesce(F.try_element_at(done, F.lit(-1))["after"], s["current_account"])
        before = F.when(s["written"], s["current_account"]).otherwise(carried)
        row = F.struct(
            s["first_run"].alias("first_run"), s["next_run"].alias("next_run"), before.alias("before"),
            F.coalesce(s["expected"], before).alias("after"),
        )
        return F.concat(done, F.array(row)).cast(seen)

    return lines.select(
        *LINE_KEY, "status_code", "invoice_ymd", F.inline(F.aggregate("_spans", F.array().cast(seen), step))
    )


def findings_by_run(
    lines: DataFrame, changes: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame,
    runs: Sequence[dt.datetime], lookback_days: int, hot_share: float,
) -> DataFrame:
    """The findings of successive runs, each of which applies the entries made since the one
    before, audits, and repairs the open lines whose sale lines agree on one account."""
    run = F.size(F.filter(F.array(*[F.lit(r) for r in runs]), lambda t: t < F.col("entry_ts")))
    headers = _headers_in_scope(headers, runs, lookback_days)
    entries = _auditable(changes, headers).withColumn("run", run).where(F.col("run") < len(runs))
    spans = _spans(entries, len(runs))
    base = _auditable(lines, headers).select(*LINE_KEY, *AUDITED).distinct().join(spans, SEGMENT_KEY, "left")
    base = base.fillna({"first_run": 0, "next_run": len(runs)})
    past = entries.join(spans, SEGMENT_KEY).where(F.col("run") <= F.col("first_run"))
    audited = _versions(base, _last_entry(past, SPAN, ["run", "change_id"]), SPAN).checkpoint()
    partners = _partners(audited, units, rules, SPAN, hot_share)
    pairs = _repaired(_trades(audited, headers), partners).join(partners, [*SPAN, *SEGMENT_KEY])
    dates = F.array(*[F.lit(r.date()) for r in runs])
    each = pairs.withColumn("run", F.explode(F.sequence(F.col("first_run"), F.col("next_run") - 1)))
    current = F.when(F.col("run") == F.col("first_run"), F.col("before")).otherwise(F.col("after"))
    found = each.withColumn("current_account", current).withColumn("run_date", F.get(dates, F.col("run")))
    return A.account_mismatches(found).where(in_scope("run_date", lookback_days)).select(
        *IDENTITY, X.status_label("status_code").alias("status"), "invoice_ymd", "current_account",
        "expected_account", "run_date",
    )


def findings_history(by_run: DataFrame, runs: Sequence[dt.datetime], lookback_days: int) -> DataFrame:
    """Per finding, the dates of the runs that found it, and whether it left the audit by age."""
    dates = F.array(*[F.lit(r.date()) for r in runs])
    grouped = by_run.groupBy(*IDENTITY).agg(
        F.max("status").alias("status"), F.array_sort(F.collect_set("run_date")).alias("run_dates"),
        F.max("invoice_ymd").alias("_ymd"),
    )
    following = F.get(dates, F.array_position(dates, F.element_at("run_dates", -1)).cast("int"))
    aged = (F.col("status") == "Invoiced") & (F.col("_ymd") < cutoff_ymd(following, lookback_days))
    return grouped.select(*IDENTITY, "status", "run_dates", F.coalesce(aged, F.lit(False)).alias("aged_out"))
