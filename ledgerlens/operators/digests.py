"""HTML digests and the outbox of mail messages.

Rows are rendered to ``<tr>`` text with native string functions, numbered per recipient in
digest order, folded into pages of bounded size in parallel, and only the finished pages are
concatenated into a recipient's document. No message is sent: the outbox table is the
hand-off to whatever mail service the dealer uses.
"""

from __future__ import annotations

import datetime as dt
import html
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.ordering import positions_within_groups, sorted_runs
from ledgerlens.operators.routing import (
    complete_recipients, digest_order, present_columns, recipient_directory, with_recipient,
)
from ledgerlens.schemas import LINE_KEY, REPORT_COLUMNS

# Headings that are not simply the column's name in words.
SPECIAL_HEADINGS = {"invoice_no": "Invoice", "trade_in": "Trade-in"}

DEFAULT_PAGE_ROWS = 5000

_STYLE = (
    "<style>body{font-family:Arial,sans-serif;font-size:13px}"
    "table{border-collapse:collapse}th,td{border:1px solid #999;padding:3px 6px}"
    "th{background:#e9ecef}</style>"
)


def column_heading(column: str) -> str:
    return SPECIAL_HEADINGS.get(column, column.replace("_", " ").capitalize())


def _cells(df: DataFrame, columns: Iterable[str]) -> Column:
    dtypes = dict(df.dtypes)
    return F.array(*[X.cell_text(c, dtypes[c]) for c in columns]).cast("array<string>")


def _table_row(cells: str, colour: Column, tag: str = "td") -> Column:
    opening = F.when(
        colour.isNotNull(), F.concat(F.lit('<tr style="background-color:'), colour, F.lit('">'))
    ).otherwise(F.lit("<tr>"))
    inner = F.transform(cells, lambda c: F.concat(F.lit(f"<{tag}>"), c, F.lit(f"</{tag}>")))
    return F.concat(opening, F.array_join(inner, ""), F.lit("</tr>"))


def render_rows(
    routed: DataFrame, colors: Iterable[tuple[str, str]], columns: Iterable[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Each routed finding as its escaped report cells and one coloured HTML table row; columns
    that the findings lack are left out."""
    celled = routed.withColumn("cells", _cells(routed, present_columns(routed, columns)))
    return celled.withColumn("html_row", _table_row("cells", X.status_color("status", colors)))


def configured_report(
    routed: DataFrame, columns: Iterable[str], priority: Iterable[str], colors: Iterable[tuple[str, str]],
) -> DataFrame:
    """Each auditor's report as rows of cells: the column names at position 0, then the findings.

    Columns that the findings lack are left out.
    """
    columns = present_columns(routed, columns)
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    rows = r.select(
        "recipient", "status", "invoice_no", *LINE_KEY[:3], *LINE_KEY[4:], "sold_unit", "sale_account",
        _cells(r, columns).alias("cells"), X.status_color("status", colors).alias("color"),
    )
    numbered = positions_within_groups(rows, ["recipient"], digest_order(list(priority)))
    heading = numbered.where(F.col("position") == 1).select(
        "recipient", F.lit(0).alias("position"), F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("cells"),
        F.lit(None).cast("string").alias("color"),
    )
    return heading.unionByName(numbered.select("recipient", "position", "cells", "color"))


def report_documents(report: DataFrame, page_rows: int = DEFAULT_PAGE_ROWS) -> DataFrame:
    """One HTML table per recipient from the rows of ``configured_report``, joined page by page."""
    row = F.when(F.col("position") == 0, _table_row("cells", F.col("color"), "th")).otherwise(
        _table_row("cells", F.col("color"))
    )
    pages = report.withColumn("html_row", row).groupBy(
        "recipient", F.floor(F.col("position") / page_rows).alias("_page")
    ).agg(_ordered_concat(F.collect_list(F.struct("position", "html_row")), "html_row").alias("_html"))
    table = _ordered_concat(F.collect_list(F.struct("_page", "_html")), "_html")
    return pages.groupBy("recipient").agg(
        F.concat(F.lit("<table>"), table, F.lit("</table>")).alias("html_body")
    )


def _ordered_concat(items: Column, text: str) -> Column:
    """Concatenate the ``text`` field of collected structs, ordered by their first field."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[text]), "")


def _pages(rows: DataFrame, group_col: str, order: list, page_rows: int) -> DataFrame:
    """Per group: pages of at most ``page_rows`` consecutive rows in ``order``, each with its
    ``<tr>`` text, first sort id and row count.

    The rows are range-sorted, so a large group spreads over many tasks; ids are consecutive
    within a task and jump between tasks, so a page never spans two and pages are built in
    parallel.
    """
    runs = sorted_runs(rows, [group_col], order)
    paged = runs.withColumn("_page", F.floor(F.col("_mid") / page_rows))
    return paged.groupBy(group_col, "_page").agg(
        _ordered_concat(F.collect_list(F.struct("_mid", "html_row")), "html_row").alias("_html"),
        F.min("_mid").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )


def assemble_tables(
    rows: DataFrame, group_col: str, order: list, page_rows: int = DEFAULT_PAGE_ROWS,
) -> DataFrame:
    """Per group: its ``<tr>`` rows concatenated in ``order``, plus the row count.

    Pages are concatenated in parallel; the last step per group only joins finished page
    strings in sort order.
    """
    return _pages(rows, group_col, order, page_rows).groupBy(group_col).agg(
        _ordered_concat(F.collect_list(F.struct("_first", "_html")), "_html").alias("rows_html"),
        F.sum("_n").alias("total"),
    )


def digest_pages(
    routed: DataFrame,
    priority: Iterable[str],
    colors: Iterable[tuple[str, str]],
    role: str = "Settlement Auditor",
    branch: str = "All",
    page_rows: int = DEFAULT_PAGE_ROWS,
    columns: Iterable[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Each auditor's digest rows as numbered pages of at most ``page_rows`` rows.

    The same rows, recipients and order as the auditor digests, but no value grows with a
    recipient's share of the findings: a recipient with a huge backlog gets many bounded
    pages instead of one huge document. Pages are numbered by a distributed sort, not a
    window per recipient. Concatenating a recipient's ``html_rows`` by ``page`` gives exactly
    the table rows of that recipient's digest.
    """
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    pages = _pages(render_rows(r, colors, columns), "recipient", digest_order(list(priority)), page_rows)
    pages = pages.withColumnRenamed("_first", "_start")
    numbered = positions_within_groups(
        pages, ["recipient"], [F.col("_start").asc()], "page", size_name="page_count"
    )
    # One row per usable address of the routing table: bounded by that lookup table, not by
    # the findings, so the pages are never shuffled by recipient to meet it.
    names = complete_recipients(recipient_directory(routed, role, branch)).select(
        F.col("email").alias("recipient"), "name"
    )
    return numbered.join(F.broadcast(names), "recipient").select(
        "recipient",
        "name",
        "page",
        "page_count",
        F.col("_n").cast("bigint").alias("rows"),
        F.col("_html").alias("html_rows"),
    )


def html_document(
    title: Column, subtitle: Column, stamp: Column, rows_html: Column, columns: Iterable[str] = REPORT_COLUMNS,
) -> Column:
    """A complete HTML document around the table rows."""
    head = "".join(f"<th>{html.escape(column_heading(c))}</th>" for c in columns)
    return F.concat(
        F.lit('<!DOCTYPE html><html><head><meta charset="utf-8"><title>'),
        X.html_escape(title),
        F.lit("</title>" + _STYLE + "</head><body><h2>"),
        X.html_escape(title),
        F.lit("</h2><p>"),
        X.html_escape(subtitle),
        F.lit("</p><p>Generated "),
        stamp,
        F.lit("</p><table><thead><tr>" + head + "</tr></thead><tbody>"),
        rows_html,
        F.lit("</tbody></table></body></html>"),
    )


def _stamp(generated_at: dt.datetime) -> Column:
    return F.date_format(F.lit(generated_at).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")


def auditor_headings(name: Column, total: Column, auto_fixed: Column) -> tuple[Column, Column, Column]:
    """Subject, title and subtitle of an auditor's digest."""
    subject = F.format_string(
        "Trade-in allowance audit for %s: %d findings, %d corrected automatically",
        name, total, auto_fixed,
    )
    title = F.concat(F.lit("Trade-in allowance audit - "), name)
    subtitle = F.format_string(
        "%d findings need your review; %d of them were corrected automatically.", total, auto_fixed,
    )
    return subject, title, subtitle


def auditor_digests(
    routed: DataFrame,
    priority: Iterable[str],
    colors: Iterable[tuple[str, str]],
    generated_at: dt.datetime,
    role: str = "Settlement Auditor",
    branch: str = "All",
    fixed_lines: DataFrame | None = None,
    page_rows: int = DEFAULT_PAGE_ROWS,
    columns: Iterable[str] = REPORT_COLUMNS,
) -> DataFrame:
    """One prioritised digest per usable auditor address.

    ``auto_fixed`` counts the findings on pending or released invoices, or, when
    ``fixed_lines`` (line keys the repair changed) is given, the findings on those lines.
    """
    priority, columns = list(priority), present_columns(routed, columns)
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    if fixed_lines is not None:
        flagged = r.join(
            fixed_lines.select(*LINE_KEY).distinct().withColumn("_fixed", F.lit(True)), LINE_KEY, "left"
        )
        fixed = F.col("_fixed").isNotNull()
    else:
        flagged = r
        fixed = F.col("status").isin("Pending", "Released")
    counts = flagged.groupBy("recipient").agg(F.count_if(fixed).alias("auto_fixed"))
    tables = assemble_tables(render_rows(r, colors, columns), "recipient", digest_order(priority), page_rows)
    names = complete_recipients(recipient_directory(routed, role, branch)).select(
        F.col("email").alias("recipient"), "name"
    )
    j = tables.join(counts, "recipient").join(names, "recipient")
    subject, title, subtitle = auditor_headings(F.col("name"), F.col("total"), F.col("auto_fixed"))
    return j.select(
        "recipient",
        "name",
        F.col("total").cast("bigint").alias("total"),
        F.col("auto_fixed").cast("bigint").alias("auto_fixed"),
        subject.alias("subject"),
        html_document(title, subtitle, _stamp(generated_at), F.col("rows_html"), columns).alias("html_body"),
    )


def reviewer_digest(
    routed: DataFrame,
    reviewer: str,
    priority: Iterable[str],
    colors: Iterable[tuple[str, str]],
    generated_at: dt.datetime,
    page_rows: int = DEFAULT_PAGE_ROWS,
    columns: Iterable[str] = REPORT_COLUMNS,
) -> DataFrame:
    """One digest of every invoiced finding for the reviewer, or no row when there are none."""
    columns = present_columns(routed, columns)
    inv = routed.where(F.col("status") == "Invoiced").withColumn("recipient", F.lit(reviewer))
    tables = assemble_tables(render_rows(inv, colors, columns), "recipient", digest_order(priority), page_rows)
    subject = F.format_string(
        "Invoiced trade-in findings needing a manual journal: %d", F.col("total")
    )
    subtitle = F.format_string(
        "%d findings are on invoiced invoices and were not corrected automatically.",
        F.col("total"),
    )
    title = F.lit("Invoiced trade-in allowance findings")
    return tables.select(
        "recipient",
        F.col("total").cast("bigint").alias("total"),
        subject.alias("subject"),
        html_document(title, subtitle, _stamp(generated_at), F.col("rows_html"), columns).alias("html_body"),
    )


def clean_cc_list(cc: Iterable[str]) -> Column:
    """CC addresses stripped, blanks dropped; NULL when none remain."""
    arr = F.array(*[F.lit(c) for c in cc]).cast("array<string>")
    kept = F.filter(F.transform(arr, lambda a: X.strip_unicode(a)), lambda a: a != "")
    return F.when(F.size(kept) > 0, kept)


def message_json(recipient: Column, cc: Column, subject: Column, body: Column) -> Column:
    """The mail message as JSON; the CC field is left out when ``cc`` is NULL."""
    def address(a):
        return F.struct(F.struct(a.alias("address")).alias("emailAddress"))

    message = F.struct(
        subject.alias("subject"),
        F.struct(F.lit("HTML").alias("contentType"), body.alias("content")).alias("body"),
        F.array(address(recipient)).alias("toRecipients"),
        F.transform(cc, address).alias("ccRecipients"),
    )
    return F.to_json(
        F.struct(message.alias("message"), F.lit(True).alias("saveToSentItems")),
        {"ignoreNullFields": "true"},
    )


def build_outbox(auditor: DataFrame, reviewer: DataFrame, cc: Iterable[str]) -> DataFrame:
    """One outbound message per digest; auditors get the CC list, the reviewer none."""
    cc_col = clean_cc_list(list(cc))
    a = auditor.select(
        F.lit("auditor").alias("kind"), "recipient", cc_col.alias("cc"), "subject", "html_body"
    )
    r = reviewer.select(
        F.lit("reviewer").alias("kind"), "recipient", F.lit(None).cast("array<string>").alias("cc"),
        "subject", "html_body",
    )
    box = a.unionByName(r)
    return box.withColumn(
        "payload_json",
        message_json(F.col("recipient"), F.col("cc"), F.col("subject"), F.col("html_body")),
    )
