"""Routing of findings to auditors and the per-auditor views the digests are built from.

The routing table is tiny and broadcast after a size check. Everything keyed by auditor is a
pre-aggregated group-by: a handful of addresses receive all findings, so each of these groups
is large, and only partial aggregates cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.lookups import lookup_join
from ledgerlens.operators.ordering import positions_within_groups
from ledgerlens.schemas import FINDING_COLUMNS, LINE_KEY, REPORT_COLUMNS


def route_findings(findings: DataFrame, routes: DataFrame, overrides: Iterable[str]) -> DataFrame:
    """Each finding with the name and address of its auditor, by override salesperson or else
    by branch; unrouted findings keep NULLs. No finding is dropped or repeated."""
    keyed = findings.withColumn("_route", X.route_key("salesperson", "branch", overrides))
    lookup = routes.select(F.col("route_key").alias("_route"), "name", "email")
    return lookup_join(keyed, lookup, "_route", "left").select(*FINDING_COLUMNS, "name", "email")


def clean_contacts(routes: DataFrame) -> DataFrame:
    """Routing contacts with a comparable address key (NULL when unusable) and a display name."""
    key = X.usable_address_key("email")
    return routes.select(
        "route_key",
        key.alias("email_key"),
        X.display_name("name", key).alias("display_name"),
    )


def with_recipient(routed: DataFrame) -> DataFrame:
    """Routed findings with ``recipient``, the usable address key (NULL when unusable)."""
    return routed.withColumn("recipient", X.usable_address_key("email"))


def recipient_directory(routed: DataFrame, role: str, branch: str) -> DataFrame:
    """One row per usable address with findings: the longest display name (ties to the
    alphabetically smallest), a fixed role and branch."""
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    named = r.withColumn("_name", X.display_name("name", "recipient"))
    best = F.min_by("_name", F.struct((-F.length("_name")).alias("l"), F.col("_name").alias("n")))
    return named.groupBy(F.col("recipient").alias("email")).agg(best.alias("name")).select(
        "email", "name", F.lit(role).alias("role"), F.lit(branch).alias("branch")
    )


def complete_recipients(directory: DataFrame) -> DataFrame:
    """Directory entries whose address, name, role and branch are all present and not blank;
    a digest is built only for these."""
    filled = [
        F.coalesce(X.strip_unicode(c), F.lit("")) != "" for c in ("email", "name", "role", "branch")
    ]
    keep = filled[0]
    for f in filled[1:]:
        keep = keep & f
    return directory.where(keep)


def recipient_counts(routed: DataFrame) -> DataFrame:
    """Per usable address: all its findings and those on pending or released invoices."""
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    return r.groupBy(F.col("recipient").alias("email")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isin("Pending", "Released")).alias("open"),
    )


def invoiced_count(findings: DataFrame) -> DataFrame:
    """One row with the number of invoiced findings, or no row when there are none."""
    return (
        findings.where(F.col("status") == "Invoiced")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
    )


def invoiced_findings(routed: DataFrame, columns: Iterable[str] = REPORT_COLUMNS) -> DataFrame:
    """Invoiced findings, routed or not, with the report columns; a missing column fails."""
    return routed.where(F.col("status") == "Invoiced").select(*columns)


def present_columns(df: DataFrame, columns: Iterable[str] = REPORT_COLUMNS) -> list[str]:
    """The configured columns that ``df`` has, in the configured order."""
    return [c for c in columns if c in df.columns]


def report_columns(df: DataFrame, columns: Iterable[str] = REPORT_COLUMNS) -> DataFrame:
    """``df`` with the configured columns that exist, in the configured order."""
    return df.select(*present_columns(df, columns))


def findings_for_recipient(routed: DataFrame, recipient: str) -> DataFrame:
    """One auditor's findings, matching the address regardless of case and surrounding space."""
    key = X.address_key(F.lit(recipient))
    match = (X.address_key("email") == key) & (F.length(key) > 0)
    return routed.where(match).select(*REPORT_COLUMNS)


def unrouted_findings(routed: DataFrame) -> DataFrame:
    """Findings that reach no auditor: no route matched, or the routed address is unusable."""
    reason = F.when(F.col("email").isNull(), "no_route").when(
        X.usable_address_key("email").isNull(), "bad_address"
    )
    return (
        routed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*FINDING_COLUMNS, "reason")
    )


def digest_order(priority: Iterable[str]) -> list:
    """Digest row order: status priority, newest invoice number first, then the line key."""
    return [
        X.status_rank("status", priority).desc(),
        F.col("invoice_no").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in LINE_KEY],
        F.col("sold_unit").asc_nulls_first(),
        F.col("sale_account").asc_nulls_first(),
    ]


def prioritize_findings(routed: DataFrame, priority: Iterable[str]) -> DataFrame:
    """Routed findings with a usable address, numbered 1..n per recipient in digest order."""
    r = with_recipient(routed).where(F.col("recipient").isNotNull())
    return positions_within_groups(r, ["recipient"], digest_order(priority))


def sorted_recipients(directory: DataFrame) -> DataFrame:
    """The directory in address order with a position.

    One row per auditor address, so its size is bounded by the routing table and a single
    ordered window is cheap.
    """
    w = Window.orderBy("email")
    return directory.select("email", "name", F.row_number().over(w).cast("int").alias("position"))
