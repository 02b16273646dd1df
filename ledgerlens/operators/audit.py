"""The account audit: pair each trade-in line with the sale lines of its segment, derive the
account the trade-in should carry from the unit sold, and keep the mismatches.

Plan shape. Trade lines are de-duplicated and joined to the in-scope headers on the invoice
key; sale lines are joined to the unit master on the unit key (hot stock numbers such as the
shared non-stock placeholder go through a broadcast) and to the broadcast rule table; the two
sides then meet on the segment key. Every join is an equi-join on plain columns, so filters on
type, status and date reach the Parquet scan and the description column is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.lookups import hot_key_values, lookup_join, skew_split_join
from ledgerlens.schemas import FINDING_COLUMNS, INVOICE_KEY, LINE_KEY, SEGMENT_KEY, UNIT_KEY
from ledgerlens.settings import AuditSettings


def lookback_cutoff(as_of: dt.date, days: int) -> int:
    """``as_of`` minus ``days`` as a ``yyyyMMdd`` integer, the form invoice dates are stored in."""
    d = as_of - dt.timedelta(days=days)
    return d.year * 10000 + d.month * 100 + d.day


def raw_sale_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with their copies."""
    return lines.where(F.col("line_type") == "L")


def sale_lines(lines: DataFrame) -> DataFrame:
    """Distinct sale lines (type ``L``) with the columns the audit needs."""
    return (
        raw_sale_lines(lines)
        .select(*LINE_KEY, "stock_no", "sale_acct", "sale_cc")
        .distinct()
    )


def trade_lines(lines: DataFrame) -> DataFrame:
    """Distinct trade-in lines (type ``T``) whose over-allowance account is not blank."""
    return (
        lines.where(
            (F.col("line_type") == "T")
            & F.col("allowance_acct").isNotNull()
            & (F.rtrim("allowance_acct") != "")
        )
        .select(*LINE_KEY, "stock_no", "allowance_acct", "allowance_cc")
        .distinct()
    )


def invoices_in_scope(headers: DataFrame, cutoff_ymd: int) -> DataFrame:
    """Distinct headers the audit looks at: pending and released at any date, invoiced on or
    after the cutoff (compared as integers, so a NULL date is out)."""
    code = F.col("status_code")
    return (
        headers.where(code.isin("P", "R") | ((code == "I") & (F.col("invoice_ymd") >= cutoff_ymd)))
        .select(*INVOICE_KEY, "status_code", "invoice_ymd")
        .distinct()
    )


def trades_with_headers(trades: DataFrame, headers: DataFrame) -> DataFrame:
    """Trade lines with their header's status and date; lines without a header are dropped."""
    hdr = headers.select(*INVOICE_KEY, "status_code", "invoice_ymd").distinct()
    return trades.join(hdr, INVOICE_KEY, "inner")


def unit_lookup(units: DataFrame) -> DataFrame:
    return units.select(*UNIT_KEY, "unit_condition", "salesperson")


def sales_with_units(
    sales: DataFrame, units: DataFrame, how: str = "left", hot_share: float | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Sale lines with the condition and salesperson of their unit (exact key match).

    ``hot_share`` set: stock numbers holding at least that share of the sale lines are joined
    through a broadcast instead of landing in one shuffle partition. They are counted on
    ``counted`` if given: the raw sale lines, whose copies need not be removed for that.
    """
    lookup = unit_lookup(units)
    rows = sales if counted is None else counted
    hot = hot_key_values(rows.select(*UNIT_KEY), UNIT_KEY, hot_share) if hot_share else []
    joined = skew_split_join(sales, lookup, UNIT_KEY, how, hot)
    return joined.select(*sales.columns, "unit_condition", "salesperson")


def expected_accounts(sales_units: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """Sale lines with their rule key, sold type and the account their trade-ins should carry."""
    keyed = sales_units.withColumn("rule_key", X.rule_key("sale_cc", "unit_condition"))
    rule_cols = rules.select("rule_key", "sold_type", "account_prefix")
    joined = lookup_join(keyed, rule_cols, "rule_key", how)
    return joined.withColumn(
        "expected_account",
        F.when(F.col("account_prefix").isNotNull(), X.expected_account("account_prefix", "sale_cc")),
    ).drop("account_prefix")


def audit_partners(
    lines: DataFrame, units: DataFrame, rules: DataFrame, hot_share: float | None = None,
) -> DataFrame:
    """Sale lines that can drive the audit: a unit and a matching rule exist.

    One row per distinct sale line, keyed by segment, with the partner's own columns renamed
    so they sit beside the trade line's.
    """
    with_units = sales_with_units(sale_lines(lines), units, "inner", hot_share, raw_sale_lines(lines))
    enriched = expected_accounts(with_units, rules, "inner")
    return enriched.select(
        *SEGMENT_KEY,
        F.col("seq").alias("sale_seq"),
        F.col("stock_no").alias("sold_unit"),
        "sale_acct",
        "sale_cc",
        "salesperson",
        "unit_condition",
        "sold_type",
        "expected_account",
    )


def trades_on(lines: DataFrame, headers: DataFrame, with_uncoded: bool = False) -> DataFrame:
    """Trade lines on the given (distinct) headers; without a cost centre, and so with a NULL
    current account, only if ``with_uncoded``."""
    trades = trade_lines(lines)
    if not with_uncoded:
        trades = trades.where(F.col("allowance_cc").isNotNull())
    return (
        trades.join(headers, INVOICE_KEY, "inner")
        .withColumn("current_account", X.compose_codes("allowance_acct", "allowance_cc"))
    )


def scoped_trades(
    lines: DataFrame, headers: DataFrame, cutoff_ymd: int, with_uncoded: bool = False,
) -> DataFrame:
    """Trade lines on an invoice in scope (see ``trades_on``)."""
    return trades_on(lines, invoices_in_scope(headers, cutoff_ymd), with_uncoded)


def headers_with_status(headers: DataFrame, codes: list[str]) -> DataFrame:
    """Distinct headers with one of the status codes, at any date."""
    return (
        headers.where(F.col("status_code").isin(*codes))
        .select(*INVOICE_KEY, "status_code", "invoice_ymd")
        .distinct()
    )


def audit_pairs(
    lines: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame,
    settings: AuditSettings, partners: DataFrame | None = None,
) -> DataFrame:
    """Every (in-scope trade line, partner sale line) of the same segment, before the
    mismatch test."""
    cutoff = lookback_cutoff(settings.as_of, settings.lookback_days)
    if partners is None:
        partners = audit_partners(lines, units, rules, settings.hot_key_share)
    return scoped_trades(lines, headers, cutoff).join(partners, SEGMENT_KEY, "inner")


def project_findings(pairs: DataFrame) -> DataFrame:
    """The finding columns of mismatching pairs, in the stored table's order."""
    return pairs.select(
        X.trade_key().alias("trade_key"),
        X.status_label("status_code").alias("status"),
        "branch",
        "invoice_no",
        X.invoice_date("invoice_ymd").alias("invoice_date"),
        "segment",
        F.col("stock_no").alias("trade_in"),
        "sold_unit",
        X.compose_codes("sale_acct", "sale_cc").alias("sale_account"),
        "sold_type",
        "salesperson",
        "current_account",
        "expected_account",
        "company",
        "division",
        "line_type",
        "seq",
    )


def account_mismatches(pairs: DataFrame) -> DataFrame:
    """Pairs whose current account differs from the expected one (a NULL on either side drops the pair)."""
    return pairs.where(F.col("current_account") != F.col("expected_account"))


def audit_accounts(
    lines: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame,
    settings: AuditSettings, partners: DataFrame | None = None,
) -> DataFrame:
    """Findings: one row per mismatching (trade line, partner); repeats from distinct partners stay."""
    pairs = audit_pairs(lines, headers, units, rules, settings, partners)
    return project_findings(account_mismatches(pairs)).select(*FINDING_COLUMNS)


def pair_trades_with_sales(lines: DataFrame) -> DataFrame:
    """Each trade line with every sale line of its segment; a trade line without one keeps a
    single row with NULL sale columns."""
    sales = sale_lines(lines).select(
        *SEGMENT_KEY,
        F.col("seq").alias("sale_seq"),
        F.col("stock_no").alias("sold_unit"),
        "sale_cc",
    )
    return trade_lines(lines).select(*LINE_KEY).join(sales, SEGMENT_KEY, "left")


def segment_expectations(partners: DataFrame) -> DataFrame:
    """Per segment: partner count, distinct expected accounts (count and sorted list).

    The set of a segment is bounded by the rule table times the cost-centre suffixes, and it is
    built map-side, so even a very large segment sends one small set per task.
    """
    agg = partners.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("n_partners"),
        F.array_sort(F.collect_set("expected_account")).alias("expected_accounts"),
    )
    return agg.withColumn("n_expected", F.size("expected_accounts").cast("bigint"))
