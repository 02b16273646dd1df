"""Checks of the extracts and rule tables before an audit, and quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.schemas import INVOICE_KEY


def issue_list(*checks: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the checks whose condition is true."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda x: x.isNotNull())))


def _problems(df: DataFrame, key: str, *checks: tuple[str, Column]) -> DataFrame:
    parts = [df.where(cond).select(key, F.lit(name).alias("problem")) for name, cond in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def validate_account_rules(rules: DataFrame) -> DataFrame:
    """(rule_key, problem) rows; empty when the rule table is usable."""
    dup = rules.groupBy("rule_key").count().where(F.col("count") > 1).select(
        "rule_key", F.lit("duplicate_key").alias("problem")
    )
    prefix = F.col("account_prefix")
    shape = _problems(
        rules,
        "rule_key",
        ("prefix_length", prefix.isNull() | (F.length(prefix) != 6)),
        ("family_mismatch", F.substring(prefix, 6, 1) != F.substring("rule_key", 1, 1)),
    )
    return dup.unionByName(shape).distinct()


def validate_routing_rules(routes: DataFrame) -> DataFrame:
    """(route_key, problem) rows: duplicate keys (fatal), unusable addresses and blank names."""
    dup = routes.groupBy("route_key").count().where(F.col("count") > 1).select(
        "route_key", F.lit("duplicate_key").alias("problem")
    )
    name = X.strip_unicode("name")
    shape = _problems(
        routes,
        "route_key",
        ("bad_email", X.usable_address_key("email").isNull()),
        ("blank_name", F.col("name").isNull() | (name == "")),
    )
    return dup.unionByName(shape).distinct()


def line_issues(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines with the sorted names of the checks they fail (empty when none)."""
    distinct = lines.distinct()
    keys = headers.select(*INVOICE_KEY).distinct().withColumn("_has_header", F.lit(True))
    j = distinct.join(keys, INVOICE_KEY, "left")
    t = F.col("line_type")
    issues = issue_list(
        ("sale_cc_invalid", (t == "L") & (F.col("sale_cc").isNull() | (F.length("sale_cc") != 3))),
        ("allowance_blank", (t == "T") & X.blank_or_null("allowance_acct")),
        ("allowance_cc_missing", (t == "T") & F.col("allowance_cc").isNull()),
        ("no_header", F.col("_has_header").isNull()),
        ("bad_type", ~t.isin("L", "T", "O")),
    )
    return j.withColumn("issues", issues).drop("_has_header")


def header_issues(headers: DataFrame) -> DataFrame:
    """Distinct headers with the parsed invoice date and the names of their problems."""
    h = (
        headers.select(*INVOICE_KEY, "status_code", "invoice_ymd")
        .distinct()
        .withColumn("invoice_date", X.invoice_date("invoice_ymd"))
    )
    ymd, code = F.col("invoice_ymd"), F.col("status_code")
    issues = issue_list(
        ("date_missing", (code == "I") & (ymd.isNull() | (ymd == 0))),
        ("date_invalid", ymd.isNotNull() & (ymd != 0) & F.col("invoice_date").isNull()),
        ("status_other", ~code.isin("P", "R", "I")),
    )
    return h.withColumn("issues", issues)


def unit_issues(units: DataFrame) -> DataFrame:
    """Units with the names of the checks they fail (empty when none)."""
    # Unit keys are unique in the master, so no de-duplication (and no shuffle) is needed.
    u = units
    cond, sp = F.col("unit_condition"), F.col("salesperson")
    issues = issue_list(
        ("condition_unknown", cond.isNull() | ~cond.isin("N", "U", "R")),
        ("condition_no_rule", cond == "R"),
        ("salesperson_missing", sp.isNull() | (F.trim(sp) == "")),
        ("salesperson_padded", sp != F.trim(sp)),
    )
    return u.withColumn("issues", issues)
