"""Maintenance of the account rules: what a change would do, and what the accounts in use suggest."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators import audit as A
from ledgerlens.operators.checks import validate_account_rules
from ledgerlens.operators.lookups import lookup_join
from ledgerlens.schemas import ACCOUNT_RULES, LINE_KEY, SEGMENT_KEY


def propose_rules(
    rules: DataFrame, prefixes: Mapping[str, str], added: Iterable[tuple[str, str, str]],
) -> DataFrame:
    """``rules`` with new prefixes for existing keys and with whole rules added or replaced."""
    new = rules.sparkSession.createDataFrame(list(added), ACCOUNT_RULES)
    prefix = F.col("account_prefix")
    for key, value in prefixes.items():
        prefix = F.when(F.col("rule_key") == key, value).otherwise(prefix)
    kept = rules.join(F.broadcast(new), "rule_key", "left_anti").withColumn("account_prefix", prefix)
    return kept.select(*ACCOUNT_RULES.fieldNames()).unionByName(new)


def preview_rule_change(
    lines: DataFrame, headers: DataFrame, units: DataFrame, rules: DataFrame, proposed: DataFrame,
    cutoff_ymd: int, hot_share: float,
) -> DataFrame:
    """Trade lines whose findings would name other accounts under the proposed rules.

    Both rule tables are applied to the sale lines in one pass and reduced to one set of expected
    accounts per segment, so no (trade line, sale line) pair is built. Unusable rules are refused.
    """
    problems = validate_account_rules(proposed).take(10)
    if problems:
        raise ValueError(f"proposed account rules are unusable: {[tuple(p) for p in problems]}")
    both = rules.select("rule_key", F.col("account_prefix").alias("_before")).join(
        proposed.select("rule_key", F.col("account_prefix").alias("_after")), "rule_key", "full_outer"
    )
    sales = A.sales_with_units(A.sale_lines(lines), units, "inner", hot_share)
    keyed = lookup_join(sales.withColumn("rule_key", X.rule_key("sale_cc", "unit_condition")), both, "rule_key", "inner")
    segments = keyed.groupBy(*SEGMENT_KEY).agg(
        F.collect_set(X.expected_account("_before", "sale_cc")).alias("_before"),
        F.collect_set(X.expected_account("_after", "sale_cc")).alias("_after"),
    )

    def wrong(accounts: str):
        return F.array_sort(F.filter(accounts, lambda a: a != F.col("current_account")))

    return (
        A.scoped_trades(lines, headers, cutoff_ymd)
        .join(segments, SEGMENT_KEY)
        .select(
            *LINE_KEY, X.status_label("status_code").alias("status"), "current_account",
            wrong("_before").alias("expected_before"), wrong("_after").alias("expected_after"),
        )
        .where(F.col("expected_before") != F.col("expected_after"))
    )


def suggest_account_rules(lines: DataFrame, units: DataFrame, rules: DataFrame, hot_share: float) -> DataFrame:
    """Per rule key, the account prefix that trade lines beside such sales carry most often.

    Both sides are counted per segment first, and the counts multiplied, so pairs are never built.
    """
    prefix = F.substring(X.compose_codes("allowance_acct", "allowance_cc"), 1, 6)
    trades = A.trade_lines(lines).where(F.col("allowance_cc").isNotNull())
    used = trades.groupBy(*SEGMENT_KEY, prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("_trades"))
    sales = A.sales_with_units(A.sale_lines(lines), units, "inner", hot_share)
    sold = (
        sales.withColumn("rule_key", X.rule_key("sale_cc", "unit_condition"))
        .where(F.col("rule_key").isNotNull())
        .groupBy(*SEGMENT_KEY, "rule_key").agg(F.count(F.lit(1)).alias("_sales"))
    )
    pairs = used.join(sold, SEGMENT_KEY).groupBy("rule_key", "prefix").agg(
        F.sum(F.col("_trades") * F.col("_sales")).alias("_n")
    )
    best = F.min_by(F.struct("prefix", "_n"), F.struct(-F.col("_n"), "prefix"))
    keys = pairs.groupBy("rule_key").agg(F.sum("_n").alias("pairs"), best.alias("_best"))
    known = rules.select("rule_key", F.col("account_prefix").alias("rule_prefix"))
    return lookup_join(keys, known, "rule_key", "left").select(
        "rule_key", "pairs", F.col("_best.prefix").alias("used_prefix"),
        (F.col("_best._n") / F.col("pairs")).alias("share"), "rule_prefix",
    )
