"""Small hand-made dealer tables for golden cases, audited by the given account rules. All other
codes, names and addresses are made up for the tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from ledgerlens.schemas import ACCOUNT_RULES, INVOICE_HEADERS, INVOICE_LINES, ROUTING_RULES, UNITS
from ledgerlens.sources.tables import AuditInputs

_given = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "account_rules.parquet"))
RULES = [(r["rule_key"], r["sold_type"], r["account_prefix"]) for r in _given.to_pylist()]
RULES_BY_KEY = {key: sold_type for key, sold_type, _ in RULES}


def account(sale_cc: str, condition: str = "N") -> str:
    """The over-allowance account that follows from a sale's cost centre and unit condition."""
    return next(p for key, _, p in RULES if key == sale_cc[0] + condition) + sale_cc[1:]


def allowance(sale_cc: str, condition: str = "N") -> tuple[str, str]:
    """The same as account and cost centre."""
    whole = account(sale_cc, condition)
    return whole[:5], whole[5:]


# Made-up routes: branches and two override salespeople.
ROUTES = [
    ("01", "Desk A", "a@example.com"),
    ("02", "Desk B", "b@example.com"),
    ("071", "Desk B", "b@example.com"),
    ("KB", "Desk C", "c@example.com"),
]

HEADER = dict(company="01", division="01", branch="01", invoice_no="0000001", status_code="P",
              invoice_ymd=0, customer_no="C1", customer_name="Made Up Farms", entered_at=None)
SALE = dict(company="01", division="01", branch="01", invoice_no="0000001", segment=1,
            line_type="L", seq=1, stock_no="S1", sale_acct="40120", sale_cc="201",
            allowance_acct="", allowance_cc="", description="sold unit")
TRADE = dict(company="01", division="01", branch="01", invoice_no="0000001", segment=1,
             line_type="T", seq=2, stock_no="T1", sale_acct="", sale_cc="",
             allowance_acct="99999", allowance_cc="999", description="trade-in")
UNIT = dict(company="01", division="01", stock_no="S1", unit_condition="N", salesperson="010",
            make="M", model="X", model_year=2020, serial_no="SN1")


def rows(schema, dicts):
    return [tuple(d.get(f.name) for f in schema.fields) for d in dicts]


def inputs(spark, lines=None, headers=None, units=None, rules=RULES, routes=ROUTES) -> AuditInputs:
    lines = [SALE, TRADE] if lines is None else lines
    headers = [HEADER] if headers is None else headers
    units = [UNIT] if units is None else units
    return AuditInputs(
        lines=spark.createDataFrame(rows(INVOICE_LINES, lines), INVOICE_LINES),
        headers=spark.createDataFrame(rows(INVOICE_HEADERS, headers), INVOICE_HEADERS),
        units=spark.createDataFrame(rows(UNITS, units), UNITS),
        rules=spark.createDataFrame(rules, ACCOUNT_RULES),
        routes=spark.createDataFrame(routes, ROUTING_RULES),
    )


def line(base: dict, **changes) -> dict:
    out = dict(base)
    out.update(changes)
    return out
