"""Declared schemas, key column lists and report layout of the dealer tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

_S, _I, _L, _D, _T = StringType(), IntegerType(), LongType(), DateType(), TimestampType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVOICE_KEY = ["company", "division", "branch", "invoice_no"]
SEGMENT_KEY = INVOICE_KEY + ["segment"]
LINE_KEY = SEGMENT_KEY + ["line_type", "seq"]
UNIT_KEY = ["company", "division", "stock_no"]

_INVOICE_KEY_FIELDS = [("company", _S), ("division", _S), ("branch", _S), ("invoice_no", _S)]
_LINE_KEY_FIELDS = _INVOICE_KEY_FIELDS + [("segment", _I), ("line_type", _S), ("seq", _I)]
_LINE_VALUE_FIELDS = [
    ("stock_no", _S), ("sale_acct", _S), ("sale_cc", _S),
    ("allowance_acct", _S), ("allowance_cc", _S), ("description", _S),
]

INVOICE_LINES = _struct(*_LINE_KEY_FIELDS, *_LINE_VALUE_FIELDS)
LINE_COLUMNS = INVOICE_LINES.fieldNames()

INVOICE_HEADERS = _struct(
    *_INVOICE_KEY_FIELDS,
    ("status_code", _S), ("invoice_ymd", _I), ("customer_no", _S), ("customer_name", _S),
    ("entered_at", _T),
)
UNITS = _struct(
    ("company", _S), ("division", _S), ("stock_no", _S), ("unit_condition", _S),
    ("salesperson", _S), ("make", _S), ("model", _S), ("model_year", _I), ("serial_no", _S),
)
ACCOUNT_RULES = _struct(("rule_key", _S), ("sold_type", _S), ("account_prefix", _S))
ROUTING_RULES = _struct(("route_key", _S), ("name", _S), ("email", _S))
LINE_CHANGES = _struct(
    ("change_id", _L), ("entry_ts", _T), ("arrival_ts", _T), ("op", _S), ("user_id", _S),
    *_LINE_KEY_FIELDS, *_LINE_VALUE_FIELDS,
)

PAST_AUDITS = _struct(
    ("audit_id", _L), ("audited_on", _D), ("branch", _S), ("salesperson", _S), ("sale_cc", _S),
    ("unit_condition", _S), ("current_account", _S), ("expected_account", _S),
)
YARD_COUNTS = _struct(("count_id", _L), ("counted_on", _D), ("company", _S), ("branch", _S), ("serial_no", _S))

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_headers": INVOICE_HEADERS,
    "units": UNITS,
    "account_rules": ACCOUNT_RULES,
    "routing_rules": ROUTING_RULES,
    "line_changes": LINE_CHANGES,
    "past_audits": PAST_AUDITS,
    "yard_counts": YARD_COUNTS,
}

# The twelve columns an auditor sees in a digest, in display order.
REPORT_COLUMNS = [
    "status", "branch", "invoice_no", "invoice_date", "segment", "trade_in", "sold_unit",
    "sale_account", "sold_type", "salesperson", "current_account", "expected_account",
]

FINDINGS = _struct(
    ("trade_key", _S), ("status", _S), ("branch", _S), ("invoice_no", _S),
    ("invoice_date", _D), ("segment", _I), ("trade_in", _S), ("sold_unit", _S),
    ("sale_account", _S), ("sold_type", _S), ("salesperson", _S), ("current_account", _S),
    ("expected_account", _S), ("company", _S), ("division", _S), ("line_type", _S), ("seq", _I),
)
FINDING_COLUMNS = FINDINGS.fieldNames()

RUN_SUMMARY = _struct(
    ("findings", _L), ("pending", _L), ("released", _L), ("invoiced", _L),
    ("lines_corrected", _L), ("lines_held", _L), ("unrouted", _L), ("recipients", _L),
    ("messages", _L),
)
