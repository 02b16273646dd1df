"""DuckDB statements that state what the audit queries return, for checking the Spark plans.

They run over views named after the extract tables, with the default settings (run date
2026-07-01, 30-day lookback, so the cutoff is 20260601). The audit is staged in materialised
steps; one flat five-way join makes DuckDB pick a poor join order.
"""

DEFAULT_CUTOFF = 20260601

_CHAIN = """
lines{s} AS MATERIALIZED ({source}),
hdr{s} AS MATERIALIZED (
  SELECT DISTINCT company, division, branch, invoice_no, status_code, invoice_ymd
  FROM invoice_headers
  WHERE status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= {cutoff})),
trades{s} AS MATERIALIZED (
  SELECT t.company, t.division, t.branch, t.invoice_no, t.segment, t.line_type, t.seq,
         t.stock_no, t.allowance_acct, t.allowance_cc, h.status_code, h.invoice_ymd,
         t.allowance_acct || t.allowance_cc AS current_account
  FROM lines{s} t JOIN hdr{s} h USING (company, division, branch, invoice_no)
  WHERE t.line_type = 'T' AND t.allowance_acct IS NOT NULL AND rtrim(t.allowance_acct, ' ') <> '' {coded}),
partners{s} AS MATERIALIZED (
  SELECT s.company, s.division, s.branch, s.invoice_no, s.segment, s.seq AS sale_seq,
         s.stock_no AS sold_unit, s.sale_acct, s.sale_cc, u.salesperson, u.unit_condition,
         r.sold_type, r.account_prefix || substring(s.sale_cc, 2, 2) AS expected_account
  FROM lines{s} s
  JOIN units u ON s.company = u.company AND s.division = u.division AND s.stock_no = u.stock_no
  JOIN account_rules r ON r.rule_key = substring(s.sale_cc, 1, 1) || u.unit_condition
  WHERE s.line_type = 'L' AND length(s.sale_cc) > 0),
pairs{s} AS MATERIALIZED (
  SELECT * FROM trades{s} JOIN partners{s} USING (company, division, branch, invoice_no, segment)),
findings{s} AS MATERIALIZED (
  SELECT
  company || division || branch || invoice_no || CAST(segment AS VARCHAR) || line_type
    || CAST(seq AS VARCHAR) AS trade_key,
  CASE status_code WHEN 'P' THEN 'Pending' WHEN 'R' THEN 'Released' WHEN 'I' THEN 'Invoiced' END
    AS status,
  branch, invoice_no,
  CASE WHEN invoice_ymd BETWEEN 10000000 AND 99999999
       THEN CAST(try_strptime(CAST(invoice_ymd AS VARCHAR), '%Y%m%d') AS DATE) END AS invoice_date,
  segment, stock_no AS trade_in, sold_unit, sale_acct || sale_cc AS sale_account, sold_type,
  salesperson, current_account, expected_account, company, division, line_type, seq
  FROM pairs{s} WHERE current_account <> expected_account)"""


def audit_chain(suffix: str = "", source: str = "SELECT DISTINCT * FROM invoice_lines",
                cutoff: int = DEFAULT_CUTOFF, coded: str = "AND t.allowance_cc IS NOT NULL") -> str:
    """CTEs ``lines``, ``hdr``, ``trades``, ``partners``, ``pairs`` and ``findings`` (each name
    followed by ``suffix``) auditing the lines selected by ``source``."""
    return _CHAIN.format(s=suffix, source=source, cutoff=cutoff, coded=coded)


FINDINGS_CTE = "WITH" + audit_chain()

AUDIT_ACCOUNTS_SQL = FINDINGS_CTE + "\nSELECT * FROM findings"

TRADE_LINES_SQL = """
SELECT DISTINCT company, division, branch, invoice_no, segment, line_type, seq, stock_no,
       allowance_acct, allowance_cc
FROM invoice_lines
WHERE line_type = 'T' AND allowance_acct IS NOT NULL AND rtrim(allowance_acct, ' ') <> ''
"""

INVOICES_IN_SCOPE_SQL = """
SELECT DISTINCT company, division, branch, invoice_no, status_code, invoice_ymd
FROM invoice_headers
WHERE status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= 20260601)
"""

TRADES_WITH_HEADERS_SQL = """
WITH t AS (""" + TRADE_LINES_SQL + """),
h AS (SELECT DISTINCT company, division, branch, invoice_no, status_code, invoice_ymd
      FROM invoice_headers)
SELECT t.*, h.status_code, h.invoice_ymd FROM t JOIN h USING (company, division, branch, invoice_no)
"""

SALES_WITH_UNITS_SQL = """
WITH s AS (SELECT DISTINCT company, division, branch, invoice_no, segment, line_type, seq,
                  stock_no, sale_acct, sale_cc
           FROM invoice_lines WHERE line_type = 'L')
SELECT s.*, u.unit_condition, u.salesperson
FROM s LEFT JOIN units u
  ON s.company = u.company AND s.division = u.division AND s.stock_no = u.stock_no
"""

PAIR_TRADES_WITH_SALES_SQL = """
WITH t AS (""" + TRADE_LINES_SQL + """),
s AS (SELECT DISTINCT company, division, branch, invoice_no, segment, seq AS sale_seq,
             stock_no AS sold_unit, sale_cc
      FROM invoice_lines WHERE line_type = 'L')
SELECT t.company, t.division, t.branch, t.invoice_no, t.segment, t.line_type, t.seq,
       s.sale_seq, s.sold_unit, s.sale_cc
FROM t LEFT JOIN s USING (company, division, branch, invoice_no, segment)
"""

EXPECTED_ACCOUNTS_SQL = """
WITH su AS (""" + SALES_WITH_UNITS_SQL + """),
k AS (SELECT *, CASE WHEN length(sale_cc) > 0 THEN substring(sale_cc, 1, 1) || unit_condition END
               AS rule_key FROM su)
SELECT k.company, k.division, k.branch, k.invoice_no, k.segment, k.line_type, k.seq, k.rule_key,
       r.sold_type, r.account_prefix || substring(k.sale_cc, 2, 2) AS expected_account
FROM k LEFT JOIN account_rules r ON k.rule_key = r.rule_key
"""

SALE_LINES_SQL = """
SELECT DISTINCT company, division, branch, invoice_no, segment, line_type, seq, stock_no,
       sale_acct, sale_cc
FROM invoice_lines WHERE line_type = 'L'
"""

ACCOUNT_MISMATCHES_SQL = "WITH" + audit_chain() + """
SELECT company, division, branch, invoice_no, segment, line_type, seq, sale_seq, sold_unit,
       status_code, invoice_ymd, current_account, expected_account
FROM pairs WHERE current_account <> expected_account"""
