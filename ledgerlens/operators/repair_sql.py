"""DuckDB statements stating what the repair queries return (default settings, mode hold)."""

from ledgerlens.operators.audit_sql import FINDINGS_CTE, audit_chain

LINE_KEY_COLS = "company, division, branch, invoice_no, segment, line_type, seq"

EXPECTATIONS = """,
expectations AS MATERIALIZED (
  SELECT company, division, branch, invoice_no, segment, count(*) AS n_partners,
         count(DISTINCT expected_account) AS n_expected, min(expected_account) AS only_expected
  FROM partners GROUP BY ALL),
open_lines AS MATERIALIZED (
  SELECT DISTINCT """ + LINE_KEY_COLS + """ FROM findings WHERE status IN ('Pending', 'Released')),
corrections AS MATERIALIZED (
  SELECT o.*, CAST(e.n_partners AS BIGINT) AS n_partners, CAST(e.n_expected AS BIGINT) AS n_expected,
         CASE WHEN e.n_expected = 1 THEN substring(e.only_expected, 1, 5) END AS new_acct,
         CASE WHEN e.n_expected = 1 THEN substring(e.only_expected, 6, 3) END AS new_cc,
         e.n_expected <> 1 AS held
  FROM open_lines o JOIN expectations e USING (company, division, branch, invoice_no, segment)),
changes AS MATERIALIZED (
  SELECT c.company, c.division, c.branch, c.invoice_no, c.segment, c.line_type, c.seq,
         l.allowance_acct AS old_acct, l.allowance_cc AS old_cc, c.new_acct, c.new_cc
  FROM corrections c JOIN lines l USING (""" + LINE_KEY_COLS + """)
  WHERE NOT c.held AND (l.allowance_acct IS DISTINCT FROM c.new_acct
                        OR l.allowance_cc IS DISTINCT FROM c.new_cc))"""

REPAIR_CTE = FINDINGS_CTE + EXPECTATIONS

CORRECTION_VALUES_SQL = REPAIR_CTE + "\nSELECT * FROM corrections"

CORRECTABLE_LINES_SQL = REPAIR_CTE + """
SELECT l.* FROM lines l SEMI JOIN open_lines o USING (""" + LINE_KEY_COLS + ")"

CHANGE_SET_SQL = REPAIR_CTE + "\nSELECT * FROM changes"

CORRECTED_LINES_SELECT = """
SELECT l.company, l.division, l.branch, l.invoice_no, l.segment, l.line_type, l.seq, l.stock_no,
       l.sale_acct, l.sale_cc,
       CASE WHEN c.seq IS NOT NULL THEN c.new_acct ELSE l.allowance_acct END AS allowance_acct,
       CASE WHEN c.seq IS NOT NULL THEN c.new_cc ELSE l.allowance_cc END AS allowance_cc,
       l.description
FROM lines l LEFT JOIN changes c USING (""" + LINE_KEY_COLS + ")"

APPLY_CORRECTIONS_SQL = REPAIR_CTE + CORRECTED_LINES_SELECT

CORRECTION_JOURNAL_SUMMARY_SQL = REPAIR_CTE + """
SELECT branch, old_acct || old_cc AS from_account, new_acct || new_cc AS to_account,
       CAST(count(*) AS BIGINT) AS lines
FROM changes GROUP BY ALL"""

AMBIGUOUS_TRADE_LINES_SQL = "WITH" + audit_chain(coded="") + """
SELECT """ + LINE_KEY_COLS + """, CAST(count(*) AS BIGINT) AS n_partners,
       list_sort(list_distinct(list(expected_account))) AS expected_accounts,
       any_value(current_account) AS current_account,
       any_value(CASE status_code WHEN 'P' THEN 'Pending' WHEN 'R' THEN 'Released'
                                  WHEN 'I' THEN 'Invoiced' END) AS status,
       coalesce(bool_or(current_account = expected_account), false) AS matches_one
FROM pairs GROUP BY ALL
HAVING count(DISTINCT expected_account) >= 2"""
