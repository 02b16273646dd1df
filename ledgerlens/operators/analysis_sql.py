"""DuckDB statements stating what the report queries return (default settings)."""

from ledgerlens.operators.audit_sql import FINDINGS_CTE, audit_chain
from ledgerlens.operators.repair_sql import CORRECTED_LINES_SELECT, REPAIR_CTE

KEY = "company, division, branch, invoice_no, segment, line_type, seq"

FINDINGS_BY_BRANCH_STATUS_SQL = FINDINGS_CTE + f"""
SELECT branch, status, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT ({KEY})) AS BIGINT) AS trade_lines
FROM findings GROUP BY ALL"""

SALESPERSON_ERROR_RATES_SQL = FINDINGS_CTE + """
SELECT rtrim(salesperson, ' ') AS salesperson, CAST(count(*) AS BIGINT) AS audited,
       CAST(count(*) FILTER (WHERE current_account <> expected_account) AS BIGINT) AS miscoded,
       count(*) FILTER (WHERE current_account <> expected_account) / count(*) AS rate
FROM pairs GROUP BY 1"""

MISCODING_MATRIX_SQL = FINDINGS_CTE + """
SELECT sold_type, expected_account, current_account, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT branch) AS BIGINT) AS branches
FROM findings GROUP BY ALL"""

UNAUDITED_TRADE_LINES_SQL = f"""
WITH l AS MATERIALIZED (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT * FROM l WHERE line_type = 'T'),
h AS (SELECT DISTINCT company, division, branch, invoice_no,
             coalesce(status_code IN ('P', 'R') OR (status_code = 'I' AND invoice_ymd >= 20260601), false)
               AS in_scope
      FROM invoice_headers),
s AS (
  SELECT l.company, l.division, l.branch, l.invoice_no, l.segment,
         count(*) AS n_sales, count(u.stock_no) AS n_units,
         count(r.rule_key) AS n_partners
  FROM l LEFT JOIN units u
    ON l.company = u.company AND l.division = u.division AND l.stock_no = u.stock_no
  LEFT JOIN account_rules r
    ON u.stock_no IS NOT NULL AND length(l.sale_cc) > 0
       AND r.rule_key = substring(l.sale_cc, 1, 1) || u.unit_condition
  WHERE l.line_type = 'L' GROUP BY ALL),
j AS (
  SELECT t.*, h.in_scope, s.n_sales, s.n_units, s.n_partners
  FROM t LEFT JOIN h USING (company, division, branch, invoice_no)
  LEFT JOIN s USING (company, division, branch, invoice_no, segment)),
r AS (
  SELECT {KEY},
    CASE WHEN allowance_acct IS NULL OR rtrim(allowance_acct, ' ') = '' THEN 'blank_account'
         WHEN in_scope IS NULL THEN 'no_header'
         WHEN NOT in_scope THEN 'out_of_scope'
         WHEN allowance_cc IS NULL THEN 'current_null'
         WHEN coalesce(n_sales, 0) = 0 THEN 'no_sale_line'
         WHEN n_units = 0 THEN 'no_unit'
         WHEN n_partners = 0 THEN 'no_rule' END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL"""

UNITS_MISSING_FROM_MASTER_SQL = """
WITH s AS (SELECT DISTINCT * FROM invoice_lines WHERE line_type = 'L'),
m AS (SELECT company, division, stock_no, count(*) AS sale_lines
      FROM s ANTI JOIN units u USING (company, division, stock_no) GROUP BY ALL)
SELECT m.company, m.division, m.stock_no, CAST(m.sale_lines AS BIGINT) AS sale_lines,
       EXISTS (SELECT 1 FROM units u WHERE u.company = m.company AND u.stock_no = m.stock_no)
         AS other_division
FROM m"""

INVOICED_FINDINGS_AGING_SQL = FINDINGS_CTE + f"""
SELECT DISTINCT {KEY}, invoice_date,
       CAST(date_diff('day', invoice_date, DATE '2026-07-01') AS INTEGER) AS age_days,
       CAST(30 - date_diff('day', invoice_date, DATE '2026-07-01') AS INTEGER) AS days_left
FROM findings WHERE status = 'Invoiced'"""

# Pairs keep the raw date, which the findings do not; count per as-of date from the pairs.
LOOKBACK_SWEEP_SQL = "WITH" + audit_chain(cutoff=20260502) + """,
d AS (SELECT CAST(x AS DATE) AS as_of,
             CAST(strftime(CAST(x AS DATE) - INTERVAL 30 DAY, '%Y%m%d') AS INTEGER) AS cutoff
      FROM generate_series(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) g(x)),
m AS (SELECT status_code, invoice_ymd FROM pairs WHERE current_account <> expected_account)
SELECT d.as_of,
       CASE m.status_code WHEN 'P' THEN 'Pending' WHEN 'R' THEN 'Released'
                          WHEN 'I' THEN 'Invoiced' END AS status,
       CAST(count(*) AS BIGINT) AS findings
FROM m JOIN d ON m.status_code <> 'I' OR m.invoice_ymd >= d.cutoff
GROUP BY ALL"""

DUPLICATE_LINE_ROWS_SQL = f"""
WITH v AS (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT {KEY}, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions
FROM v GROUP BY ALL HAVING sum(n) >= 2"""

VERIFY_REPAIR_SQL = (
    REPAIR_CTE + ",\ncorrected AS MATERIALIZED (" + CORRECTED_LINES_SELECT + ")," +
    audit_chain("_v", "SELECT * FROM corrected") + f"""
SELECT f.*, coalesce(c.held, false) AS held
FROM findings_v f LEFT JOIN (SELECT {KEY}, held FROM corrections WHERE held) c USING ({KEY})"""
)
