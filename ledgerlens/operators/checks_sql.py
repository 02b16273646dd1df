r"""DuckDB statements stating what the extract and rule-table checks return."""

INGEST_INVOICE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
h AS (SELECT DISTINCT company, division, branch, invoice_no, true AS has_header FROM invoice_headers),
j AS (SELECT l.*, h.has_header FROM l LEFT JOIN h USING (company, division, branch, invoice_no)),
i AS (
  SELECT company, division, branch, invoice_no, segment, line_type, seq,
         list_sort(list_distinct(list_filter([
           CASE WHEN line_type = 'L' AND (sale_cc IS NULL OR length(sale_cc) <> 3)
                THEN 'sale_cc_invalid' END,
           CASE WHEN line_type = 'T' AND (allowance_acct IS NULL OR rtrim(allowance_acct, ' ') = '')
                THEN 'allowance_blank' END,
           CASE WHEN line_type = 'T' AND allowance_cc IS NULL THEN 'allowance_cc_missing' END,
           CASE WHEN has_header IS NULL THEN 'no_header' END,
           CASE WHEN line_type NOT IN ('L', 'T', 'O') THEN 'bad_type' END
         ], lambda x: x IS NOT NULL))) AS issues
  FROM j)
SELECT * FROM i WHERE len(issues) > 0
"""

INGEST_INVOICE_HEADERS_SQL = """
WITH h AS (
  SELECT DISTINCT company, division, branch, invoice_no, status_code, invoice_ymd,
         CASE WHEN invoice_ymd BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(invoice_ymd AS VARCHAR), '%Y%m%d') AS DATE) END
           AS invoice_date
  FROM invoice_headers)
SELECT *, list_sort(list_distinct(list_filter([
         CASE WHEN status_code = 'I' AND (invoice_ymd IS NULL OR invoice_ymd = 0)
              THEN 'date_missing' END,
         CASE WHEN invoice_ymd IS NOT NULL AND invoice_ymd <> 0 AND invoice_date IS NULL
              THEN 'date_invalid' END,
         CASE WHEN status_code NOT IN ('P', 'R', 'I') THEN 'status_other' END
       ], lambda x: x IS NOT NULL))) AS issues
FROM h
"""

INGEST_UNITS_SQL = """
WITH i AS (
  SELECT company, division, stock_no, list_sort(list_distinct(list_filter([
           CASE WHEN unit_condition IS NULL OR unit_condition NOT IN ('N', 'U', 'R')
                THEN 'condition_unknown' END,
           CASE WHEN unit_condition = 'R' THEN 'condition_no_rule' END,
           CASE WHEN salesperson IS NULL OR trim(salesperson, ' ') = ''
                THEN 'salesperson_missing' END,
           CASE WHEN salesperson <> trim(salesperson, ' ') THEN 'salesperson_padded' END
         ], lambda x: x IS NOT NULL))) AS issues
  FROM (SELECT DISTINCT * FROM units))
SELECT * FROM i WHERE len(issues) > 0
"""

VALIDATE_ACCOUNT_RULES_SQL = """
SELECT rule_key, 'duplicate_key' AS problem FROM account_rules GROUP BY rule_key HAVING count(*) > 1
UNION
SELECT rule_key, 'prefix_length' FROM account_rules
WHERE account_prefix IS NULL OR length(account_prefix) <> 6
UNION
SELECT rule_key, 'family_mismatch' FROM account_rules
WHERE substring(account_prefix, 6, 1) <> substring(rule_key, 1, 1)
"""

VALIDATE_ROUTING_RULES_SQL = r"""
SELECT route_key, 'duplicate_key' AS problem FROM routing_rules GROUP BY route_key HAVING count(*) > 1
UNION
SELECT route_key, 'bad_email' FROM routing_rules
WHERE email IS NULL OR NOT contains(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@')
UNION
SELECT route_key, 'blank_name' FROM routing_rules
WHERE name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = ''
"""
