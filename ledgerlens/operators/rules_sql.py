"""DuckDB statements that state what the rule maintenance queries return (default proposal)."""

from ledgerlens.operators.audit_sql import EXPECTED_ACCOUNTS_SQL, FINDINGS_CTE, TRADE_LINES_SQL

_LINE = "company, division, branch, invoice_no, segment, line_type, seq"

PREVIEW_RULE_CHANGE_SQL = FINDINGS_CTE + f""",
proposed AS (
  SELECT rule_key, CASE WHEN rule_key = '2U' THEN '441102' ELSE account_prefix END AS account_prefix
  FROM account_rules WHERE rule_key <> '2R'
  UNION ALL SELECT '2R', '441192'),
new_partners AS (
  SELECT s.company, s.division, s.branch, s.invoice_no, s.segment,
         r.account_prefix || substring(s.sale_cc, 2, 2) AS expected_account
  FROM lines s JOIN units u USING (company, division, stock_no)
  JOIN proposed r ON r.rule_key = substring(s.sale_cc, 1, 1) || u.unit_condition
  WHERE s.line_type = 'L' AND length(s.sale_cc) > 0),
accounts AS (
  SELECT {_LINE}, current_account, expected_account, 'before' AS rules FROM findings
  UNION ALL
  SELECT {_LINE}, current_account, expected_account, 'after'
  FROM trades JOIN new_partners USING (company, division, branch, invoice_no, segment)
  WHERE current_account <> expected_account),
sets AS (
  SELECT {_LINE}, current_account,
         coalesce(list_sort(list(DISTINCT expected_account) FILTER (rules = 'before')), []) AS expected_before,
         coalesce(list_sort(list(DISTINCT expected_account) FILTER (rules = 'after')), []) AS expected_after
  FROM accounts GROUP BY ALL)
SELECT {_LINE},
       CASE status_code WHEN 'P' THEN 'Pending' WHEN 'R' THEN 'Released' ELSE 'Invoiced' END AS status,
       s.current_account, expected_before, expected_after
FROM sets s JOIN (SELECT DISTINCT {_LINE}, status_code FROM trades) USING ({_LINE})
WHERE expected_before <> expected_after"""

SUGGEST_ACCOUNT_RULES_SQL = f"""
WITH t AS ({TRADE_LINES_SQL}), e AS ({EXPECTED_ACCOUNTS_SQL}),
pairs AS (
  SELECT e.rule_key, substring(t.allowance_acct || t.allowance_cc, 1, 6) AS prefix
  FROM t JOIN e USING (company, division, branch, invoice_no, segment)
  WHERE t.allowance_cc IS NOT NULL AND e.rule_key IS NOT NULL),
counted AS (SELECT rule_key, prefix, count(*) AS n FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY rule_key) AS pairs,
         row_number() OVER (PARTITION BY rule_key ORDER BY n DESC, prefix) AS place FROM counted)
SELECT k.rule_key, CAST(k.pairs AS BIGINT) AS pairs, k.prefix AS used_prefix, k.n / k.pairs AS share,
       r.account_prefix AS rule_prefix
FROM ranked k LEFT JOIN account_rules r USING (rule_key) WHERE place = 1"""
