r"""DuckDB statements stating what the routing and report queries return (default settings).

Address keys strip leading and trailing white space (ASCII classes here; the Spark side strips
all Unicode white space) and lower-case.
"""

from ledgerlens.operators.audit_sql import FINDINGS_CTE

ROUTED_CTE = FINDINGS_CTE + r""",
routed AS MATERIALIZED (
  SELECT f.*, r.name, r.email
  FROM findings f LEFT JOIN routing_rules r
    ON r.route_key = CASE WHEN rtrim(f.salesperson, ' ') IN ('071', 'KB')
                          THEN rtrim(f.salesperson, ' ') ELSE f.branch END),
keyed AS MATERIALIZED (
  SELECT *, CASE WHEN contains(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@')
                 THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS recipient
  FROM routed)"""

REPORT_COLS = (
    "status, branch, invoice_no, invoice_date, segment, trade_in, sold_unit, sale_account, "
    "sold_type, salesperson, current_account, expected_account"
)
FINDING_COLS = (
    "trade_key, " + REPORT_COLS + ", company, division, line_type, seq"
)

ROUTE_FINDINGS_SQL = ROUTED_CTE + "\nSELECT " + FINDING_COLS + ", name, email FROM routed"

INVOICED_FINDINGS_SQL = ROUTED_CTE + "\nSELECT " + REPORT_COLS + " FROM routed WHERE status = 'Invoiced'"

FINDINGS_FOR_RECIPIENT_SQL = ROUTED_CTE + r"""
SELECT """ + REPORT_COLS + r""" FROM routed
WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) = 'west.desk@example.com'"""

RECIPIENT_DIRECTORY_SQL = ROUTED_CTE + r""",
named AS (
  SELECT recipient, coalesce(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), recipient) AS nm
  FROM keyed WHERE recipient IS NOT NULL)
SELECT recipient AS email, first(nm ORDER BY length(nm) DESC, nm) AS name,
       'Settlement Auditor' AS role, 'All' AS branch
FROM named GROUP BY recipient"""

RECIPIENT_COUNTS_SQL = ROUTED_CTE + """
SELECT recipient AS email, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status IN ('Pending', 'Released')) AS BIGINT) AS open
FROM keyed WHERE recipient IS NOT NULL GROUP BY recipient"""

INVOICED_COUNT_SQL = FINDINGS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n FROM findings WHERE status = 'Invoiced' HAVING count(*) > 0"""

PRIORITIZE_FINDINGS_SQL = ROUTED_CTE + """
SELECT recipient,
       CAST(row_number() OVER (
         PARTITION BY recipient
         ORDER BY CASE status WHEN 'Invoiced' THEN 3 WHEN 'Released' THEN 2 WHEN 'Pending' THEN 1
                  ELSE 0 END DESC,
                  invoice_no DESC NULLS LAST, company, division, branch, invoice_no, segment,
                  line_type, seq, sold_unit NULLS FIRST, sale_account NULLS FIRST) AS INTEGER)
         AS position,
       status, company, division, branch, invoice_no, segment, line_type, seq, sold_unit,
       sale_account
FROM keyed WHERE recipient IS NOT NULL"""

SORTED_RECIPIENTS_SQL = RECIPIENT_DIRECTORY_SQL.replace(
    "SELECT recipient AS email, first(nm ORDER BY length(nm) DESC, nm) AS name,\n"
    "       'Settlement Auditor' AS role, 'All' AS branch\nFROM named GROUP BY recipient",
    """, directory AS (SELECT recipient AS email, first(nm ORDER BY length(nm) DESC, nm) AS name
                  FROM named GROUP BY recipient)
SELECT email, name, CAST(row_number() OVER (ORDER BY email) AS INTEGER) AS position FROM directory""",
)

CLEAN_CONTACTS_SQL = r"""
WITH k AS (SELECT route_key, name,
                  CASE WHEN contains(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@')
                       THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email_key
           FROM routing_rules)
SELECT route_key, email_key,
       coalesce(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), email_key) AS display_name
FROM k"""

UNROUTED_FINDINGS_SQL = ROUTED_CTE + """
SELECT """ + FINDING_COLS + """,
       CASE WHEN email IS NULL THEN 'no_route' ELSE 'bad_address' END AS reason
FROM keyed WHERE email IS NULL OR recipient IS NULL"""


def _esc(x: str) -> str:
    """SQL escaping a cell's text for HTML, ampersand first; NULL becomes empty."""
    out = f"coalesce({x}, '')"
    for raw, entity in _ENTITIES:
        out = f"replace({out}, '{raw}', '{entity}')"
    return out


# Character and entity pairs, as SQL literal bodies (a quote is doubled inside a literal).
_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&#x27;")]


_CELL_TEXT = [
    "status", "branch", "invoice_no", "strftime(invoice_date, '%Y-%m-%d')",
    "CAST(segment AS VARCHAR)", "trade_in", "sold_unit", "sale_account", "sold_type",
    "salesperson", "current_account", "expected_account",
]

RENDER_ROWS_SQL = ROUTED_CTE + """,
celled AS (
  SELECT company, division, branch, invoice_no, segment, line_type, seq, sold_unit, sale_account,
         status, [""" + ", ".join(_esc(c) for c in _CELL_TEXT) + """] AS cells
  FROM routed)
SELECT company, division, branch, invoice_no, segment, line_type, seq, sold_unit, sale_account,
       cells,
       CASE status WHEN 'Invoiced' THEN '<tr style="background-color:#f8d7da">'
                   WHEN 'Released' THEN '<tr style="background-color:#fff3cd">'
                   WHEN 'Pending' THEN '<tr style="background-color:#d1e7dd">'
                   ELSE '<tr>' END
       || array_to_string(list_transform(cells, lambda c: '<td>' || c || '</td>'), '')
       || '</tr>' AS html_row
FROM celled"""

COMPLETE_RECIPIENTS_SQL = RECIPIENT_DIRECTORY_SQL
