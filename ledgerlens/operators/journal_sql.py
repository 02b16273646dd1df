"""DuckDB statements stating what the line-journal queries return."""

from ledgerlens.operators.audit_sql import audit_chain

KEY = "company, division, branch, invoice_no, segment, line_type, seq"
VALUES = "stock_no, sale_acct, sale_cc, allowance_acct, allowance_cc, description"

DEDUPE_LINE_CHANGES_SQL = "SELECT DISTINCT * FROM line_changes"


def merged_lines(entry_filter: str = "true") -> str:
    """The snapshot with the journal entries matching ``entry_filter`` applied."""
    return f"""
SELECT * FROM (SELECT DISTINCT * FROM invoice_lines) b
  ANTI JOIN (SELECT DISTINCT {KEY} FROM line_changes WHERE {entry_filter}) c USING ({KEY})
UNION ALL
SELECT {KEY}, {VALUES} FROM (
  SELECT * FROM (SELECT DISTINCT * FROM line_changes WHERE {entry_filter})
  QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY change_id DESC) = 1)
WHERE op IN ('PT', 'UP')"""


MERGE_LINE_CHANGES_SQL = merged_lines()

LINES_AS_OF_TIME_SQL = merged_lines("entry_ts <= TIMESTAMPTZ '2026-07-08 00:00:00+00'")

VALIDATE_LINE_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT change_id, op, {KEY} FROM line_changes),
s AS (SELECT DISTINCT {KEY}, true AS in_snapshot FROM invoice_lines),
o AS (SELECT c.*, s.in_snapshot,
             lag(op) OVER (PARTITION BY {KEY} ORDER BY change_id) AS prev
      FROM c LEFT JOIN s USING ({KEY})),
p AS (SELECT *, CASE WHEN prev IS NULL THEN coalesce(in_snapshot, false) ELSE prev <> 'DL' END
                  AS present FROM o)
SELECT change_id, op, {KEY},
       CASE WHEN op IN ('UP', 'DL') AND NOT present THEN 'missing_target'
            ELSE 'insert_existing' END AS problem
FROM p WHERE (op IN ('UP', 'DL') AND NOT present) OR (op = 'PT' AND present)
"""

LATE_LINE_CHANGES_SQL = f"""
SELECT change_id, entry_ts, arrival_ts,
       CAST((epoch_us(arrival_ts) - epoch_us(entry_ts)) // 1000000 AS BIGINT) AS lag_seconds,
       op, user_id, {KEY}
FROM (SELECT DISTINCT * FROM line_changes)
WHERE epoch_us(arrival_ts) - epoch_us(entry_ts) > 3600000000
"""

LINE_ACCOUNT_HISTORY_SQL = f"""
SELECT DISTINCT {KEY}, 0 AS version, allowance_acct, allowance_cc, CAST(NULL AS BIGINT) AS change_id,
       CAST(NULL AS VARCHAR) AS op, CAST(NULL AS VARCHAR) AS user_id,
       CAST(NULL AS TIMESTAMPTZ) AS entry_ts
FROM invoice_lines WHERE line_type = 'T'
UNION ALL
SELECT {KEY}, CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY change_id) AS INTEGER),
       allowance_acct, allowance_cc, change_id, op, user_id, entry_ts
FROM (SELECT DISTINCT * FROM line_changes) WHERE line_type = 'T'
"""

MISCODING_CHANGES_BY_USER_SQL = "WITH" + audit_chain() + f""",
single AS (
  SELECT company, division, branch, invoice_no, segment, min(expected_account) AS expected
  FROM partners GROUP BY ALL HAVING count(DISTINCT expected_account) = 1),
e AS (SELECT * FROM (SELECT DISTINCT * FROM line_changes)
      WHERE op IN ('PT', 'UP') AND line_type = 'T')
SELECT user_id, CAST(count(*) AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE allowance_acct || allowance_cc IS NULL
                              OR allowance_acct || allowance_cc <> expected) AS BIGINT) AS wrong
FROM e JOIN single USING (company, division, branch, invoice_no, segment)
GROUP BY user_id
"""

_IDENTITY = KEY.split(", ") + ["sold_unit", "sale_account"]
_ids = ", ".join(f"coalesce(b.{c}, a.{c}) AS {c}" for c in _IDENTITY)
_cond = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _IDENTITY)

FINDINGS_DELTA_SQL = "WITH" + audit_chain("_b") + "," + audit_chain("_a", MERGE_LINE_CHANGES_SQL) + f""",
b AS (SELECT DISTINCT {KEY}, sold_unit, sale_account, current_account AS current_before FROM findings_b),
a AS (SELECT DISTINCT {KEY}, sold_unit, sale_account, current_account AS current_after FROM findings_a),
j AS (SELECT {_ids}, b.current_before, a.current_after
      FROM b FULL OUTER JOIN a ON {_cond})
SELECT {KEY}, sold_unit, sale_account,
       CASE WHEN current_before IS NOT NULL AND current_after IS NOT NULL THEN 'persisting'
            WHEN current_after IS NOT NULL THEN 'new' ELSE 'resolved' END AS change,
       current_before, current_after
FROM j
"""

CHANGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, entry_ts) AS window_start, op,
       CAST(count(DISTINCT change_id) AS BIGINT) AS changes
FROM line_changes GROUP BY ALL
"""

FINDINGS_AFTER_JOURNAL_SQL = "WITH" + audit_chain("", MERGE_LINE_CHANGES_SQL) + "\nSELECT * FROM findings"
