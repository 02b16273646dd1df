"""Index of the DuckDB statements that state what each query returns.

Each statement runs over views named after the extract tables. Queries without an exact
answer (sketches, samples, free wording, streams) have no entry; their tests check them by
other means.
"""

from ledgerlens.operators import (
    analysis_sql, audit_sql, chains, checks_sql, conflicts, journal_sql, lifetimes, repair_sql, routing_sql, rules_sql,
    stored_lines,
)

CHECK_SQL = {
    "sales_with_units": audit_sql.SALES_WITH_UNITS_SQL,
    "trade_lines": audit_sql.TRADE_LINES_SQL,
    "invoices_in_scope": audit_sql.INVOICES_IN_SCOPE_SQL,
    "trades_with_headers": audit_sql.TRADES_WITH_HEADERS_SQL,
    "pair_trades_with_sales": audit_sql.PAIR_TRADES_WITH_SALES_SQL,
    "expected_accounts": audit_sql.EXPECTED_ACCOUNTS_SQL,
    "audit_accounts": audit_sql.AUDIT_ACCOUNTS_SQL,
    "create_findings_table": audit_sql.AUDIT_ACCOUNTS_SQL,
    "refresh_findings": audit_sql.AUDIT_ACCOUNTS_SQL,
    "correction_values": repair_sql.CORRECTION_VALUES_SQL,
    "correctable_lines": repair_sql.CORRECTABLE_LINES_SQL,
    "change_set": repair_sql.CHANGE_SET_SQL,
    "apply_corrections": repair_sql.APPLY_CORRECTIONS_SQL,
    "correction_journal_summary": repair_sql.CORRECTION_JOURNAL_SUMMARY_SQL,
    "ambiguous_trade_lines": repair_sql.AMBIGUOUS_TRADE_LINES_SQL,
    "route_findings": routing_sql.ROUTE_FINDINGS_SQL,
    "invoiced_findings": routing_sql.INVOICED_FINDINGS_SQL,
    "findings_for_recipient": routing_sql.FINDINGS_FOR_RECIPIENT_SQL,
    "recipient_directory": routing_sql.RECIPIENT_DIRECTORY_SQL,
    "recipient_counts": routing_sql.RECIPIENT_COUNTS_SQL,
    "invoiced_count": routing_sql.INVOICED_COUNT_SQL,
    "prioritize_findings": routing_sql.PRIORITIZE_FINDINGS_SQL,
    "sorted_recipients": routing_sql.SORTED_RECIPIENTS_SQL,
    "clean_contacts": routing_sql.CLEAN_CONTACTS_SQL,
    "unrouted_findings": routing_sql.UNROUTED_FINDINGS_SQL,
    "render_rows": routing_sql.RENDER_ROWS_SQL,
    "ingest_invoice_lines": checks_sql.INGEST_INVOICE_LINES_SQL,
    "ingest_invoice_headers": checks_sql.INGEST_INVOICE_HEADERS_SQL,
    "ingest_units": checks_sql.INGEST_UNITS_SQL,
    "validate_account_rules": checks_sql.VALIDATE_ACCOUNT_RULES_SQL,
    "validate_routing_rules": checks_sql.VALIDATE_ROUTING_RULES_SQL,
    "dedupe_line_changes": journal_sql.DEDUPE_LINE_CHANGES_SQL,
    "merge_line_changes": journal_sql.MERGE_LINE_CHANGES_SQL,
    "lines_as_of_time": journal_sql.LINES_AS_OF_TIME_SQL,
    "validate_line_changes": journal_sql.VALIDATE_LINE_CHANGES_SQL,
    "late_line_changes": journal_sql.LATE_LINE_CHANGES_SQL,
    "line_account_history": journal_sql.LINE_ACCOUNT_HISTORY_SQL,
    "miscoding_changes_by_user": journal_sql.MISCODING_CHANGES_BY_USER_SQL,
    "findings_delta": journal_sql.FINDINGS_DELTA_SQL,
    "findings_by_branch_status": analysis_sql.FINDINGS_BY_BRANCH_STATUS_SQL,
    "salesperson_error_rates": analysis_sql.SALESPERSON_ERROR_RATES_SQL,
    "miscoding_matrix": analysis_sql.MISCODING_MATRIX_SQL,
    "unaudited_trade_lines": analysis_sql.UNAUDITED_TRADE_LINES_SQL,
    "units_missing_from_master": analysis_sql.UNITS_MISSING_FROM_MASTER_SQL,
    "invoiced_findings_aging": analysis_sql.INVOICED_FINDINGS_AGING_SQL,
    "lookback_sweep": analysis_sql.LOOKBACK_SWEEP_SQL,
    "duplicate_line_rows": analysis_sql.DUPLICATE_LINE_ROWS_SQL,
    "verify_repair": analysis_sql.VERIFY_REPAIR_SQL,
    "preview_rule_change": rules_sql.PREVIEW_RULE_CHANGE_SQL,
    "suggest_account_rules": rules_sql.SUGGEST_ACCOUNT_RULES_SQL,
    "sale_lines": audit_sql.SALE_LINES_SQL,
    "account_mismatches": audit_sql.ACCOUNT_MISMATCHES_SQL,
    "complete_recipients": routing_sql.COMPLETE_RECIPIENTS_SQL,
    "write_back_corrections": stored_lines.WRITE_BACK_CORRECTIONS_SQL,
    "edit_conflicts": conflicts.EDIT_CONFLICTS_SQL,
    "finding_lifetimes": lifetimes.FINDING_LIFETIMES_SQL,
    "trade_chains": chains.TRADE_CHAINS_SQL,
    "stream_merge_line_changes": journal_sql.MERGE_LINE_CHANGES_SQL,
    "stream_change_counts": journal_sql.CHANGE_COUNTS_SQL,
    "stream_audit_findings": journal_sql.FINDINGS_AFTER_JOURNAL_SQL,
}
