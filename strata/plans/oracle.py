"""Reference SQL by query name, for comparing the Spark jobs with an independent engine."""

from __future__ import annotations

from strata.plans import reports_sql, retail_sql


def reference_sql() -> dict[str, str]:
    return {
        "conform_customers": retail_sql.CONFORMED_CUSTOMER_ROWS,
        "conform_invoices": retail_sql.CONFORMED_INVOICE_LINES,
        "customers_silver": retail_sql.CLEAN_CUSTOMERS,
        "invoices_silver": retail_sql.CLEAN_INVOICES,
        "daily_sales": retail_sql.UK_DAILY_SALES_2022,
        "daily_sales_all_countries": retail_sql.DAILY_SALES_EVERY_COUNTRY,
        "monthly_sales_by_country": retail_sql.MONTHLY_SALES_PER_COUNTRY,
        "expectation_metrics": retail_sql.RULE_PASS_FAIL_COUNTS,
        "expect_or_warn": retail_sql.CONFORMED_INVOICE_LINES,
        "invoice_rule_violations": retail_sql.INVOICE_LINE_VIOLATIONS,
        "customer_rule_violations": retail_sql.CUSTOMER_ROW_VIOLATIONS,
        "rule_metrics_by_file": retail_sql.RULE_COUNTS_PER_FILE,
        "referential_check": retail_sql.ORPHAN_LINE_COUNT,
        "orphan_customer_ids": retail_sql.ORPHAN_CUSTOMERS,
        "unique_key_check": retail_sql.LINES_PER_INVOICE_KEY,
        "duplicate_invoice_keys": retail_sql.REPEATED_INVOICE_KEYS,
        "distinct_invoice_customer_pairs": retail_sql.INVOICE_CUSTOMER_PAIRS,
        "functional_dependency_check": retail_sql.CUSTOMERS_PER_INVOICE,
        "invoices_with_multiple_customers": retail_sql.INVOICES_WITH_SEVERAL_CUSTOMERS,
        "integrity_checks": retail_sql.INTEGRITY_RULE_COUNTS,
        "audit_customers": retail_sql.CUSTOMER_AUDIT_COUNTS,
        "audit_invoices": retail_sql.INVOICE_AUDIT_COUNTS,
        "audit_row_count": retail_sql.GOLD_ROW_COUNT,
        "integration_test_run": retail_sql.INTEGRATION_CONSTRAINTS,
        "customer_name_history": retail_sql.CUSTOMER_NAME_VERSIONS,
        "late_invoice_lines": retail_sql.LATE_LINES_PER_FILE,
        "sales_by_customer": retail_sql.SALES_PER_CUSTOMER,
        "country_spellings": retail_sql.SPELLINGS_PER_COUNTRY,
        "landing_reconciliation": retail_sql.FILES_LISTED_AND_LOADED,
        "returned_goods": retail_sql.RETURNS_PER_CUSTOMER_AND_PRODUCT,
        "resent_invoice_files": retail_sql.FIRST_DELIVERY_PER_FILE,
        "apply_changed_rules": retail_sql.SALES_UNDER_AUDITED_RULES,
        "rule_failure_streaks": reports_sql.FAILURE_SERIES_PER_RULE,
        "latest_event_time": reports_sql.NEWEST_RUN_EVENT_TIME,
        "latest_update_filter": reports_sql.LATEST_RUN_EVENTS,
        "latest_run_expectations": reports_sql.LATEST_RUN_TEST_COUNTERS,
        "failed_expectations": reports_sql.LATEST_RUN_FAILED_RULES,
        "run_verdict": reports_sql.LATEST_RUN_VERDICT,
        "expectation_failure_gate": reports_sql.LATEST_RUN_EXIT_STATUS,
        "expectation_history": reports_sql.COUNTER_TOTALS_PER_RUN,
        "run_verdict_history": reports_sql.VERDICT_PER_RUN,
        "latest_run_verdict_per_job": reports_sql.LATEST_VERDICT_PER_PIPELINE,
        "flow_progress_metrics": reports_sql.ROWS_WRITTEN_PER_FLOW,
        "gold_publish_history": reports_sql.GOLD_PUBLISH_PER_RUN,
    }
