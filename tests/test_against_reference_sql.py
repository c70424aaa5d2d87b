"""Every batch job and report compared with its DuckDB reference SQL, on the smallest scale
and on the copy of the tables with nulls, repeated rows and repeated keys."""

import pytest

from strata.plans import reports, resent, retail, rule_changes
from strata.plans.oracle import reference_sql
from tests import compare

JOBS = {
    "conform_customers": retail.conform_customers_rows,
    "conform_invoices": retail.conform_invoices_rows,
    "customers_silver": retail.customers_silver,
    "invoices_silver": retail.invoices_silver,
    "daily_sales": retail.daily_sales,
    "daily_sales_all_countries": retail.daily_sales_all_countries,
    "monthly_sales_by_country": retail.monthly_sales_by_country,
    "expectation_metrics": retail.expectation_metrics,
    "expect_or_warn": retail.expect_or_warn,
    "invoice_rule_violations": retail.invoice_rule_violations,
    "customer_rule_violations": retail.customer_rule_violations,
    "rule_metrics_by_file": retail.rule_metrics_by_file,
    "referential_check": retail.referential_check,
    "orphan_customer_ids": retail.orphan_customer_ids,
    "unique_key_check": retail.unique_key_check,
    "duplicate_invoice_keys": retail.duplicate_invoice_keys,
    "distinct_invoice_customer_pairs": retail.distinct_invoice_customer_pairs,
    "functional_dependency_check": retail.functional_dependency_check,
    "invoices_with_multiple_customers": retail.invoices_with_multiple_customers,
    "integrity_checks": retail.integrity_checks,
    "audit_customers": retail.audit_customers,
    "audit_invoices": retail.audit_invoices,
    "audit_row_count": retail.audit_row_count,
    "integration_test_run": retail.integration_test_run,
    "customer_name_history": retail.customer_name_history,
    "late_invoice_lines": retail.late_invoice_lines,
    "sales_by_customer": retail.sales_by_customer,
    "country_spellings": retail.country_spellings,
    "landing_reconciliation": retail.landing_reconciliation,
    "returned_goods": retail.returned_goods,
    "resent_invoice_files": resent.resent_invoice_files,
    "apply_changed_rules": rule_changes.apply_changed_rules,
    "rule_failure_streaks": reports.rule_failure_streaks,
    "latest_event_time": reports.latest_event_time,
    "latest_update_filter": reports.latest_update_filter,
    "latest_run_expectations": reports.latest_run_expectations,
    "failed_expectations": reports.failed_expectations,
    "run_verdict": reports.run_verdict,
    "expectation_failure_gate": reports.expectation_failure_gate,
    "expectation_history": reports.expectation_history,
    "run_verdict_history": reports.run_verdict_history,
    "latest_run_verdict_per_job": reports.latest_run_verdict_per_job,
    "flow_progress_metrics": reports.flow_progress_metrics,
    "gold_publish_history": reports.gold_publish_history,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    cols, rows = compare.spark_rows(JOBS[name](spark, folder))
    ref_cols, ref_rows = compare.duckdb_rows(folder, reference_sql()[name])
    assert cols == ref_cols
    expected, actual = compare.normalise(ref_rows), compare.normalise(rows)
    assert compare.close_enough(expected, actual), compare.diff(expected, actual)
