"""Physical plan properties the jobs rely on at scale: no Python evaluation, rule filters in
the scan, one scan per audit, and partition pruning on the stored clean table."""

import pytest

from strata.operators import sales
from strata.plans import reports, retail
from strata.plans.context import JobRun
from tests.test_against_reference_sql import JOBS

WRITING = {"customers_silver", "invoices_silver", "daily_sales", "expect_or_warn", "integrity_checks",
           "integration_test_run"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING))
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_audit_is_one_scan_with_pushed_filters(spark, data_dir):
    plan = _plan(retail.audit_invoices(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1
    assert "isnotnull(InvoiceNo" in plan and "isnotnull(CustomerID" in plan


def test_referential_check_is_an_anti_join(spark, data_dir):
    assert "LeftAnti" in _plan(retail.referential_check(spark, f"{data_dir}/sf0.001"))


def test_latest_run_is_chosen_in_the_scan(spark, data_dir):
    plan = _plan(reports.latest_run_expectations(spark, f"{data_dir}/sf0.001"))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(origin.update_id" in pushed and "Join" not in plan


def test_gold_prunes_stored_clean_table_by_year(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = JobRun.fresh(spark, "plan-test")
    stored = retail.publish_invoices_silver(run, retail.invoices_bronze(spark, folder), retail.rules_of(spark, folder))
    plan = _plan(sales.daily_sales(stored))
    assert "PartitionFilters: [isnotnull(invoice_year" in plan and "(invoice_year" in plan
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United Kingdom)]" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_key_estimate_within_three_percent(spark, data_dir, scale):
    from strata.operators import checks

    folder = f"{data_dir}/{scale}"
    estimate = retail.approx_distinct_invoice_keys(spark, folder).first()
    invoices, _ = retail.silver_tables(spark, folder)
    exact = checks.unique_key_check(invoices).count()
    assert estimate["lines"] == invoices.count()
    assert abs(estimate["distinct_keys"] - exact) <= 0.03 * exact
