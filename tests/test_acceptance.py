from strata.operators import sales
from strata.plans import acceptance, retail, rule_changes
from strata.plans.context import JobRun


def test_only_a_passed_test_drops_its_schema(spark, data_dir):
    rows = [tuple(r) for r in acceptance.integration_test_job(spark, f"{data_dir}/sf0.001").collect()]
    failed = sorted(r.rule_name for r in retail.integration_test_run(spark, f"{data_dir}/sf0.001").collect() if not r.passed)
    assert failed and rows == [(1, "unit_test_run", "FAILED", failed, True), (1, "clean_up", "SKIPPED", [], True),
                               (2, "unit_test_run", "SUCCESS", [], True), (2, "clean_up", "SUCCESS", [], False)]


def test_tightened_rules_hold_and_stay(spark, data_dir):
    folder = f"{data_dir}/odd"
    run, bronze = JobRun.fresh(spark, "tight"), retail.invoices_bronze(spark, folder)
    rules = rule_changes.tighten(retail.rules_of(spark, folder), rule_changes.AUDITED_INVOICES)
    first = rule_changes.rebuild(run, bronze, rules)
    stored = spark.table(run.table("invoices_silver"))
    assert set(retail.audits.audit_invoices(stored).first()) == {0}
    again = sales.daily_sales_all_countries(retail.clean_invoices(stored.selectExpr(
        "invoice_no AS InvoiceNo", "stock_code AS StockCode", "description AS Description", "quantity AS Quantity",
        "date_format(invoice_date, 'd-M-yyyy') || ' 0.00' AS InvoiceDate", "unit_price AS UnitPrice", "customer_id AS CustomerID",
        "country AS Country", "load_time"), rules))
    assert first.count() == again.count() and first.agg({"lines": "sum"}).first() == again.agg({"lines": "sum"}).first()
