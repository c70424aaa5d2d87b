"""The retail job's batch steps as functions of a session and the folder holding the input
tables (``invoices_bronze``, ``customers_bronze``, ``expectation_rules``, ...).

Clean tables are derived from the raw ones by conforming and the drop rules; steps that the job
publishes (clean and gold tables) are stored as catalog tables with their tier property, and
their rule counters are appended to the run's event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import audits, checks, columns, conform, expectations, quarantine, returns, sales
from strata.operators.expectations import (
    CUSTOMER_SILVER, DROP, FAIL, INVOICES_SILVER, WARN, Rule, select_rules)
from strata.plans.context import JobRun, output_rows
from strata.sources import catalog
from strata.sources.tables import (
    CUSTOMERS_BRONZE, EXPECTATION_RULES, INVOICES_BRONZE, LANDING_FILES, read_table)

# Tier properties and comments of the published tables.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
INVOICES_BRONZE_COMMENT = "Store the raw data ingested from Invoices source."
CUSTOMERS_BRONZE_COMMENT = "Store the raw data ingested from Customers source."
GOLD_TABLE = "daily_sales_uk_2022"
GOLD_YEAR, GOLD_COUNTRY = 2022, "United Kingdom"

COUNTS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("rule_name", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("passed_records", T.LongType()),
    T.StructField("failed_records", T.LongType())])


# ---------------------------------------------------------------- inputs

def rules_of(spark: SparkSession, folder: str) -> list[Rule]:
    """The rule catalogue stored beside the input tables. A job without one passes
    :data:`~strata.operators.expectations.DEFAULT_RULES` itself."""
    return expectations.load_rules(read_table(spark, folder, EXPECTATION_RULES))


def customers_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMERS_BRONZE)


def invoices_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVOICES_BRONZE)


def clean_customers(bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Conformed customer rows passing the customer drop rules."""
    return expectations.expect_or_drop(conform.conform_customers(bronze),
                                       select_rules(rules, CUSTOMER_SILVER, (DROP,)))


def clean_invoices(bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Conformed invoice lines passing the invoice drop rules (warn rules drop nothing)."""
    return expectations.expect_or_drop(conform.conform_invoices(bronze),
                                       select_rules(rules, INVOICES_SILVER, (DROP,)))


def silver_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clean invoices, clean customers) derived from the raw tables."""
    rules = rules_of(spark, folder)
    return (clean_invoices(invoices_bronze(spark, folder), rules),
            clean_customers(customers_bronze(spark, folder), rules))


# ---------------------------------------------------------------- publishing with counters

def publish_with_counters(run: JobRun, conformed: DataFrame, dataset: str, rules: list[Rule],
                          table: str, partition_by: list[str] | None = None) -> tuple[DataFrame, list[dict]]:
    """Filter ``conformed`` by the dataset's drop rules and store it, counting every drop and
    warn rule over the conformed rows during the same pass (``observe``), then append the
    counters to the run's event log."""
    rules = select_rules(rules, dataset, (DROP, WARN))
    observed, observation = expectations.expect_or_warn(conformed, rules, f"{dataset}_rules")
    kept = expectations.expect_or_drop(observed, select_rules(rules, dataset, (DROP,)))
    stored = run.publish(kept, table, SILVER, partition_by=partition_by)
    counts = expectations.observed_counts(observation, rules) if rules else []
    spark = run.spark
    counts_df = spark.createDataFrame(counts, COUNTS_SCHEMA)
    run.log_counters(counts_df, output_rows(dataset, stored))
    return stored, counts


def publish_customers_silver(run: JobRun, bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    stored, _ = publish_with_counters(run, conform.conform_customers(bronze), CUSTOMER_SILVER,
                                      rules, "customer_silver")
    return stored.select(*conform.CUSTOMER_COLUMNS)


def publish_invoices_silver(run: JobRun, bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    # Partitioned by year: gold reads one year, so it prunes to that year's files.
    stored, _ = publish_with_counters(run, conform.conform_invoices(bronze), INVOICES_SILVER,
                                      rules, "invoices_silver", partition_by=["invoice_year"])
    return stored.select(*conform.INVOICE_COLUMNS)


def publish_gold(run: JobRun, invoices: DataFrame, year: int = GOLD_YEAR,
                 country: str = GOLD_COUNTRY) -> DataFrame:
    return run.publish(sales.daily_sales(invoices, year, country), GOLD_TABLE, GOLD)


# ---------------------------------------------------------------- queries: conform and clean

def conform_customers_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows renamed and typed into the clean shape, before any rule."""
    return conform.conform_customers(customers_bronze(spark, folder))


def conform_invoices_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines renamed and typed into the clean shape, before any rule."""
    return conform.conform_invoices(invoices_bronze(spark, folder))


def customers_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The clean customer table, stored with tier silver; its rule counters are logged."""
    run = JobRun.fresh(spark, "customers-silver")
    return publish_customers_silver(run, customers_bronze(spark, folder), rules_of(spark, folder))


def invoices_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The clean invoice table, stored with tier silver; its rule counters are logged."""
    run = JobRun.fresh(spark, "invoices-silver")
    return publish_invoices_silver(run, invoices_bronze(spark, folder), rules_of(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table: United Kingdom sales per day in 2022, stored with tier gold."""
    run = JobRun.fresh(spark, "daily-sales")
    invoices, _ = silver_tables(spark, folder)
    return publish_gold(run, invoices)


def daily_sales_all_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and line counts for every country and day."""
    invoices, _ = silver_tables(spark, folder)
    return sales.daily_sales_all_countries(invoices)


def monthly_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, lines and distinct invoices per country and month."""
    invoices, _ = silver_tables(spark, folder)
    return sales.monthly_sales_by_country(invoices)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer, with the customer's latest name."""
    return sales.sales_by_customer(*silver_tables(spark, folder))


def country_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Countries written in several ways, and the sales that a filter on the main spelling misses."""
    invoices, _ = silver_tables(spark, folder)
    return sales.country_spellings(invoices)


def approx_distinct_invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Clean line count and an estimate of distinct (invoice, stock code) keys."""
    invoices, _ = silver_tables(spark, folder)
    return sales.approx_distinct_invoice_keys(invoices)


def returned_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and product the returns that the clean table drops, and those never bought before."""
    return returns.returned_goods(conform_invoices_rows(spark, folder))


# ---------------------------------------------------------------- queries: rules

def _row_rules(spark: SparkSession, folder: str, actions=(DROP, WARN)) -> list[Rule]:
    rules = rules_of(spark, folder)
    return (select_rules(rules, CUSTOMER_SILVER, actions), select_rules(rules, INVOICES_SILVER, actions))


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed counts of every row-level rule over the conformed rows."""
    customer_rules, invoice_rules = _row_rules(spark, folder)
    return (expectations.rule_counts(conform_customers_rows(spark, folder), customer_rules)
            .unionByName(expectations.rule_counts(conform_invoices_rows(spark, folder), invoice_rules)))


def expect_or_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed invoice line, unchanged, after counting the invoice warn rules.

    The lines are stored once; the warn counters are observed during that write and appended
    to the run's event log.
    """
    run = JobRun.fresh(spark, "expect-or-warn")
    rules = select_rules(rules_of(spark, folder), INVOICES_SILVER, (WARN,))
    observed, observation = expectations.expect_or_warn(conform_invoices_rows(spark, folder), rules)
    stored = run.publish(observed, "invoices_warned", SILVER)
    counts = expectations.observed_counts(observation, rules) if rules else []
    run.log_counters(spark.createDataFrame(counts, COUNTS_SCHEMA), output_rows(INVOICES_SILVER, stored))
    return stored.select(*conform.INVOICE_COLUMNS)


def invoice_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine view: each conformed invoice line with each drop or warn rule it breaks."""
    return quarantine.invoice_violations(invoices_bronze(spark, folder), rules_of(spark, folder))


def customer_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine view: each conformed customer row with each drop rule it breaks."""
    return quarantine.customer_violations(customers_bronze(spark, folder), rules_of(spark, folder))


def rule_metrics_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and row-level rule, how many of the file's rows pass or fail."""
    customer_rules, invoice_rules = _row_rules(spark, folder)
    cust = conform.conform_customers(customers_bronze(spark, folder), keep={"source_file": "source_file"})
    inv = conform.conform_invoices(invoices_bronze(spark, folder), keep={"source_file": "source_file"})
    cols = ["source_file", "dataset", "rule_name", "passed_records", "failed_records"]
    return (expectations.rule_counts_by(cust, customer_rules, ["source_file"]).select(*cols)
            .unionByName(expectations.rule_counts_by(inv, invoice_rules, ["source_file"]).select(*cols)))


# ---------------------------------------------------------------- queries: integrity checks

def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    invoices, customers = silver_tables(spark, folder)
    return checks.referential_check(invoices, customers)


def orphan_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    invoices, customers = silver_tables(spark, folder)
    return checks.orphan_customer_ids(invoices, customers)


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return checks.unique_key_check(invoices)


def duplicate_invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return checks.duplicate_invoice_keys(invoices)


def distinct_invoice_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return checks.distinct_invoice_customer_pairs(invoices)


def functional_dependency_check(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return checks.functional_dependency_check(invoices)


def invoices_with_multiple_customers(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return checks.invoices_with_multiple_customers(invoices)


INTEGRITY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("rule_name", T.StringType()),
    T.StructField("passed_records", T.LongType()), T.StructField("failed_records", T.LongType()),
    T.StructField("violated", T.BooleanType())])


def run_integrity_checks(run: JobRun, invoices: DataFrame, customers: DataFrame,
                         rules: list[Rule]) -> list[dict]:
    """Evaluate the fail rules of the three checks and of the clean tables, and log the
    counters. Returns the counter rows (one per rule); the caller publishes nothing when one
    is violated. The checks' own rows are intermediate and are not stored."""
    fail_rules = select_rules(rules, None, (FAIL,))
    rows = [r.asDict() for r in checks.integrity_checks(invoices, customers, fail_rules).collect()]
    log_check_rows(run, rows)
    return rows


def log_check_rows(run: JobRun, rows: list[dict]) -> None:
    """Append the counters of the integrity checks' rules to the run's event log."""
    counts = run.spark.createDataFrame(
        [dict(dataset=r["dataset"], rule_name=r["rule_name"], action=FAIL,
              passed_records=r["passed_records"], failed_records=r["failed_records"]) for r in rows],
        COUNTS_SCHEMA)
    sizes = run.spark.createDataFrame(
        sorted({(r["dataset"], r["passed_records"] + r["failed_records"]) for r in rows}),
        "dataset string, num_output_rows bigint")
    run.log_counters(counts, sizes, kind="checks")


def integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The three integrity checks with their fail rules; the run fails (logged, nothing
    published) when any rule is violated."""
    run = JobRun.fresh(spark, "integrity-checks")
    invoices, customers = silver_tables(spark, folder)
    rows = run_integrity_checks(run, invoices, customers, rules_of(spark, folder))
    run.log_state("FAILED" if any(r["violated"] for r in rows) else "COMPLETED")
    return spark.createDataFrame(rows, INTEGRITY_SCHEMA)


# ---------------------------------------------------------------- queries: audits

def audit_customers(spark: SparkSession, folder: str) -> DataFrame:
    _, customers = silver_tables(spark, folder)
    return audits.audit_customers(customers)


def audit_invoices(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return audits.audit_invoices(invoices)


def audit_row_count(spark: SparkSession, folder: str) -> DataFrame:
    invoices, _ = silver_tables(spark, folder)
    return audits.audit_row_count(sales.daily_sales(invoices, GOLD_YEAR, GOLD_COUNTRY))


def run_integration_test(run: JobRun, folder: str, constraints: list[audits.Constraint]) -> list[dict]:
    """Run the unchanged clean and gold logic on the raw rows, judge the audit constraints, and log their
    counters and the run's state. Returns a row per constraint."""
    spark, rules = run.spark, rules_of(run.spark, folder)
    customers = publish_customers_silver(run, customers_bronze(spark, folder), rules)
    invoices = publish_invoices_silver(run, invoices_bronze(spark, folder), rules)
    gold = publish_gold(run, invoices)
    # The audit datasets are temporary: named for this session, never published.
    audit_sets = {
        "TEST_customer_silver": audits.audit_customers(customers),
        "TEST_invoice_silver": audits.audit_invoices(invoices),
        "TEST_uk_aggregation": audits.audit_row_count(gold)}
    audit_sets = {name: catalog.temporary_dataset(df, f"{run.schema}_{name}") for name, df in audit_sets.items()}
    rows = [r.asDict() for r in audits.evaluate_constraints(audit_sets, constraints).collect()]
    counts = spark.createDataFrame(
        [dict(dataset=r["dataset"], rule_name=r["rule_name"], action=FAIL,
              passed_records=int(r["passed"]), failed_records=int(not r["passed"])) for r in rows],
        COUNTS_SCHEMA)
    sizes = counts.groupBy("dataset").agg(F.lit(1).cast("bigint").alias("num_output_rows"))
    run.log_counters(counts, sizes)
    run.log_state("COMPLETED" if all(r["passed"] for r in rows) else "FAILED")
    return rows


def integration_test_run(spark: SparkSession, folder: str, expected_gold_rows: int = 2) -> DataFrame:
    """Test run: the raw rows stand in for bronze, and seven audit constraints decide the run's state."""
    rows = run_integration_test(JobRun.fresh(spark, "integration-test"), folder, audits.integration_constraints(expected_gold_rows))
    return spark.createDataFrame(rows, "dataset string, rule_name string, value bigint, passed boolean")


# ---------------------------------------------------------------- queries: tables

def select_except(spark: SparkSession, folder: str,
                  exclude: tuple[str, ...] = ("Description", "load_time", "country", "NoSuchColumn")) -> DataFrame:
    """The raw invoice table's columns minus an exclusion list, in order (schema only)."""
    kept = columns.columns_except(invoices_bronze(spark, folder), list(exclude), as_col_string=True)
    return spark.createDataFrame([(i + 1, name) for i, name in enumerate(kept)],
                                 "position int, column_name string")


def materialize_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw invoices, the clean invoices and the gold table in a fresh schema with
    their tier property (and the raw table's comment), and describe what was stored."""
    run = JobRun.fresh(spark, "materialize")
    rules = rules_of(spark, folder)
    bronze = run.publish(invoices_bronze(spark, folder), INVOICES_BRONZE, BRONZE, INVOICES_BRONZE_COMMENT)
    silver = run.publish(clean_invoices(bronze, rules), "invoices_silver", SILVER)
    run.publish(sales.daily_sales(silver), GOLD_TABLE, GOLD)
    infos = [catalog.table_info(spark, run.table(name))
             for name in (INVOICES_BRONZE, "invoices_silver", GOLD_TABLE)]
    return spark.createDataFrame(infos, "table_name string, quality string, comment string, row_count bigint")


# ---------------------------------------------------------------- queries: event log

APPEND_RUN_ID = "run-0001"


def event_log_append(spark: SparkSession, folder: str, update_id: str = APPEND_RUN_ID) -> DataFrame:
    """Record the clean tables' rule counters as event-log rows of one run and read them back.

    The counters (as in :func:`expectation_metrics`) and each clean table's kept row count are
    appended to the job's event log - one ``flow_progress`` event per dataset, in the runtime's
    JSON shape - which is only ever appended to. The result is the appended events flattened.
    """
    from datetime import datetime, timezone

    from strata.operators import run_log

    run = JobRun.fresh(spark, "event-log-append")
    rules = rules_of(spark, folder)
    counts = expectation_metrics(spark, folder)
    invoices, customers = (clean_invoices(invoices_bronze(spark, folder), rules),
                           clean_customers(customers_bronze(spark, folder), rules))
    kept = output_rows(CUSTOMER_SILVER, customers).unionByName(output_rows(INVOICES_SILVER, invoices))
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    run_log.append_events(run_log.flow_events(counts, kept, update_id, at), run.log_path)
    return run_log.logged_counters(run.event_log(), update_id)


# ---------------------------------------------------------------- queries: delivery history

def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers re-delivered over time: deliveries, distinct names and the latest name."""
    from strata.operators import history

    _, customers = silver_tables(spark, folder)
    return history.customer_name_history(customers)


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered invoice file, clean lines loaded more than 30 days after their invoice date."""
    from strata.operators import history

    rules = rules_of(spark, folder)
    conformed = conform.conform_invoices(invoices_bronze(spark, folder), keep={"source_file": "source_file"})
    clean = expectations.expect_or_drop(conformed, select_rules(rules, INVOICES_SILVER, (DROP,)))
    return history.late_invoice_lines(clean)


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's listing against the raw tables: lost, repeated and unlisted files."""
    from strata.operators import history

    return history.landing_reconciliation(read_table(spark, folder, LANDING_FILES), {
        "invoices": invoices_bronze(spark, folder), "customers": customers_bronze(spark, folder)})
