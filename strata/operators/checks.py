"""Integrity checks over the clean tables: referential integrity, key uniqueness and the
one-customer-per-invoice dependency, plus the lists that explain their failures.

Skew: one wholesale customer may hold a large share of all invoice lines. Every check here
aggregates first (partial aggregation collapses a hot key inside each map task) and joins or
re-groups only the per-key results, so no task receives a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.expectations import (
    CUSTOMER_SILVER, FAIL, INVOICES_SILVER, REFERENTIAL_CHECK, SINGLE_CUSTOMER_CHECK, UNIQUE_KEY_CHECK, Rule,
    rule_counts, select_rules)

INVOICE_KEY = ["invoice_no", "stock_code"]


def _customer_keys(customers: DataFrame) -> DataFrame:
    # The clean customer id is 32-bit; invoice ids are 64-bit. Compare as 64-bit numbers.
    return customers.select(F.col("customer_id").cast("bigint").alias("customer_id"))


def lines_per_customer(invoices: DataFrame) -> DataFrame:
    """Invoice lines and distinct invoices per customer id (NULL is its own group)."""
    return invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"))


def orphan_customer_ids(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids on invoice lines that equal no clean customer id, with their line and
    distinct-invoice counts. The anti join runs on per-customer aggregates, not on lines."""
    per_customer = lines_per_customer(invoices)
    return (per_customer.join(_customer_keys(customers), "customer_id", "left_anti")
            .select(F.col("customer_id").cast("bigint"), "lines", "invoices"))


def referential_check(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row, ``counter``: invoice lines whose customer is missing from the customer table.

    Lines, not customers, are counted, and repeated lines count each time. Customers without
    invoices are allowed. Per-customer line counts are anti-joined with the customer ids, so
    the join input is one row per distinct customer rather than one per line.
    """
    lines = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    orphans = lines.join(_customer_keys(customers), "customer_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("counter"))


def unique_key_check(invoices: DataFrame) -> DataFrame:
    """Rows per ``(invoice_no, stock_code)`` key, NULL parts grouping together; every key is
    returned. The rule requires ``counter < 2``."""
    return invoices.groupBy(*INVOICE_KEY).agg(F.count(F.lit(1)).alias("counter"))


def duplicate_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Keys on two or more lines, with the number of distinct full rows among them (ignoring
    ``load_time``, so exact repeats delivered again count once).

    Repeated keys are found on the two key columns first (partial aggregation keeps this
    narrow); only their lines are then grouped on all columns. The semi join matches NULL key
    parts (null-safe equality), and AQE broadcasts the repeated keys when they turn out small.
    """
    repeated = unique_key_check(invoices).filter(F.col("counter") >= 2).select(*INVOICE_KEY)
    match = [invoices[k].eqNullSafe(repeated[k]) for k in INVOICE_KEY]
    lines = invoices.join(repeated, match, "left_semi")
    content = [c for c in invoices.columns if c != "load_time"]
    per_row = lines.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy(*INVOICE_KEY)
            .agg(F.sum("copies").cast("bigint").alias("counter"),
                 F.count(F.lit(1)).alias("distinct_rows")))


def distinct_invoice_customer_pairs(invoices: DataFrame) -> DataFrame:
    """Distinct ``(invoice_no, customer_id)`` pairs; NULL parts compare equal here."""
    return invoices.select("invoice_no", "customer_id").distinct()


def functional_dependency_check(invoices: DataFrame) -> DataFrame:
    """Distinct customers per invoice number (a NULL customer counts as a value). The rule
    requires ``counter < 2``."""
    return (distinct_invoice_customer_pairs(invoices)
            .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("counter")))


def invoices_with_multiple_customers(invoices: DataFrame) -> DataFrame:
    """Invoice numbers carrying two or more distinct customers, listing them ascending.

    The per-invoice list holds distinct customers of one invoice only, never its lines.
    """
    return (distinct_invoice_customer_pairs(invoices)
            .groupBy("invoice_no")
            .agg(F.count(F.lit(1)).alias("counter"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("counter") >= 2))


def check_outputs(invoices: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The three check datasets by their names."""
    return {
        REFERENTIAL_CHECK: referential_check(invoices, customers),
        UNIQUE_KEY_CHECK: unique_key_check(invoices),
        SINGLE_CUSTOMER_CHECK: functional_dependency_check(invoices),
    }


def integrity_checks(invoices: DataFrame, customers: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per fail rule: ``dataset, rule_name, passed_records, failed_records, violated``, counted
    over the rows of the check or clean table that the rule names."""
    parts = []
    outputs = {**check_outputs(invoices, customers), INVOICES_SILVER: invoices, CUSTOMER_SILVER: customers}
    for dataset, output in outputs.items():
        selected = select_rules(rules, dataset, (FAIL,))
        if selected:
            parts.append(rule_counts(output, selected))
    if not parts:
        # No fail rule is configured for any check: nothing can be violated.
        return invoices.sparkSession.createDataFrame(
            [], "dataset string, rule_name string, passed_records bigint, failed_records bigint, "
                "violated boolean")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("dataset", "rule_name", "passed_records", "failed_records",
                         (F.col("failed_records") > 0).alias("violated"))
