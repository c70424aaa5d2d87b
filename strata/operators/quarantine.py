"""Quarantine rows: each conformed raw row with each rule it breaks.

A row is listed once per broken rule (FALSE or NULL), next to the raw text of the fields a
reviewer needs to trace it back to its delivery: the source file, the id and the date as they
arrived. Rows breaking nothing do not appear. Invoice lines are checked against their drop and
warn rules (``action`` tells which); customers against their drop rules. Both are a projection
and an explode per row, so they run the same way over a table and over a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators import conform, expectations
from strata.operators.expectations import CUSTOMER_SILVER, DROP, INVOICES_SILVER, WARN, Rule, select_rules

INVOICE_COLUMNS = ["source_file", "invoice_no", "stock_code", "quantity", "customer_id", "invoice_date_text"]
CUSTOMER_COLUMNS = ["source_file", "customer_id_text", "customer_id", "customer_name"]


def invoice_violations(bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raw invoice lines to ``INVOICE_COLUMNS, rule_name, action`` per broken drop or warn rule."""
    conformed = conform.conform_invoices(
        bronze, keep={"source_file": "source_file", "invoice_date_text": "InvoiceDate"})
    return expectations.rule_violations(
        conformed, select_rules(rules, INVOICES_SILVER, (DROP, WARN)), INVOICE_COLUMNS)


def customer_violations(bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raw customer rows to ``CUSTOMER_COLUMNS, rule_name`` per broken drop rule."""
    conformed = conform.conform_customers(
        bronze, keep={"source_file": "source_file", "customer_id_text": "CustomerID"})
    return expectations.rule_violations(
        conformed, select_rules(rules, CUSTOMER_SILVER, (DROP,)), CUSTOMER_COLUMNS).drop("action")


VIOLATIONS = {INVOICES_SILVER: invoice_violations, CUSTOMER_SILVER: customer_violations}
