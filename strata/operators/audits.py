"""Audits of the clean and gold tables, each a single aggregation pass giving one row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import is_int32_text


def audit_customers(customers: DataFrame) -> DataFrame:
    """``null_id``: NULL ids; ``length_id``: ids whose decimal text is longer than one character."""
    return customers.agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_id"),
        F.count_if(F.length(F.col("customer_id").cast("string")) > 1).cast("bigint").alias("length_id"))


def audit_invoices(invoices: DataFrame) -> DataFrame:
    """Four counts in one pass: NULL customers, NULL invoice numbers, invoice numbers that are
    not a 32-bit integer (NULL included), and quantities below one or NULL."""
    return invoices.agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("customer_id_count"),
        F.count_if(F.col("invoice_no").isNull()).cast("bigint").alias("invoice_no_null_count"),
        F.count_if(~is_int32_text(F.col("invoice_no"))).cast("bigint").alias("invoice_no_number_count"),
        F.count_if(F.coalesce(F.col("quantity") >= 1, F.lit(False)) == F.lit(False))
        .cast("bigint").alias("quantity_count"))


def audit_row_count(gold: DataFrame) -> DataFrame:
    """``row_count``: the number of rows of a gold table."""
    return gold.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


@dataclass(frozen=True)
class Constraint:
    dataset: str
    name: str
    column: str
    expected: int


# The integration run's constraints: audit dataset, constraint name, audited count and the
# value it must equal. length_greater_than_1 expects 1 on purpose, to show a failing run.
def integration_constraints(expected_gold_rows: int = 2) -> list[Constraint]:
    return [
        Constraint("TEST_customer_silver", "no_nulls", "null_id", 0),
        Constraint("TEST_customer_silver", "length_greater_than_1", "length_id", 1),
        Constraint("TEST_invoice_silver", "no_null_cust_id", "customer_id_count", 0),
        Constraint("TEST_invoice_silver", "no_null_invoice_id", "invoice_no_null_count", 0),
        Constraint("TEST_invoice_silver", "number_invoice_id", "invoice_no_number_count", 0),
        Constraint("TEST_invoice_silver", "quantity_greater_than_zero", "quantity_count", 0),
        Constraint("TEST_uk_aggregation", "aggregation_count", "row_count", expected_gold_rows),
    ]


def evaluate_constraints(audits: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """One row per constraint: ``dataset, rule_name, value, passed``. ``audits`` maps each
    audit dataset to its one-row audit result."""
    parts = []
    for dataset, audit in audits.items():
        mine = [c for c in constraints if c.dataset == dataset]
        if not mine:
            continue
        rows = F.array(*[
            F.struct(F.lit(c.dataset).alias("dataset"), F.lit(c.name).alias("rule_name"),
                     F.col(c.column).cast("bigint").alias("value"),
                     F.coalesce(F.col(c.column) == F.lit(c.expected), F.lit(False)).alias("passed"))
            for c in mine])
        parts.append(audit.select(F.inline(rows)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
