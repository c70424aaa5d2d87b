"""Changing the clean invoice rules: rebuild clean and gold tables from the raw rows and show which sales change."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import sales
from strata.operators.expectations import INVOICES_SILVER, Rule
from strata.plans import retail
from strata.plans.context import JobRun
from strata.sources.commits import CommitLog, point_table

# What the invoice audit demands beyond the job's own rules, by rule name.
AUDITED_INVOICES = {
    "invoice_no_not_null_and_number": r"try_cast(regexp_extract(invoice_no, r'^\s*([+-]?[0-9]+)\s*$', 1) AS INT) IS NOT NULL",
    "quantity_non-negative": "quantity >= 1",
}


def tighten(rules: list[Rule], demands: dict[str, str], dataset: str = INVOICES_SILVER) -> list[Rule]:
    """The rules, where those of ``dataset`` that ``demands`` names must meet its predicate as well."""
    unknown = demands.keys() - {r.name for r in rules if r.dataset == dataset}
    if unknown:
        raise ValueError(f"{dataset} has no rules {sorted(unknown)}")
    return [replace(r, predicate=f"({r.predicate}) AND ({demands[r.name]})") if r.dataset == dataset and r.name in demands else r for r in rules]


def rebuild(run: JobRun, bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Store the clean invoices and the sales of every country and day anew, log the rules' counters, and
    return the sales. What an earlier call returned stays readable."""
    invoices = retail.publish_invoices_silver(run, bronze, rules)
    state = CommitLog(run.spark, f"{run.root}/gold")
    folder = state.write(sales.daily_sales_all_countries(invoices), "daily_sales")
    state.commit({"daily_sales": [folder]})
    point_table(run.spark, run.table("daily_sales"), folder, retail.GOLD)
    return run.spark.read.parquet(folder)


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every country and day of ``before`` with its lines and sales then and now."""
    old = before.select(F.col("country").alias("c"), F.col("invoice_date").alias("d"), F.col("lines").alias("old_lines"),
                        F.col("total_sales").alias("old_sales"))
    return old.join(after, F.col("country").eqNullSafe(F.col("c")) & (F.col("invoice_date") == F.col("d")), "left").select(
        F.col("c").alias("country"), F.col("d").alias("invoice_date"), "old_lines", "old_sales",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("new_lines"), F.col("total_sales").alias("new_sales"))


def apply_changed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per country and day under the stored rules and under those that the invoice audit demands."""
    run = JobRun.fresh(spark, "changed-rules")
    bronze, rules = retail.invoices_bronze(spark, folder), retail.rules_of(spark, folder)
    before = rebuild(run, bronze, rules)
    later = JobRun(spark, run.root, schema=run.schema)
    return changed_sales(before, rebuild(later, bronze, tighten(rules, AUDITED_INVOICES)))
