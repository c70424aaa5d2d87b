"""Invoice files that were delivered again under another name, and tables that count each delivery once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators import conform, expectations
from strata.operators.expectations import DROP, INVOICES_SILVER, Rule, select_rules
from strata.plans import retail
from strata.plans.context import JobRun
from strata.sources.landing import FEED_SCHEMAS, INVOICES


def resent_files(bronze: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per ``source_file`` the first delivery of its content, and the clean sales that it holds.

    Files with the same distinct rows are copies; the one loaded first is the original, ties to the
    smallest name. Rows are compared by two 64-bit hashes. Repeats within a file leave its smallest and largest
    hashes as they are, so only files that share these with another can be copies. For them alone, distinct rows
    are shuffled: their number and the sums of their hashes tell the content, so no two files are compared row by row."""
    columns = [f.name for f in FEED_SCHEMAS[INVOICES].fields]
    # Hashes pass over NULLs, so which values are NULL is hashed as well.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    rows = bronze.select("source_file", *[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)])
    ends = {f"{name}_{h}": end(h) for h in ("h1", "h2") for name, end in (("least", F.min), ("most", F.max))}
    alike = rows.groupBy("source_file").agg(*[end.alias(name) for name, end in ends.items()]).withColumn(
        "files", F.count(F.lit(1)).over(Window.partitionBy(*ends))).where("files > 1").select("source_file")
    # The few names are the side to look up in, so the rows need not be sorted for the join.
    content = rows.join(alike.hint("shuffle_hash"), "source_file", "left_semi").distinct().groupBy("source_file").agg(F.struct(
        F.count(F.lit(1)), *[F.sum(F.col(h).cast("decimal(20,0)")) for h in ("h1", "h2")]).alias("content"))
    clean = expectations.all_pass(select_rules(rules, INVOICES_SILVER, (DROP,)))
    files = conform.conform_invoices(bronze, keep={"source_file": "source_file"}).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.min("load_time").alias("loaded"),
        F.round(F.sum(F.when(clean, F.col("quantity") * F.col("unit_price"))), 2).alias("clean_sales")).join(content, "source_file", "left")
    # A file that is like no other has no content here and stands alone.
    copies = Window.partitionBy("content", F.when(F.col("content").isNull(), F.col("source_file")))
    first = F.min(F.struct(F.col("loaded").isNull(), "loaded", "source_file")).over(copies)["source_file"]
    return files.withColumn("original_file", first).select(
        "source_file", "original_file", (F.col("source_file") != F.col("original_file")).alias("resent"), "lines", "clean_sales")


def resent_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice file with its original. Clean and gold tables are stored without the resent files' rows."""
    run = JobRun.fresh(spark, "resent-files")
    bronze, rules = retail.invoices_bronze(spark, folder), retail.rules_of(spark, folder)
    files = run.publish(resent_files(bronze, rules), "invoice_files", retail.SILVER)
    once = bronze.join(files.where("resent"), "source_file", "left_anti")
    retail.publish_gold(run, retail.publish_invoices_silver(run, once, rules))
    return files
