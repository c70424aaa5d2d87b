"""Sales aggregates over clean invoice lines (the gold tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def total_sales() -> Column:
    """Sum of quantity times unit price, skipping lines where either is NULL (NULL when none
    has both), rounded to two places with halves away from zero. The sum is rounded, not the
    lines."""
    return F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).alias("total_sales")


def daily_sales(invoices: DataFrame, year: int = 2022, country: str = "United Kingdom") -> DataFrame:
    """Sales per ``(country, invoice_date)`` for one year and one country, matched exactly.

    The filter is on the stored ``invoice_year`` and ``country`` columns, so it reaches the
    Parquet scan of the clean table; days without sales have no row.
    """
    return (invoices.filter((F.col("invoice_year") == year) & (F.col("country") == country))
            .groupBy("country", "invoice_date").agg(total_sales()))


def daily_sales_all_countries(invoices: DataFrame) -> DataFrame:
    """Sales and line counts per country (as written; NULL is one group) and day."""
    return (invoices.filter(F.col("invoice_date").isNotNull())
            .groupBy("country", "invoice_date")
            .agg(total_sales(), F.count(F.lit(1)).alias("lines")))


def monthly_sales_by_country(invoices: DataFrame) -> DataFrame:
    """Sales, lines and distinct invoices per country and calendar month."""
    return (invoices.filter(F.col("invoice_date").isNotNull())
            .groupBy("country", "invoice_year", "invoice_month")
            .agg(total_sales(), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("invoice_no").alias("invoices")))


def approx_distinct_invoice_keys(invoices: DataFrame, rsd: float = 0.0062) -> DataFrame:
    """Line count and a HyperLogLog++ estimate of distinct ``(invoice_no, stock_code)`` keys.

    The default ``rsd`` gives 2^15 registers (standard error 0.61%, so a 3% error is about five
    standard errors). One more bit of precision doubles the per-task buffer, and with it the
    fixed cost of every partial and final aggregate, for accuracy the report does not need.

    NULL parts are values: each part is paired with a NULL flag so that, say, (NULL, 'x') and
    ('x', NULL) hash differently. The sketch is a fixed-size buffer per task, merged once.
    """
    key = F.struct(F.col("invoice_no").isNull(), F.col("invoice_no"),
                   F.col("stock_code").isNull(), F.col("stock_code"))
    return invoices.agg(F.count(F.lit(1)).alias("lines"),
                        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_keys"))


def sales_by_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, invoices, first and last date and sales per customer, with the latest delivered name.

    The name comes from the customer's newest row (ties to the greatest name) and is NULL for an
    id that ``customers`` lacks. Both sides are grouped by id before they are joined, so a
    customer delivered several times multiplies nothing."""
    names = customers.groupBy(F.col("customer_id").cast("bigint").alias("customer_id")).agg(
        F.max(F.struct("load_time", "customer_name"))["customer_name"].alias("customer_name"))
    bought = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.min("invoice_date").alias("first_invoice_date"), F.max("invoice_date").alias("last_invoice_date"),
        total_sales())
    return bought.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "lines", "invoices", "first_invoice_date", "last_invoice_date", "total_sales")


def country_spellings(invoices: DataFrame) -> DataFrame:
    """Countries by their main spelling, with the lines and sales written in another way.

    Spellings that differ only in letter case and outer spaces are one country; the one on most
    lines is the main one, ties to the smallest. Lines are first summed per spelling, so what is
    compared within a country is one row per spelling."""
    spelled = invoices.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity") * F.col("unit_price")).alias("sales"))
    main = F.min(F.struct(-F.col("n"), F.col("country"))).over(Window.partitionBy("same"))["country"]
    ranked = spelled.withColumn("same", F.lower(F.trim("country"))).withColumn("main", main)
    other = F.col("country") != F.col("main")
    return ranked.groupBy("same", "main").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(other, F.col("n"))), F.lit(0)).alias("other_lines"),
        F.round(F.sum(F.when(other, F.col("sales"))), 2).alias("other_sales")).select(
        F.col("main").alias("country"), "spellings", "lines", "other_lines", "other_sales")
