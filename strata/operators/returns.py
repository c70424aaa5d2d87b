"""Returned goods: what customers sent back, and how much of it they had never bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def returned_goods(lines: DataFrame) -> DataFrame:
    """Per ``(customer_id, stock_code)`` with a return: units bought and returned, the returns' value, and
    ``unmatched_units``, the returned units for which no unit bought by that day is left.

    ``lines`` are conformed invoice lines, before any rule drops the negative quantities that mark
    returns. Lines without number, customer, product, date or quantity play no part. On any day the
    returns so far need as many purchases so far, so what is unmatched is the largest shortage that a
    running balance shows. Lines are summed by day before they meet, so the balance of a pair has a row
    per day, however many lines it has."""
    known = ["invoice_no", "customer_id", "stock_code", "invoice_date", "quantity"]
    quantity, back = F.col("quantity"), F.col("quantity") < 0
    nothing = F.lit(0).cast("bigint")
    days = lines.dropna(subset=known).groupBy("customer_id", "stock_code", "invoice_date").agg(
        F.coalesce(F.sum(F.when(quantity > 0, quantity)), nothing).alias("bought"),
        F.coalesce(F.sum(F.when(back, -quantity)), nothing).alias("returned"),
        F.count_if(back).alias("returns"),
        F.sum(F.when(back, -quantity * F.col("unit_price"))).alias("sales"))
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("short", F.sum(F.col("returned") - F.col("bought")).over(so_far)).groupBy("customer_id", "stock_code").agg(
        F.sum("bought").alias("bought_units"), F.sum("returned").alias("returned_units"),
        F.round(F.sum("sales"), 2).alias("returned_sales"),
        F.greatest(F.max("short"), nothing).alias("unmatched_units"),
        F.sum("returns").alias("returns")).where("returns > 0").drop("returns")
