"""Renaming and typing raw feed rows into the clean table shapes, before any rule applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int, parse_day_first_date

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "load_time"]
INVOICE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                   "unit_price", "customer_id", "country", "invoice_year", "invoice_month",
                   "load_time"]


def _extra(keep: dict[str, str] | None) -> list[Column]:
    return [F.col(source).alias(target) for target, source in (keep or {}).items()]


def conform_customers(bronze: DataFrame, keep: dict[str, str] | None = None) -> DataFrame:
    """Raw customer rows to ``customer_id int, customer_name string, load_time``.

    The id is read leniently (see :func:`lenient_int`); the name is kept exactly as delivered.
    ``keep`` maps extra output names to raw columns to carry along (e.g. the source file).
    """
    return bronze.select(
        *_extra(keep),
        lenient_int(F.col("CustomerID")).alias("customer_id"),
        F.col("CustomerName").alias("customer_name"),
        F.col("load_time"),
    )


def conform_invoices(bronze: DataFrame, keep: dict[str, str] | None = None) -> DataFrame:
    """Raw invoice lines to the clean invoice shape.

    Seven columns are renamed unchanged; ``InvoiceDate`` is parsed once as a day-first date and
    the stored ``invoice_year`` and ``invoice_month`` are derived from it, so later filters on
    the year reach the scan of the stored clean table.
    """
    parsed = bronze.select(
        *_extra(keep),
        F.col("InvoiceNo").cast("string").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("bigint").alias("quantity"),
        parse_day_first_date(F.col("InvoiceDate")).alias("invoice_date"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("CustomerID").cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
        F.col("load_time"),
    )
    extra = list((keep or {}).keys())
    return parsed.select(
        *extra, "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        "unit_price", "customer_id", "country",
        F.year("invoice_date").alias("invoice_year"),
        F.month("invoice_date").alias("invoice_month"),
        "load_time",
    )
