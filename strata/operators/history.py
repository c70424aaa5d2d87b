"""Reports on how the feeds deliver data over time: customers re-delivered with changed names,
invoice lines that arrive long after their invoice date (each such line revises a gold day), and
landed files that were lost or loaded twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_name_history(customers: DataFrame) -> DataFrame:
    """Per clean customer id: deliveries (rows), distinct names, first and last load time, and
    the latest name (from the newest delivery; on a tie, the greatest name). One aggregation;
    the distinct count is planned on (id, name), so a customer delivered very often does not
    load one task."""
    latest = F.max(F.struct("load_time", "customer_name"))
    return customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("customer_name").alias("names"),
        F.min("load_time").alias("first_load_time"),
        F.max("load_time").alias("last_load_time"),
        latest["customer_name"].alias("latest_name"))


def _delay_days() -> F.Column:
    # Whole UTC days from the invoice date to the load time, independent of the session time zone.
    return F.floor(F.unix_seconds("load_time") / F.lit(86400)) - F.unix_date("invoice_date")


def late_invoice_lines(invoices: DataFrame, days: int = 30) -> DataFrame:
    """Per delivered invoice file: clean lines, lines with a date, lines loaded more than
    ``days`` days after their invoice date, and the largest such delay in days."""
    delay = _delay_days()
    return invoices.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("invoice_date").alias("dated_lines"),
        F.count_if(delay > days).alias("late_lines"),
        F.max(delay).cast("bigint").alias("max_delay_days"))


def landing_reconciliation(listing: DataFrame, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every landed or loaded file with its rows, loads and state, to find lost and repeated files.

    ``listing`` has ``feed, file_name, arrival_time, header_only``; ``raw_tables`` maps a feed to
    the raw table it fills. ``state`` is the first that applies: ``unlisted`` (loaded but not in
    the listing), ``empty`` (only a header, no rows), ``missing`` (no rows), ``unexpected`` (only
    a header, yet rows), ``repeated`` (several load times) or ``loaded``."""
    loads = reduce(DataFrame.unionByName, [
        table.groupBy(F.lit(feed).alias("feed"), F.col("source_file").alias("file_name"), "load_time").agg(
            F.count(F.lit(1)).alias("n")) for feed, table in raw_tables.items()])
    loaded = loads.groupBy("feed", "file_name").agg(
        F.min("load_time").alias("first_load_time"), F.sum("n").alias("n"), F.count("load_time").alias("times"))
    rows, times = F.coalesce("n", F.lit(0)), F.coalesce("times", F.lit(0))
    state = (F.when(F.col("header_only").isNull(), "unlisted").when((rows == 0) & F.col("header_only"), "empty")
             .when(rows == 0, "missing").when(F.col("header_only"), "unexpected")
             .when(times > 1, "repeated").otherwise("loaded"))
    return listing.select("feed", "file_name", "arrival_time", "header_only").join(
        loaded, ["feed", "file_name"], "full").select(
        "feed", "file_name", "arrival_time", "first_load_time", rows.alias("rows"), times.alias("loads"), state.alias("state"))
