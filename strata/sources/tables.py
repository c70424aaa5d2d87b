"""Reading the job's stored input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the stored tables the retail job reads.
INVOICES_BRONZE = "invoices_bronze"
CUSTOMERS_BRONZE = "customers_bronze"
LANDING_FILES = "landing_files"
EVENT_LOG = "event_log"
EXPECTATION_RULES = "expectation_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
