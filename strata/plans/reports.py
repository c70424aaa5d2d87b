"""Event-log reports as functions of a session and the folder holding the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import run_log
from strata.plans.retail import GOLD_TABLE
from strata.sources.tables import EVENT_LOG, read_table


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_LOG)


def latest_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.latest_event_time(event_log(spark, folder))


def latest_update_filter(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.latest_update_filter(event_log(spark, folder))


def latest_run_expectations(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.latest_run_expectations(event_log(spark, folder))


def failed_expectations(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.failed_expectations(run_log.latest_run_expectations(event_log(spark, folder)))


def run_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.run_verdict(event_log(spark, folder))


def expectation_failure_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The report job: read the stored log from its path and return the latest run's
    failing test rules, verdict and exit code."""
    return run_log.expectation_failure_gate(
        run_log.read_event_log(spark, f"{folder.rstrip('/')}/{EVENT_LOG}.parquet"))


def expectation_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.expectation_history(event_log(spark, folder))


def run_verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.run_verdict_history(event_log(spark, folder))


def latest_run_verdict_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.latest_run_verdict_per_job(event_log(spark, folder))


def flow_progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.flow_progress_metrics(event_log(spark, folder))


def gold_publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of the log: its final state and whether it published the gold table, with the
    row count written - to see which runs left the published gold rows stale."""
    return run_log.table_publish_history(event_log(spark, folder), GOLD_TABLE)


def rule_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Since when and for how many runs each rule has kept failing, and which run ended it."""
    return run_log.rule_failure_streaks(event_log(spark, folder))
