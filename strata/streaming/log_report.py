"""Event-log reports kept current while log rows stream in, in any order.

* Running totals per (dataset, rule name) of logged counters: a streaming aggregation whose
  groups are bounded by the rule catalogue, emitted complete and overwritten each batch.
* The latest run's verdict: a running summary per run (newest event time, counter rows,
  failing rows and their names) emitted for the runs a batch touched and stored per batch;
  the verdict is then chosen from the latest summary of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.log_json import expectation_array, expectation_fields, json_present, parse_details
from strata.operators.run_log import TEST_DATASETS, _exit_code, _verdict, expectation_entries, run_events
from strata.streaming.runner import batch_writes


def start_expectation_totals_stream(log_stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    totals = (expectation_entries(run_events(log_stream))
              .groupBy("dataset", "name")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum("passed_records").alias("passed_records"),
                   F.sum("failed_records").alias("failed_records")))

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (totals.writeStream.outputMode("complete").foreachBatch(overwrite)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_expectation_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("dataset", "name", "events", "passed_records", "failed_records")


def _run_rows(log_stream: DataFrame, pattern: str) -> DataFrame:
    """One row per run event: run id, time, and its matching counter rows (possibly none)."""
    doc = parse_details(F.col("details"))
    events = run_events(log_stream).select(
        F.col("origin.update_id").alias("update_id"), "timestamp", doc.alias("doc"))
    entries = F.when(json_present(F.col("doc"), "$.flow_progress.metrics"),
                     F.coalesce(expectation_array(F.col("doc")), F.array().cast("array<variant>")))
    fields = F.transform(F.coalesce(entries, F.array().cast("array<variant>")),
                         lambda e: F.struct(*expectation_fields(e)))
    matching = F.filter(fields, lambda e: F.coalesce(e["dataset"].rlike(pattern), F.lit(False)))
    return events.select("update_id", "timestamp", matching.alias("entries"))


def start_latest_run_stream(log_stream: DataFrame, runs_path: str, checkpoint: str,
                            pattern: str = TEST_DATASETS) -> StreamingQuery:
    rows = _run_rows(log_stream, pattern)
    failing = F.filter(F.col("entries"), lambda e: e["failed_records"] > 0)
    summaries = (rows.groupBy("update_id")
                 .agg(F.max("timestamp").alias("last_event_time"),
                      F.sum(F.size("entries")).alias("records"),
                      F.sum(F.size(failing)).alias("failed"),
                      # Names of failing counters of one run: bounded by its rule count.
                      F.flatten(F.collect_list(F.array_compact(F.transform(failing, lambda e: e["name"])))).alias("failed_rules")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writes(batch, runs_path, batch_id)

    return (summaries.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_latest_run_report(spark: SparkSession, runs_path: str) -> DataFrame:
    """The latest run's row: ``update_id, records, failed_rules, verdict, exit_code``."""
    empty = spark.createDataFrame([(None,)], "update_id string")
    try:
        stored = spark.read.parquet(runs_path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            stored = None
        else:
            raise
    if stored is None:
        latest = empty.select("update_id", F.lit(0).cast("bigint").alias("records"),
                              F.array().cast("array<string>").alias("failed_rules"), F.lit(0).alias("failed"))
    else:
        # Latest summary of each run, then the run of the newest event (ties: greatest id).
        current = (stored.groupBy("update_id")
                   .agg(F.max_by(F.struct("last_event_time", "records", "failed", "failed_rules"),
                                 F.col("batch_id")).alias("s"))
                   .select("update_id", "s.*"))
        newest = current.agg(F.max(F.struct("last_event_time", "update_id", "records", "failed",
                                             "failed_rules")).alias("m"))
        latest = newest.select(
            F.col("m.update_id").alias("update_id"),
            F.coalesce(F.col("m.records"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.array_sort(F.col("m.failed_rules")), F.array().cast("array<string>")).alias("failed_rules"),
            F.coalesce(F.col("m.failed"), F.lit(0)).alias("failed"))
    verdict = _verdict(F.col("records"), F.col("failed"))
    return latest.select("update_id", "records", "failed_rules", verdict.alias("verdict"),
                         _exit_code(verdict).alias("exit_code"))
