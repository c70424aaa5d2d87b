"""Reports over the job runtime's event log: the latest run, its rule counters and verdict,
histories across runs, and appending a run's own counters.

Events are rows with ``timestamp``, ``origin`` (``pipeline_id, pipeline_name, update_id,
flow_name``), ``event_type`` and JSON ``details``. A run ("update") is identified by
``origin.update_id``; events outside any run have a NULL id and never choose the latest run.
The latest run is the run of the newest run event; on a timestamp tie the greatest run id
wins. It is found with one global ``max(struct(timestamp, update_id))`` - a single-row result
that is broadcast into a semi join, so the log is read without a shuffle of its rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.log_json import (
    expectation_array, expectation_fields, json_count, json_present, json_text, parse_details)

TEST_DATASETS = "TEST.*"
NO_RECORDS, FAILED, PASSED = "no_records", "failed", "passed"


def run_events(log: DataFrame) -> DataFrame:
    """Events that belong to a run."""
    return log.filter(F.col("origin.update_id").isNotNull())


def latest_event_time(log: DataFrame) -> DataFrame:
    """One row: the newest timestamp among run events (NULL when there is none)."""
    return run_events(log).agg(F.max("timestamp").alias("timestamp"))


def latest_run(log: DataFrame, by_pipeline: bool = False) -> DataFrame:
    """The latest run id (per ``pipeline_id`` when ``by_pipeline``): one row per group, with
    its newest event's ``last_event_time`` and ``pipeline_name``."""
    events = run_events(log).select(
        "timestamp", F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_name").alias("pipeline_name"),
        F.col("origin.pipeline_id").alias("pipeline_id"))
    newest = F.max(F.struct("timestamp", "update_id", "pipeline_name")).alias("m")
    grouped = events.groupBy("pipeline_id").agg(newest) if by_pipeline else events.agg(newest)
    keys = ["pipeline_id"] if by_pipeline else []
    return grouped.select(*keys, F.col("m.update_id").alias("update_id"),
                          F.col("m.timestamp").alias("last_event_time"),
                          F.col("m.pipeline_name").alias("pipeline_name"))


def _of_latest_run(log: DataFrame) -> DataFrame:
    # The run's id is looked up first and compared as a value, so the scan drops the events of
    # all other runs before any of their JSON is parsed.
    newest = latest_run(log).first()
    return log.filter(F.col("origin.update_id") == F.lit(newest and newest["update_id"]))


def latest_update_filter(log: DataFrame) -> DataFrame:
    """Every event of the latest run, of any type or level."""
    return _of_latest_run(log).select(
        "id", "timestamp", "event_type", F.col("origin.flow_name").alias("flow_name"),
        F.col("origin.update_id").alias("update_id"))


def expectation_entries(log: DataFrame) -> DataFrame:
    """One row per logged rule counter: an event contributes when its details is valid JSON
    with a non-null ``flow_progress.metrics``, giving one row per entry of
    ``flow_progress.data_quality.expectations``. Counters are 64-bit integers whether written
    as numbers or quoted digits; otherwise NULL."""
    doc = parse_details(F.col("details"))
    with_doc = log.select(
        F.col("id").alias("event_id"), "timestamp",
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
        doc.alias("doc"))
    finished = with_doc.filter(json_present(F.col("doc"), "$.flow_progress.metrics"))
    return (finished.select("event_id", "timestamp", "update_id", "pipeline_id",
                            F.explode(expectation_array(F.col("doc"))).alias("e"))
            .select("event_id", "timestamp", "update_id", "pipeline_id",
                    *expectation_fields(F.col("e"))))


def _dataset_matches(pattern: str):
    return F.coalesce(F.col("dataset").rlike(pattern), F.lit(False))


def latest_run_expectations(log: DataFrame, pattern: str = TEST_DATASETS) -> DataFrame:
    """Per-rule counters of the latest run for datasets matching ``pattern`` (unanchored and
    case-sensitive, so 'TEST.*' also matches 'LATEST_x'); one row per entry per event."""
    return (expectation_entries(_of_latest_run(log)).filter(_dataset_matches(pattern))
            .select("update_id", "event_id", "name", "dataset", "passed_records", "failed_records"))


def failed_expectations(entries: DataFrame) -> DataFrame:
    """Names (and datasets) of counter rows with failed records; repeats stay."""
    return entries.filter(F.col("failed_records") > 0).select("name", "dataset")


def _verdict(records, failed):
    return (F.when(records == 0, F.lit(NO_RECORDS))
            .when(failed > 0, F.lit(FAILED)).otherwise(F.lit(PASSED)))


def _exit_code(verdict):
    return F.when(verdict == PASSED, F.lit(0)).otherwise(F.lit(1)).cast("int")


def _run_summaries(entries: DataFrame, with_names: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("failed_records") > 0).alias("failed")]
    if with_names:
        # At most one name per logged counter of the run: bounded by the run's rule count.
        aggs.append(F.array_sort(F.collect_list(
            F.when(F.col("failed_records") > 0, F.col("name")))).alias("failed_rules"))
    return entries.groupBy("update_id").agg(*aggs)


def run_verdict(log: DataFrame, pattern: str = TEST_DATASETS) -> DataFrame:
    """One row for the latest run: ``update_id, records, failed, verdict, exit_code``.
    ``no_records`` (exit 1) when the run logged no matching counters or there is no run."""
    latest = latest_run(log).select("update_id")
    summary = _run_summaries(latest_run_expectations(log, pattern))
    joined = latest.join(summary, "update_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    verdict = _verdict(records, failed)
    return joined.select("update_id", records.alias("records"), failed.alias("failed"),
                         verdict.alias("verdict"), _exit_code(verdict).alias("exit_code"))


def expectation_failure_gate(log: DataFrame, pattern: str = TEST_DATASETS) -> DataFrame:
    """The whole report: the latest run, its counter rows, the names of failing rules
    (ascending, repeats kept), the verdict and the process exit code."""
    latest = latest_run(log).select("update_id")
    summary = _run_summaries(latest_run_expectations(log, pattern), with_names=True)
    joined = latest.join(summary, "update_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0))
    verdict = _verdict(records, failed)
    return joined.select(
        "update_id", records.alias("records"),
        F.coalesce(F.col("failed_rules"), F.array().cast("array<string>")).alias("failed_rules"),
        verdict.alias("verdict"), _exit_code(verdict).alias("exit_code"))


def expectation_history(log: DataFrame) -> DataFrame:
    """Per run, dataset and rule name, across the whole log: entries and summed counters."""
    return (expectation_entries(run_events(log))
            .groupBy("update_id", "dataset", "name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("passed_records").alias("passed_records"),
                 F.sum("failed_records").alias("failed_records")))


def run_verdict_history(log: DataFrame, pattern: str = TEST_DATASETS) -> DataFrame:
    """The verdict of every run, with its newest event time."""
    runs = run_events(log).groupBy(F.col("origin.update_id").alias("update_id")).agg(
        F.max("timestamp").alias("last_event_time"))
    entries = expectation_entries(run_events(log)).filter(_dataset_matches(pattern))
    joined = runs.join(_run_summaries(entries), "update_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    return joined.select("update_id", "last_event_time", records.alias("records"),
                         failed.alias("failed"), _verdict(records, failed).alias("verdict"))


def latest_run_verdict_per_job(log: DataFrame, pattern: str = TEST_DATASETS) -> DataFrame:
    """For each job configuration (``origin.pipeline_id``), its latest run's verdict."""
    latest = latest_run(log, by_pipeline=True)
    entries = expectation_entries(run_events(log)).filter(_dataset_matches(pattern))
    joined = latest.join(_run_summaries(entries), "update_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    return joined.select("pipeline_id", "pipeline_name", "update_id", records.alias("records"),
                         failed.alias("failed"), _verdict(records, failed).alias("verdict"))


def flow_progress_metrics(log: DataFrame) -> DataFrame:
    """Rows written per dataset by every finished flow (events with a non-null
    ``flow_progress.metrics.num_output_rows``), including events outside any run."""
    doc = parse_details(F.col("details"))
    parsed = log.select("id", "origin", doc.alias("doc"))
    return (parsed.filter(json_present(F.col("doc"), "$.flow_progress.metrics.num_output_rows"))
            .select(F.col("id").alias("event_id"),
                    F.col("origin.update_id").alias("update_id"),
                    F.col("origin.flow_name").alias("flow_name"),
                    json_text(F.col("doc"), "$.flow_progress.status").alias("status"),
                    json_count(F.col("doc"), "$.flow_progress.metrics.num_output_rows").alias("num_output_rows"),
                    json_count(F.col("doc"), "$.flow_progress.data_quality.dropped_records").alias("dropped_records")))


def table_publish_history(log: DataFrame, flow_name: str) -> DataFrame:
    """Per run: when it started, its final state, and whether it published ``flow_name``.

    A run's state is the ``update_progress.state`` of its newest state event; the table counts
    as published when the run has a ``flow_progress`` event of that flow with status COMPLETED
    and a whole ``metrics.num_output_rows``, whose newest one gives the row count and time.
    Ties on time go to the greater event id. One aggregation keyed by run id: a run holding a
    large share of the log is collapsed by the partial aggregate before the shuffle.
    """
    parsed = run_events(log).select(
        "id", "timestamp", "event_type", F.col("origin.update_id").alias("update_id"),
        F.col("origin.flow_name").alias("flow_name"), parse_details(F.col("details")).alias("doc"))
    doc = F.col("doc")
    completed = ((F.col("event_type") == "flow_progress") & (F.col("flow_name") == flow_name)
                 & (json_text(doc, "$.flow_progress.status") == "COMPLETED"))
    # Each JSON path is read once per event, before the aggregate.
    events = parsed.select(
        "update_id", "timestamp", "id",
        F.when(F.col("event_type") == "update_progress",
               json_text(doc, "$.update_progress.state")).alias("state"),
        F.when(completed, json_count(doc, "$.flow_progress.metrics.num_output_rows")).alias("written"))

    def newest(name):
        # Struct order is (time, id, value); a NULL field sorts lowest, so timed events win.
        value = F.col(name)
        return F.max(F.when(value.isNotNull(), F.struct("timestamp", "id", value.alias("v"))))

    per_run = events.groupBy("update_id").agg(
        F.min("timestamp").alias("started_at"), newest("state").alias("s"), newest("written").alias("w"))
    return per_run.select(
        "update_id", "started_at", F.col("s.v").alias("run_state"),
        F.col("w").isNotNull().alias("published"), F.col("w.v").alias("published_rows"),
        F.col("w.timestamp").alias("published_at"))


def rule_failure_streaks(log: DataFrame) -> DataFrame:
    """Each unbroken series of runs in which a rule failed: since when, how long, and what ended it.

    A rule belongs to its pipeline and dataset. It fails in a run if any of its logged counters
    has failed records; runs that did not log it neither count nor interrupt. Runs are ordered
    by their newest event, ties by run id. Counters are reduced to one row per rule and run
    before the runs are put in order; a run in which the rule holds is counted with the failures
    right before it, so that each series and its end are one group."""
    events = run_events(log)
    runs = events.groupBy(F.col("origin.pipeline_id").alias("run_pipeline"), F.col("origin.update_id").alias("run_id")).agg(
        F.max("timestamp").alias("at"))
    outcomes = expectation_entries(events).groupBy("pipeline_id", "dataset", "name", "update_id").agg(
        F.coalesce(F.max(F.col("failed_records") > 0), F.lit(False)).alias("fails"))
    ordered = outcomes.join(runs, F.col("pipeline_id").eqNullSafe(F.col("run_pipeline")) & (F.col("update_id") == F.col("run_id")))
    rule = ["pipeline_id", "dataset", "name"]
    earlier = Window.partitionBy(*rule).orderBy("at", "update_id").rowsBetween(Window.unboundedPreceding, -1)
    run = F.when(F.col("fails"), F.struct("at", "update_id"))
    return ordered.withColumn("held_before", F.count_if(~F.col("fails")).over(earlier)).groupBy(*rule, "held_before").agg(
        F.min(run).alias("first"), F.max(run).alias("last"), F.count_if("fails").alias("failed_runs"),
        F.max(F.when(~F.col("fails"), F.col("update_id"))).alias("fixed_update_id")).filter("failed_runs > 0").select(
        *rule, F.col("first.update_id").alias("first_update_id"), F.col("last.update_id").alias("last_update_id"),
        F.col("first.at").alias("failing_since"), "failed_runs", "fixed_update_id")


def batch_progress(log: DataFrame) -> DataFrame:
    """What each logged batch added to each table, and the newest state of the run that logged it."""
    doc = parse_details(F.col("details"))
    events = run_events(log).select("id", "timestamp", F.col("origin.update_id").alias("update_id"),
                                    F.col("origin.flow_name").alias("dataset"), "event_type", doc.alias("doc"))
    state = F.max(F.struct("timestamp", "id", json_text(F.col("doc"), "$.update_progress.state").alias("state")))["state"]
    states = events.where("event_type = 'update_progress'").groupBy("update_id").agg(state.alias("run_state"))
    metrics = "$.flow_progress.metrics"
    return events.select(
        "update_id", "dataset", json_count(F.col("doc"), f"{metrics}.batch").alias("batch"),
        json_count(F.col("doc"), f"{metrics}.num_output_rows").alias("output_rows"),
        json_count(F.col("doc"), "$.flow_progress.data_quality.dropped_records").alias("dropped_rows")).where(
        "batch IS NOT NULL").join(states, "update_id", "left")


def table_written_event(update_id: str, flow_name: str, rows: int, at: datetime,
                        spark: SparkSession, pipeline_id: str = "strata",
                        pipeline_name: str = "strata_retail") -> DataFrame:
    """One ``flow_progress`` event recording that a run wrote ``rows`` rows to a table."""
    details = '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": %d}}}' % rows
    return spark.createDataFrame(
        [(f"{update_id}-written-{flow_name}", at, (pipeline_id, pipeline_name, update_id, flow_name),
          "flow_progress", "INFO", f"Flow '{flow_name}' is COMPLETED.", details)],
        "id string, timestamp timestamp, origin struct<pipeline_id string, pipeline_name string, "
        "update_id string, flow_name string>, event_type string, level string, message string, details string")


def flow_events(counts: DataFrame, output_rows: DataFrame, update_id: str, at: datetime,
                pipeline_id: str = "strata", pipeline_name: str = "strata_retail", kind: str = "rules",
                status: str = "COMPLETED") -> DataFrame:
    """Event-log rows recording a run's rule counters, one ``flow_progress`` event per dataset.

    ``counts`` has ``dataset, rule_name, passed_records, failed_records``; ``output_rows`` has
    ``dataset, num_output_rows`` (rows each dataset kept) and may have ``dropped_records``, ``progress``, a text that
    says how far the run came, and ``batch``, a number. A dataset without rules has a row in ``counts`` whose
    ``rule_name`` is NULL. The details document has the
    runtime's shape: status, ``metrics.num_output_rows`` and ``data_quality.expectations``. ``kind`` tells
    several events of one dataset and run apart by their ids.
    """
    entries = counts.select(
        "dataset",
        F.struct(F.col("rule_name").alias("name"), F.col("dataset").alias("dataset"),
                 F.col("passed_records").cast("bigint").alias("passed_records"),
                 F.col("failed_records").cast("bigint").alias("failed_records")).alias("e"))
    # One list per dataset, holding one entry per rule of that dataset.
    per_dataset = (entries.groupBy("dataset").agg(F.collect_list(F.when(F.col("e.name").isNotNull(), F.col("e"))).alias("expectations"))
                   .join(output_rows, "dataset", "left"))
    progress = [F.col(name) for name in ("progress", "batch") if name in output_rows.columns]
    # Unless given, it follows from any rule, as every rule counts all input rows.
    dropped = F.col("dropped_records") if "dropped_records" in output_rows.columns else F.expr(
        "expectations[0].passed_records + expectations[0].failed_records - num_output_rows")
    details = F.to_json(F.struct(F.struct(
        F.lit(status).alias("status"),
        F.struct(F.col("num_output_rows").cast("bigint").alias("num_output_rows"), *progress).alias("metrics"),
        F.struct(dropped.alias("dropped_records"),
                 F.col("expectations").alias("expectations")).alias("data_quality"),
    ).alias("flow_progress")))
    return per_dataset.select(
        F.concat(F.lit(f"{update_id}-{kind}-"), F.col("dataset")).alias("id"),
        F.lit(at).cast("timestamp").alias("timestamp"),
        F.struct(F.lit(pipeline_id).alias("pipeline_id"), F.lit(pipeline_name).alias("pipeline_name"),
                 F.lit(update_id).alias("update_id"), F.col("dataset").alias("flow_name")).alias("origin"),
        F.lit("flow_progress").alias("event_type"), F.lit("INFO" if status == "COMPLETED" else "ERROR").alias("level"),
        F.concat(F.lit("Flow '"), F.col("dataset"), F.lit(f"' is {status}.")).alias("message"),
        details.alias("details"))


def run_state_event(update_id: str, state: str, at: datetime, spark: SparkSession,
                    pipeline_id: str = "strata", pipeline_name: str = "strata_retail") -> DataFrame:
    """One ``update_progress`` event recording a run's state (RUNNING, COMPLETED or FAILED)."""
    return spark.createDataFrame(
        [(f"{update_id}-state-{state.lower()}", at, (pipeline_id, pipeline_name, update_id, None), "update_progress",
          "ERROR" if state == "FAILED" else "INFO", f"Update {update_id} is {state}.",
          '{"update_progress": {"state": "%s"}}' % state)],
        "id string, timestamp timestamp, origin struct<pipeline_id string, pipeline_name string, "
        "update_id string, flow_name string>, event_type string, level string, message string, details string")


def append_events(events: DataFrame, log_path: str, fmt: str = "parquet") -> None:
    """Append events to the stored log; earlier rows are never rewritten."""
    events.write.mode("append").format(fmt).save(log_path)


def read_event_log(spark: SparkSession, log_path: str, fmt: str = "parquet") -> DataFrame:
    """The event log from its storage path."""
    return spark.read.format(fmt).load(log_path)


def logged_counters(log: DataFrame, update_id: str) -> DataFrame:
    """A run's logged counters flattened: ``dataset, rule_name, passed_records,
    failed_records, num_output_rows``."""
    doc = parse_details(F.col("details"))
    events = (log.filter(F.col("origin.update_id") == update_id)
              .select(doc.alias("doc"))
              .filter(json_present(F.col("doc"), "$.flow_progress.metrics")))
    return (events.select(json_count(F.col("doc"), "$.flow_progress.metrics.num_output_rows").alias("num_output_rows"),
                          F.explode(expectation_array(F.col("doc"))).alias("e"))
            .select(json_text(F.col("e"), "$.dataset").alias("dataset"),
                    json_text(F.col("e"), "$.name").alias("rule_name"),
                    json_count(F.col("e"), "$.passed_records").alias("passed_records"),
                    json_count(F.col("e"), "$.failed_records").alias("failed_records"),
                    "num_output_rows"))
