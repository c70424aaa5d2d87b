"""Event-log reports on small logs built here (made-up events), covering ties, events outside
any run, malformed documents and appending a run's own counters."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import run_log

LOG_DDL = ("id string, timestamp timestamp, origin struct<pipeline_id string, pipeline_name string, "
           "update_id string, flow_name string>, event_type string, level string, message string, details string")
T0 = dt.datetime(2023, 1, 1, 10, 0)


def _details(*entries, metrics=True):
    body = ", ".join(
        '{"name": "%s", "dataset": "%s", "passed_records": %s, "failed_records": %s}' % e for e in entries)
    metric = '"metrics": {"num_output_rows": 3}, ' if metrics else ""
    return '{"flow_progress": {%s"data_quality": {"expectations": [%s]}}}' % (metric, body)


def _event(i, minutes, run, details, pipeline="p1"):
    origin = (pipeline, f"name-{pipeline}", run, "flow")
    return (f"e{i}", T0 + dt.timedelta(minutes=minutes), origin, "flow_progress", "INFO", "m", details)


def _log(spark, events):
    return spark.createDataFrame(events, LOG_DDL)


def test_tie_goes_to_greatest_run_and_runless_events_ignored(spark):
    log = _log(spark, [
        _event(1, 5, "run-a", _details(("r1", "TEST_x", 1, 0))),
        _event(2, 5, "run-b", _details(("r2", "TEST_x", 1, 1), ("r3", "LATEST_y", 2, '"3"'), ("r4", "test_z", 1, 1))),
        _event(3, 9, None, _details(("r5", "TEST_x", 1, 1))),
    ])
    assert run_log.latest_event_time(log).first()[0] == T0 + dt.timedelta(minutes=5)
    rows = run_log.latest_run_expectations(log).collect()
    assert {r["update_id"] for r in rows} == {"run-b"}
    assert sorted((r["name"], r["failed_records"]) for r in rows) == [("r2", 1), ("r3", 3)]
    gate = run_log.expectation_failure_gate(log).first()
    assert (gate["update_id"], gate["records"], gate["failed_rules"], gate["verdict"], gate["exit_code"]) == (
        "run-b", 2, ["r2", "r3"], "failed", 1)
    assert [r["name"] for r in run_log.failed_expectations(run_log.latest_run_expectations(log)).collect()] in (
        ["r2", "r3"], ["r3", "r2"])


def test_no_records_cases(spark):
    empty = _log(spark, [])
    verdict = run_log.run_verdict(empty).first()
    assert (verdict["update_id"], verdict["records"], verdict["verdict"], verdict["exit_code"]) == (None, 0, "no_records", 1)
    truncated = '{"flow_progress": {"metrics": {"num_output_rows": 3}, "data_quality": {"expectations": [{"name"'
    bad = _log(spark, [_event(1, 1, "run-a", truncated), _event(2, 2, "run-a", _details(("r", "TEST_x", 1, 1), metrics=False))])
    verdict = run_log.run_verdict(bad).first()
    assert (verdict["update_id"], verdict["records"], verdict["verdict"]) == ("run-a", 0, "no_records")
    gate = run_log.expectation_failure_gate(bad).first()
    assert gate["failed_rules"] == [] and gate["exit_code"] == 1


def test_passing_run(spark):
    log = _log(spark, [_event(1, 1, "run-a", _details(("r", "TEST_x", 4, 0)))])
    verdict = run_log.run_verdict(log).first()
    assert (verdict["verdict"], verdict["exit_code"]) == ("passed", 0)


def test_history_and_per_job(spark):
    log = _log(spark, [
        _event(1, 1, "run-a", _details(("r", "TEST_x", 4, 0), ("r", "TEST_x", 1, '"x"'))),
        _event(2, 2, "run-a", _details(("r", "TEST_x", 2, 1))),
        _event(3, 3, "run-b", _details(("r", "TEST_x", 2, 0)), pipeline="p2"),
        _event(4, 4, "run-c", '{"update_progress": {"state": "RUNNING"}}', pipeline="p2"),
    ])
    hist = {(r["update_id"], r["name"]): (r["events"], r["passed_records"], r["failed_records"])
            for r in run_log.expectation_history(log).collect()}
    assert hist == {("run-a", "r"): (3, 7, 1), ("run-b", "r"): (1, 2, 0)}
    per_run = {r["update_id"]: r["verdict"] for r in run_log.run_verdict_history(log).collect()}
    assert per_run == {"run-a": "failed", "run-b": "passed", "run-c": "no_records"}
    per_job = {r["pipeline_id"]: (r["update_id"], r["verdict"]) for r in run_log.latest_run_verdict_per_job(log).collect()}
    assert per_job == {"p1": ("run-a", "failed"), "p2": ("run-c", "no_records")}


def test_appended_counters_read_back(spark, scratch):
    counts = spark.createDataFrame([("ds", "r1", 5, 1), ("ds", "r2", 6, 0)],
                                   "dataset string, rule_name string, passed_records bigint, failed_records bigint")
    kept = spark.createDataFrame([("ds", 5)], "dataset string, num_output_rows bigint")
    path = f"{scratch}/log"
    run_log.append_events(_log(spark, [_event(1, 1, "old", _details(("r", "TEST_x", 1, 0)))]), path)
    run_log.append_events(run_log.flow_events(counts, kept, "run-new", T0), path)
    log = run_log.read_event_log(spark, path)
    assert log.count() == 2
    back = sorted(tuple(r) for r in run_log.logged_counters(log, "run-new").collect())
    assert back == [("ds", "r1", 5, 1, 5), ("ds", "r2", 6, 0, 5)]
    flows = run_log.flow_progress_metrics(log).filter(F.col("update_id") == "run-new").first()
    assert (flows["status"], flows["num_output_rows"], flows["dropped_records"]) == ("COMPLETED", 5, 1)


def _run_event(i, minutes, run, event_type, flow, details):
    at = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (f"e{i}", at, ("p1", "name-p1", run, flow), event_type, "INFO", "m", details)


def test_table_publish_history(spark):
    state = '{"update_progress": {"state": "%s"}}'
    wrote = '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": %s}}}'
    log = _log(spark, [
        # published twice: the newer write counts; its state tie on time goes to the greater id
        _run_event(1, 1, "run-a", "update_progress", None, state % "RUNNING"),
        _run_event(2, 2, "run-a", "flow_progress", "gold", wrote % 5),
        _run_event(3, 3, "run-a", "flow_progress", "gold", wrote % '"7"'),
        _run_event(4, 4, "run-a", "update_progress", None, state % "FAILED"),
        _run_event(5, 4, "run-a", "update_progress", None, state % "COMPLETED"),
        _run_event(6, None, "run-a", "update_progress", None, state % "CANCELED"),
        # no write of the gold flow: another flow, a running one, a fractional count, bad JSON
        _run_event(7, 1, "run-b", "flow_progress", "silver", wrote % 9),
        _run_event(8, 2, "run-b", "flow_progress", "gold", '{"flow_progress": {"status": "RUNNING"}}'),
        _run_event(9, 3, "run-b", "flow_progress", "gold", wrote % 2.5),
        _run_event(10, 4, "run-b", "flow_progress", "gold", '{"flow_progress": {"status": "COMPL'),
        _run_event(11, 5, "run-b", "update_progress", None, state % "FAILED"),
        # a write but no state event; an event outside any run is ignored
        _run_event(12, 6, "run-c", "flow_progress", "gold", wrote % 0),
        _run_event(13, 7, None, "update_progress", None, state % "COMPLETED"),
    ])
    rows = {r["update_id"]: (r["started_at"], r["run_state"], r["published"], r["published_rows"],
                             r["published_at"])
            for r in run_log.table_publish_history(log, "gold").collect()}
    minute = [T0 + dt.timedelta(minutes=m) for m in range(8)]
    assert rows == {
        "run-a": (minute[1], "COMPLETED", True, 7, minute[3]),
        "run-b": (minute[1], "FAILED", False, None, None),
        "run-c": (minute[6], None, True, 0, minute[6]),
    }


def test_written_table_event_reads_back(spark, scratch):
    path = f"{scratch}/log"
    run_log.append_events(run_log.table_written_event("run-x", "gold", 12, T0, spark), path)
    run_log.append_events(run_log.run_state_event("run-x", "COMPLETED", T0, spark), path)
    row = run_log.table_publish_history(run_log.read_event_log(spark, path), "gold").first()
    assert (row["update_id"], row["run_state"], row["published"], row["published_rows"]) == (
        "run-x", "COMPLETED", True, 12)


def test_a_failing_rule_without_a_name_reports_alike_when_streamed(spark, scratch):
    from strata.streaming import log_report
    from strata.streaming.runner import run_available

    rules = '[{"dataset": "TEST_x", "failed_records": 2}, {"name": "g", "dataset": "TEST_x", "failed_records": 1e1}]'
    spark.range(1).selectExpr(
        "'e' id", "timestamp'2022-01-01' timestamp", "named_struct('pipeline_id', 'p', 'pipeline_name', 'p', 'update_id', 'u', 'flow_name', 'f') origin",
        "'flow_progress' event_type", "'INFO' level", "'' message",
        f"""'{{"flow_progress": {{"metrics": {{"num_output_rows": 1}}, "data_quality": {{"expectations": {rules}}}}}}}' details""").write.parquet(f"{scratch}/log")
    log = run_log.read_event_log(spark, f"{scratch}/log")
    run_available(log_report.start_latest_run_stream(spark.readStream.schema(log.schema).parquet(f"{scratch}/log"), f"{scratch}/runs", f"{scratch}/cp"))
    streamed = log_report.read_latest_run_report(spark, f"{scratch}/runs").first()
    batch = run_log.expectation_failure_gate(log).first()
    assert streamed.failed_rules == batch.failed_rules == ["g"] and (streamed.records, streamed.verdict) == (batch.records, batch.verdict) == (2, "failed")
