"""Reference SQL (DuckDB dialect) stating what each event-log report returns, over the stored
log registered as the view ``event_log``. The tests compare the Spark reports with these."""

# Logged rule counters: one row per expectations entry of every event whose details is valid
# JSON with a non-null flow_progress.metrics; counters as 64-bit integers or NULL.
ENTRIES = r"""
WITH finished AS (
    SELECT id, timestamp, origin.update_id AS update_id, origin.pipeline_id AS pipeline_id, details
    FROM event_log
    WHERE json_valid(details)
      AND coalesce(json_type(json_extract(details, '$.flow_progress.metrics')) <> 'NULL', false)),
raw_entries AS (
    SELECT id AS event_id, timestamp, update_id, pipeline_id,
           unnest(json_extract(details, '$.flow_progress.data_quality.expectations[*]')) AS e
    FROM finished
    WHERE json_type(json_extract(details, '$.flow_progress.data_quality.expectations')) = 'ARRAY'),
entries AS (
    SELECT event_id, timestamp, update_id, pipeline_id,
           json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.dataset') AS dataset,
           TRY_CAST(NULLIF(regexp_extract(json_extract_string(e, '$.passed_records'), '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS passed_records,
           TRY_CAST(NULLIF(regexp_extract(json_extract_string(e, '$.failed_records'), '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS failed_records
    FROM raw_entries),
latest AS (
    SELECT origin.update_id AS update_id FROM event_log WHERE origin.update_id IS NOT NULL
    ORDER BY timestamp DESC, origin.update_id DESC LIMIT 1),
latest_entries AS (
    SELECT update_id, event_id, name, dataset, passed_records, failed_records FROM entries
    WHERE update_id = (SELECT update_id FROM latest) AND coalesce(regexp_matches(dataset, 'TEST.*'), false))
"""

NEWEST_RUN_EVENT_TIME = """
SELECT max(timestamp) AS timestamp FROM event_log WHERE origin.update_id IS NOT NULL"""

LATEST_RUN_EVENTS = ENTRIES + """
SELECT id, timestamp, event_type, origin.flow_name AS flow_name, origin.update_id AS update_id
FROM event_log WHERE origin.update_id = (SELECT update_id FROM latest)"""

LATEST_RUN_TEST_COUNTERS = ENTRIES + "SELECT * FROM latest_entries"

LATEST_RUN_FAILED_RULES = ENTRIES + """
SELECT name, dataset FROM latest_entries WHERE failed_records > 0"""

LATEST_RUN_VERDICT = ENTRIES + """
, s AS (SELECT count(*) AS records, count(*) FILTER (WHERE failed_records > 0) AS failed FROM latest_entries)
SELECT (SELECT update_id FROM latest) AS update_id, records, failed,
       CASE WHEN records = 0 THEN 'no_records' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS verdict,
       CASE WHEN records > 0 AND failed = 0 THEN 0 ELSE 1 END AS exit_code
FROM s"""

LATEST_RUN_EXIT_STATUS = ENTRIES + """
, s AS (SELECT count(*) AS records, count(*) FILTER (WHERE failed_records > 0) AS failed,
               list_sort(coalesce(list(name) FILTER (WHERE failed_records > 0), [])) AS failed_rules
        FROM latest_entries)
SELECT (SELECT update_id FROM latest) AS update_id, records, failed_rules,
       CASE WHEN records = 0 THEN 'no_records' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS verdict,
       CASE WHEN records > 0 AND failed = 0 THEN 0 ELSE 1 END AS exit_code
FROM s"""

COUNTER_TOTALS_PER_RUN = ENTRIES + """
SELECT update_id, dataset, name, count(*) AS events, sum(passed_records)::BIGINT AS passed_records,
       sum(failed_records)::BIGINT AS failed_records
FROM entries WHERE update_id IS NOT NULL GROUP BY update_id, dataset, name"""

VERDICT_PER_RUN = ENTRIES + """
, runs AS (SELECT origin.update_id AS update_id, max(timestamp) AS last_event_time FROM event_log
           WHERE origin.update_id IS NOT NULL GROUP BY 1),
s AS (SELECT update_id, count(*) AS records, count(*) FILTER (WHERE failed_records > 0) AS failed
      FROM entries WHERE update_id IS NOT NULL AND coalesce(regexp_matches(dataset, 'TEST.*'), false) GROUP BY 1)
SELECT r.update_id, r.last_event_time, coalesce(s.records, 0) AS records, coalesce(s.failed, 0) AS failed,
       CASE WHEN coalesce(s.records, 0) = 0 THEN 'no_records' WHEN s.failed > 0 THEN 'failed' ELSE 'passed' END AS verdict
FROM runs r LEFT JOIN s USING (update_id)"""

LATEST_VERDICT_PER_PIPELINE = ENTRIES + """
, ranked AS (
    SELECT origin.pipeline_id AS pipeline_id, origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
           row_number() OVER (PARTITION BY origin.pipeline_id
                              ORDER BY timestamp DESC, origin.update_id DESC, origin.pipeline_name DESC) AS rn
    FROM event_log WHERE origin.update_id IS NOT NULL),
s AS (SELECT update_id, count(*) AS records, count(*) FILTER (WHERE failed_records > 0) AS failed
      FROM entries WHERE update_id IS NOT NULL AND coalesce(regexp_matches(dataset, 'TEST.*'), false) GROUP BY 1)
SELECT r.pipeline_id, r.pipeline_name, r.update_id, coalesce(s.records, 0) AS records, coalesce(s.failed, 0) AS failed,
       CASE WHEN coalesce(s.records, 0) = 0 THEN 'no_records' WHEN s.failed > 0 THEN 'failed' ELSE 'passed' END AS verdict
FROM ranked r LEFT JOIN s USING (update_id) WHERE r.rn = 1"""

ROWS_WRITTEN_PER_FLOW = r"""
SELECT id AS event_id, origin.update_id AS update_id, origin.flow_name AS flow_name,
       json_extract_string(details, '$.flow_progress.status') AS status,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(details, '$.flow_progress.metrics.num_output_rows'), '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS num_output_rows,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(details, '$.flow_progress.data_quality.dropped_records'), '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS dropped_records
FROM event_log
WHERE json_valid(details)
  AND coalesce(json_type(json_extract(details, '$.flow_progress.metrics.num_output_rows')) <> 'NULL', false)"""

# Per run: start, newest state, and the newest COMPLETED write of the gold flow with a whole
# row count. NULL times and ids sort lowest, as in the Spark struct ordering.
GOLD_PUBLISH_PER_RUN = r"""
WITH ev AS (
    SELECT id, timestamp, origin.update_id AS update_id,
           CASE WHEN json_valid(details) THEN
               CASE WHEN event_type = 'update_progress'
                    THEN json_extract_string(details, '$.update_progress.state') END END AS state,
           CASE WHEN json_valid(details) THEN
               CASE WHEN event_type = 'flow_progress' AND origin.flow_name = 'daily_sales_uk_2022'
                         AND json_extract_string(details, '$.flow_progress.status') = 'COMPLETED'
                    THEN TRY_CAST(NULLIF(regexp_extract(json_extract_string(details, '$.flow_progress.metrics.num_output_rows'), '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT)
               END END AS gold_rows
    FROM event_log WHERE origin.update_id IS NOT NULL),
runs AS (SELECT update_id, min(timestamp) AS started_at FROM ev GROUP BY update_id),
states AS (
    SELECT update_id, state,
           row_number() OVER (PARTITION BY update_id
                              ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, state DESC) AS rn
    FROM ev WHERE state IS NOT NULL),
writes AS (
    SELECT update_id, gold_rows, timestamp,
           row_number() OVER (PARTITION BY update_id
                              ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, gold_rows DESC) AS rn
    FROM ev WHERE gold_rows IS NOT NULL)
SELECT r.update_id, r.started_at, s.state AS run_state, w.gold_rows IS NOT NULL AS published,
       w.gold_rows AS published_rows, w.timestamp AS published_at
FROM runs r
LEFT JOIN states s ON s.update_id = r.update_id AND s.rn = 1
LEFT JOIN writes w ON w.update_id = r.update_id AND w.rn = 1"""

# A failing run opens a series unless the rule's run before it failed too.
FAILURE_SERIES_PER_RULE = ENTRIES + """
, runs AS (SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, max(timestamp) AS newest
           FROM event_log WHERE origin.update_id IS NOT NULL GROUP BY ALL),
outcomes AS (SELECT pipeline_id, dataset, name, update_id, coalesce(bool_or(failed_records > 0), false) AS fails
             FROM entries WHERE update_id IS NOT NULL GROUP BY ALL),
placed AS (SELECT o.*, r.newest, coalesce(lag(fails) OVER w, false) AS failed_before,
                  lead(CASE WHEN NOT fails THEN o.update_id END) OVER w AS fixed
           FROM outcomes o JOIN runs r ON o.update_id = r.update_id AND o.pipeline_id IS NOT DISTINCT FROM r.pipeline_id
           WINDOW w AS (PARTITION BY o.pipeline_id, dataset, name ORDER BY r.newest, o.update_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE fails AND NOT failed_before) OVER (
                 PARTITION BY pipeline_id, dataset, name ORDER BY newest, update_id) AS series FROM placed)
SELECT pipeline_id, dataset, name, (list(update_id ORDER BY newest, update_id))[1] AS first_update_id,
       (list(update_id ORDER BY newest DESC, update_id DESC))[1] AS last_update_id, min(newest) AS failing_since,
       count(*) AS failed_runs, max(fixed) AS fixed_update_id
FROM numbered WHERE fails GROUP BY pipeline_id, dataset, name, series"""
