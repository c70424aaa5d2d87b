"""The job that tests the retail tables: build them in a schema of their own, judge them, and clean up after success."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import run_log
from strata.operators.audits import Constraint, integration_constraints
from strata.plans import retail
from strata.plans.context import JobRun, job_state_root
from strata.sources import catalog

TASKS = "task_key string, state string, failed_rules array<string>, schema_exists boolean"


def failed_constraints(run: JobRun, constraints: list[Constraint]) -> list[str]:
    """Names of the constraints for which the run logged failed records."""
    judged = sorted({c.dataset for c in constraints})
    counters = run_log.logged_counters(run.event_log(), run.update_id)
    return sorted({r[0] for r in counters.where(F.col("dataset").isin(judged) & (F.col("failed_records") > 0)).select("rule_name").collect()})


def run_test_job(spark: SparkSession, folder: str, root: str, schema: str, constraints: list[Constraint]) -> tuple[list[tuple], dict[str, int]]:
    """Test the tables that the raw rows in ``folder`` lead to. Returns a row per task (:data:`TASKS`) and the
    audited value of each constraint.

    The test starts from an empty schema: what an earlier run left there is dropped. The schema is dropped
    again only if every constraint holds, so a failed test leaves its tables to look into."""
    catalog.drop_schema_tables(spark, schema)
    run = JobRun(spark, root, schema=schema)
    values = {r["rule_name"]: r["value"] for r in retail.run_integration_test(run, folder, constraints)}
    failed = failed_constraints(run, constraints)
    tasks = [("unit_test_run", "FAILED" if failed else "SUCCESS", failed, spark.catalog.databaseExists(schema))]
    if not failed:
        catalog.drop_schema_tables(spark, schema)
    return [*tasks, ("clean_up", "SKIPPED" if failed else "SUCCESS", [], spark.catalog.databaseExists(schema))], values


def integration_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """The test job twice: with the constraints as they stand, then with the values that the first run found."""
    root = f"{job_state_root(spark)}/test-job-{uuid.uuid4().hex[:12]}"
    schema, constraints, rows = "test_" + root[-12:], integration_constraints(), []
    for number in (1, 2):
        tasks, values = run_test_job(spark, folder, root, schema, constraints)
        rows += [(number, *task) for task in tasks]
        constraints = [replace(c, expected=values[c.name]) for c in constraints]
    return spark.createDataFrame(rows, f"job_run int, {TASKS}")
