"""One job run's storage: its catalog schema, its event log and its run id."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import run_log
from strata.sources import catalog


def job_state_root(spark: SparkSession) -> str:
    """Shared folder for job state: ``spark.checkpoint.dir``, or the session's checkpoint folder.

    On a single machine a folder inside the warehouse serves where neither is set, and becomes
    the session's checkpoint folder. A cluster must name one that all its machines share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata_state"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass
class JobRun:
    """A run of the retail job: tables go to a schema of their own and rule counters to an
    append-only event log, both below ``root``."""

    spark: SparkSession
    root: str
    update_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    schema: str = ""
    log_path: str = ""

    def __post_init__(self):
        if not self.schema:
            self.schema = "strata_" + uuid.uuid4().hex[:12]
        if not self.log_path:
            self.log_path = f"{self.root}/event_log"
        catalog.create_schema(self.spark, self.schema, f"{self.root}/{self.schema}.db")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "JobRun":
        root = f"{job_state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root)

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def publish(self, df: DataFrame, name: str, quality: str, comment: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        return catalog.materialize_table(df, self.table(name), quality, comment,
                                         partition_by=partition_by)

    def log_counters(self, counts: DataFrame, output_rows: DataFrame, kind: str = "rules", status: str = "COMPLETED") -> None:
        """Append this run's per-rule counters to the event log, one event per dataset and ``kind``."""
        now = datetime.now(timezone.utc)
        events = run_log.flow_events(counts, output_rows, self.update_id, now, kind=kind, status=status)
        run_log.append_events(events, self.log_path)

    def log_table_written(self, name: str, rows: int) -> None:
        """Append an event recording that this run wrote ``rows`` rows to table ``name``."""
        now = datetime.now(timezone.utc)
        run_log.append_events(run_log.table_written_event(self.update_id, name, rows, now, self.spark),
                              self.log_path)

    def log_state(self, state: str) -> None:
        now = datetime.now(timezone.utc)
        run_log.append_events(run_log.run_state_event(self.update_id, state, now, self.spark),
                              self.log_path)

    def event_log(self) -> DataFrame:
        return run_log.read_event_log(self.spark, self.log_path)


def output_rows(dataset: str, df: DataFrame) -> DataFrame:
    """``dataset, num_output_rows`` for a stored table."""
    return df.agg(F.count(F.lit(1)).alias("num_output_rows")).select(
        F.lit(dataset).alias("dataset"), "num_output_rows")
