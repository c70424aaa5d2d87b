"""Streaming integrity checks over clean invoice lines that keep arriving.

* Unique key: a running count per (invoice_no, stock_code). Nearly every line has a key of its own,
  so the counts are kept in files, not in a state store, and each batch adds its own to them.
* One customer per invoice: streaming de-duplication of (invoice_no, customer_id) pairs
  feeding a running count per invoice.
* Referential: new lines are anti-joined, pre-aggregated per customer id, with the customers
  known at that time; the unmatched counts are stored and re-checked against the current
  customers on every run, so a customer arriving after its invoices clears them.

The counting checks emit only the keys a batch changed (update mode); those rows are stored
per batch, and the current count of a key is its latest (largest) emitted value. A batch in
which some key first breaks the rule is recorded as a violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.checks import INVOICE_KEY
from strata.streaming.runner import batch_writes


def _update_writer(out_path: str, violations_path: str, limit: int):
    """Store the keys a batch changed and, in the same pass (``observe``), count those that
    reached ``limit``; a batch with such keys is recorded as a violation."""
    def write(batch: DataFrame, batch_id: int) -> None:
        observation = Observation(f"violations_{batch_id}")
        observed = batch.observe(observation, F.count_if(F.col("counter") >= limit).alias("keys"))
        batch_writes(observed, out_path, batch_id)
        broken = int(observation.get["keys"])
        if broken:
            flag = batch.sparkSession.createDataFrame([(broken,)], "keys bigint")
            batch_writes(flag, violations_path, batch_id)
    return write


def _columns(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in names)


def start_unique_key_stream(clean_invoices: DataFrame, out_path: str, violations_path: str,
                            checkpoint: str) -> StreamingQuery:
    store = _update_writer(out_path, violations_path, 2)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*INVOICE_KEY, F.lit(1).alias("new"), F.lit(0).cast("long").alias("before"))
        if batch_id:
            earlier = batch.sparkSession.read.schema(f"{_columns(batch, INVOICE_KEY)}, counter long, batch_id long").parquet(out_path)
            lines = lines.unionByName(earlier.where(F.col("batch_id") < batch_id).select(
                *INVOICE_KEY, F.lit(0).alias("new"), F.col("counter").alias("before")))
        counts = lines.groupBy(*INVOICE_KEY).agg(F.sum("new").alias("new"), F.max("before").alias("before")).where("new > 0")
        store(counts.select(*INVOICE_KEY, (F.col("new") + F.col("before")).alias("counter")), batch_id)

    return (clean_invoices.select(*INVOICE_KEY).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_single_customer_stream(clean_invoices: DataFrame, out_path: str, violations_path: str,
                                 checkpoint: str) -> StreamingQuery:
    pairs = clean_invoices.select("invoice_no", "customer_id").dropDuplicates(["invoice_no", "customer_id"])
    counts = pairs.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("counter"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_update_writer(out_path, violations_path, 2))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_counts(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """Current count per key: the largest value any batch emitted (counts only grow)."""
    return spark.read.parquet(out_path).groupBy(*keys).agg(F.max("counter").alias("counter"))


def first_violation(spark: SparkSession, violations_path: str):
    """The first batch id in which some key broke the rule, or None."""
    try:
        row = spark.read.parquet(violations_path).agg(F.min("batch_id")).first()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    return row[0]


def start_orphan_stream(clean_invoices: DataFrame, customer_ids: callable, orphans_path: str,
                        checkpoint: str) -> StreamingQuery:
    """Store, per batch, the line counts of customer ids unknown at that time.

    ``customer_ids()`` returns the current clean customer ids (a batch DataFrame), read afresh
    for every micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
        known = customer_ids().select(F.col("customer_id").cast("bigint").alias("customer_id"))
        batch_writes(lines.join(known, "customer_id", "left_anti"), orphans_path, batch_id)

    return (clean_invoices.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def orphan_line_count(spark: SparkSession, orphans_path: str, customer_ids: DataFrame) -> DataFrame:
    """Re-check all stored unmatched counts against the current customers: one row, counter."""
    known = customer_ids.select(F.col("customer_id").cast("bigint").alias("customer_id"))
    try:
        stored = spark.read.parquet(orphans_path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([(0,)], "counter bigint")
        raise
    per_id = stored.groupBy("customer_id").agg(F.sum("lines").alias("lines"))
    return (per_id.join(known, "customer_id", "left_anti")
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("counter")))
