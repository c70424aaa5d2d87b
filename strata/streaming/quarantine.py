"""Streaming quarantine: as raw rows arrive, each broken rule of each conformed row is appended
to a Parquet table.

The rows need no state (one projection and explode per row), so the stream is append-only into
Spark's file sink, which commits each micro-batch's files exactly once through its own log: a
run killed part-way and started again neither loses nor repeats a row. Readers of the folder
see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators.expectations import Rule
from strata.operators.quarantine import VIOLATIONS


def start_quarantine_stream(bronze: DataFrame, dataset: str, rules: list[Rule], path: str,
                            checkpoint: str) -> StreamingQuery:
    """Start appending ``dataset``'s rule violations from a streaming raw DataFrame."""
    return (VIOLATIONS[dataset](bronze, rules).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_quarantine(spark: SparkSession, bronze_schema, dataset: str, rules: list[Rule],
                    path: str) -> DataFrame:
    """The committed quarantine rows; empty (with the same columns) before the first batch."""
    empty = VIOLATIONS[dataset](spark.createDataFrame([], bronze_schema), rules)
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except Exception as error:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(error):
            return empty
        raise
