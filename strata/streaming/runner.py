"""Running availableNow queries, and writing their batches so that replays change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_writes(df: DataFrame, path: str, batch_id: int, partition: str = "batch_id") -> None:
    """Write one micro-batch's rows under ``path/<partition>=<batch_id>``, replacing what a
    previous attempt of the same batch wrote there (idempotent replays)."""
    # Written straight to its folder: a partitioned write would sort all rows by the one value first.
    df.write.mode("overwrite").parquet(f"{path}/{partition}={batch_id}")
