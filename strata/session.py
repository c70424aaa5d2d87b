"""The session settings that the jobs assume."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package is written for. AQE re-plans joins and coalesces
# shuffle partitions at run time; UTC keeps timestamps and derived dates stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Let a session setting have another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def listing_many_files(spark: SparkSession):
    """While this lasts, a few tasks look up the files to read. As a rule Spark starts a task for every
    single file, which takes longer than reading it where thousands of small files arrive."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return setting(spark, name, min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism))


def scanning_in_small_pieces(spark: SparkSession):
    """While this lasts, stored tables are read in pieces of 32 MB instead of 128. Invoice lines are stored so tightly that
    the larger ones hold millions of them, and most of a cluster would wait for the last few."""
    return setting(spark, "spark.sql.files.maxPartitionBytes", 32 << 20)
