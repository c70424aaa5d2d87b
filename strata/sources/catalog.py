"""Catalog tables: storing results with a comment and a quality tier, reading their
properties back, and dropping a schema's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import setting

QUALITY = "quality"
#: So many partitions a task writes at once. Rows of any further ones are sorted by partition first.
OPEN_PARTITIONS = 16


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a schema (database), optionally at a storage location."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}{where}")


def set_table_metadata(spark: SparkSession, name: str, quality: str | None = None,
                       comment: str | None = None) -> None:
    if quality is not None:
        spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({_literal(QUALITY)} = {_literal(quality)})")
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {_quote(name)} IS {_literal(comment)}")


def materialize_table(df: DataFrame, name: str, quality: str | None = None,
                      comment: str | None = None, mode: str = "overwrite",
                      partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the Parquet catalog table ``name`` with a tier property and comment,
    and return the stored table. ``partition_by`` (e.g. the invoice year) enables partition
    pruning for readers that filter on it."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # By default a task sorts all its rows by partition before it writes any, in memory or on disk.
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS):
        writer.saveAsTable(name)
    set_table_metadata(df.sparkSession, name, quality, comment)
    return df.sparkSession.table(name)


def temporary_dataset(df: DataFrame, name: str) -> DataFrame:
    """Name an intermediate result for this session without publishing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_info(spark: SparkSession, name: str) -> dict:
    """``quality`` property, comment (NULL when none) and stored row count of a table."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}
    schema, _, table = name.rpartition(".")
    comment = spark.catalog.getTable(name).description
    rows = spark.table(name).agg(F.count(F.lit(1))).first()[0]
    return {"table_name": table, "quality": props.get(QUALITY), "comment": comment or None,
            "row_count": int(rows)}


def drop_schema_tables(spark: SparkSession, schema: str) -> list[str]:
    """If ``schema`` exists, drop each of its stored tables and then the schema, returning the
    dropped table names; temporary views are neither listed nor dropped. An absent schema is
    reported (an empty list), not an error."""
    if not spark.catalog.databaseExists(schema):
        return []
    tables = [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary]
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(schema)}.`{table}`")
    spark.sql(f"DROP SCHEMA IF EXISTS {_quote(schema)} CASCADE")
    return tables
