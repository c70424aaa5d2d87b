"""Streaming gold table: daily sales kept current as clean invoice lines arrive.

The running sums live in the state store, one entry per (country, day); each micro-batch
emits the complete (small: days times one country) result, which overwrites the stored table.
A late line therefore revises its day rather than adding a row, and a replayed batch rewrites
the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import sales


def start_daily_sales_stream(clean_invoices: DataFrame, table_path: str, checkpoint: str,
                             year: int = 2022, country: str = "United Kingdom") -> StreamingQuery:
    running = (clean_invoices.filter((F.col("invoice_year") == year) & (F.col("country") == country))
               .groupBy("country", "invoice_date").agg(sales.total_sales()))

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (running.writeStream.outputMode("complete").foreachBatch(overwrite)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("country", "invoice_date", "total_sales")
