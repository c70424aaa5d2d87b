"""Raw tables whose column types follow from the values in the files.

What is stored is each field's own text. Beside it, every micro-batch notes per column the narrowest type
that holds all its values; the column's type is the widest of these notes, so it doesn't depend on how
files were grouped. The table is a view that reads the text as that type. A later file may widen a
column at once, without rewriting rows, and text that once passed for a number is still what the file had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import listing_many_files
from strata.sources import catalog
from strata.sources.landing import FEED_SCHEMAS, read_feed_stream
from strata.streaming.runner import batch_writes, run_available

#: From the narrowest to the widest; each holds all values of those before it.
TYPES = ("int", "bigint", "double", "string")
_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"(?i)\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z"
_NOTES = "column_name string, width int"


def width(text: Column) -> Column:
    """The place in :data:`TYPES` of the narrowest type that holds a field's text; NULL for NULL, which fits all."""
    return (F.when(text.isNull(), None)
            .when(text.rlike(_WHOLE) & text.try_cast("int").isNotNull(), 0)
            .when(text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(), 1)
            .when(text.rlike(_DECIMAL), 2).otherwise(3))


class InferredFeed:
    """One feed's raw table ``table`` with inferred types. Its rows, notes and progress lie below ``root``."""

    def __init__(self, spark: SparkSession, landing_dir: str, feed: str, root: str, table: str):
        self.spark, self.landing_dir, self.feed, self.root, self.table = spark, landing_dir, feed, root.rstrip("/"), table
        self.columns = FEED_SCHEMAS[feed].names

    def start(self, max_files_per_trigger: int | None = None):
        """Start loading the files that have not been loaded yet; returns the running query."""
        def write(batch: DataFrame, batch_id: int) -> None:
            seen = Observation(f"widths_{self.feed}_{batch_id}")
            batch_writes(batch.observe(seen, *[F.max(width(F.col(c))).alias(c) for c in self.columns]), f"{self.root}/text", batch_id)
            notes = [(c, seen.get[c]) for c in self.columns]
            batch_writes(self.spark.createDataFrame(notes, _NOTES), f"{self.root}/widths", batch_id)

        text = T.StructType([T.StructField(c, T.StringType()) for c in self.columns])
        return (read_feed_stream(self.spark, self.landing_dir, self.feed, max_files_per_trigger, text).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())

    def _notes(self) -> dict[str, int | None]:
        """The widest note of each column; none before the first batch."""
        try:
            notes = self.spark.read.parquet(f"{self.root}/widths").groupBy("column_name").agg(F.max("width")).collect()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return {}
        return {name: widest for name, widest in notes}

    def _types(self, notes: dict[str, int | None]) -> dict[str, str]:
        """Each column's type, in file order. A column without any value is text."""
        return {c: TYPES[-1 if notes.get(c) is None else notes[c]] for c in self.columns}

    def run(self, max_files_per_trigger: int | None = None) -> dict[str, str]:
        """Load what has arrived, let the table show it, and return the columns' types."""
        with listing_many_files(self.spark):
            run_available(self.start(max_files_per_trigger))
        notes = self._notes()
        types = self._types(notes)
        shown = ", ".join(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in types.items())
        if not notes:
            return types
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table} TBLPROPERTIES ('{catalog.QUALITY}' = 'bronze') AS "
                       f"SELECT {shown}, load_time, source_file FROM parquet.`{self.root}/text`")
        return types
