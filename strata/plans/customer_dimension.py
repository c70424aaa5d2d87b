"""A customer table that tells which name each customer had in which period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.sources.commits import CommitLog

_NAMES = "customer_id int, load_time timestamp, customer_name string"
_PERIODS = "customer_id int, valid_from timestamp, customer_name string, valid_to timestamp"


def name_periods(names: DataFrame) -> DataFrame:
    """``customer_id, valid_from, customer_name, valid_to`` from rows that say which name was delivered when.

    Of several names at one time the greatest counts. Successive deliveries of one name form one period,
    which ends where the next begins; the last has no end."""
    known = names.groupBy("customer_id", "load_time").agg(F.max("customer_name").alias("customer_name"))
    in_order = Window.partitionBy("customer_id").orderBy("load_time")
    before = F.lag(F.struct("customer_name")).over(in_order)
    starts = known.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.customer_name").eqNullSafe(F.col("customer_name")))
    return starts.select("customer_id", F.col("load_time").alias("valid_from"), "customer_name",
                         F.lead("load_time").over(in_order).alias("valid_to"))


class CustomerDimension:
    """The periods of all customers, kept below ``root`` and brought up to date from new rows alone.

    A late row can split a period, so every delivered name is kept with its time. A run works out anew
    only the customers that its rows name and takes over the others' periods. Its result counts from one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, root)

    def table(self) -> DataFrame:
        return self.log.read("periods", _PERIODS)

    def add(self, customers: DataFrame) -> bool:
        """Take up clean customer rows, in any order. Tells whether they held anything new."""
        spark, key = self.log.spark, ["customer_id", "load_time", "customer_name"]
        known = self.log.read("names", _NAMES)
        folder = self.log.write(customers.select(*key).distinct().join(known, [
            customers[c].eqNullSafe(known[c]) for c in key], "left_anti"), "names")
        new = spark.read.schema(_NAMES).parquet(folder)
        if new.isEmpty():
            return False
        touched = new.select("customer_id").distinct()
        periods = name_periods(known.join(touched, "customer_id", "left_semi").unionByName(new)).unionByName(
            self.table().join(touched, "customer_id", "left_anti"))
        written = self.log.write(periods, "periods")
        self.log.commit({"names": [*self.log.folders.get("names", []), folder], "periods": [written]})
        return True
