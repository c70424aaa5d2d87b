"""Storing tables with tier properties and comments, and dropping a schema's tables."""

from pyspark.sql import DataFrameWriter

from strata.sources import catalog


def test_materialize_and_read_back(spark, scratch):
    catalog.create_schema(spark, "strata_catalog_test", f"{scratch}/db")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    stored = catalog.materialize_table(df, "strata_catalog_test.t1", "silver", "kept rows")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    info = catalog.table_info(spark, "strata_catalog_test.t1")
    assert info == {"table_name": "t1", "quality": "silver", "comment": "kept rows", "row_count": 3}
    catalog.materialize_table(df, "strata_catalog_test.t2", "gold")
    assert catalog.table_info(spark, "strata_catalog_test.t2")["comment"] is None
    spark.range(1).createOrReplaceTempView("strata_catalog_view")
    assert sorted(catalog.drop_schema_tables(spark, "strata_catalog_test")) == ["t1", "t2"]
    assert not spark.catalog.databaseExists("strata_catalog_test")
    assert catalog.drop_schema_tables(spark, "strata_catalog_test") == []
    assert spark.catalog.tableExists("strata_catalog_view")


def test_partitions_are_written_without_sorting_all_rows(spark, scratch, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, save = spark.conf.get(name), DataFrameWriter.saveAsTable
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), save(self, *a, **k))[1])
    catalog.create_schema(spark, "strata_partition_test", f"{scratch}/db")
    rows = spark.range(0, 200, 1, 2).selectExpr("id", "nullif(id % 40, 7) AS part")  # more partitions than are written at once
    stored = catalog.materialize_table(rows, "strata_partition_test.t", partition_by=["part"])
    assert sorted(map(tuple, stored.select("id", "part").collect())) == sorted(map(tuple, rows.collect()))
    assert seen[0] > 0 and spark.conf.get(name) == before
    catalog.drop_schema_tables(spark, "strata_partition_test")
