"""Casts, the day-first date and event-log JSON fields on rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.casts import is_int32_text, lenient_int, parse_day_first_date, whole_number


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_int(spark):
    values = ["7.9", " 7 ", "3000000000", "-7.9", "+7", "id-7", "7.", ".5", "#REF!", "", None, "2147483647", "\t12\n"]
    got = [r[0] for r in _one_col(spark, values).select(lenient_int(F.col("s"))).collect()]
    assert got == [7, 7, None, -7, 7, None, None, None, None, None, None, 2147483647, 12]


def test_is_int32_text(spark):
    values = ["536001", "C536001", "3000000000", " 12 ", "-5", None, "", "1.0"]
    got = [r[0] for r in _one_col(spark, values).select(is_int32_text(F.col("s"))).collect()]
    assert got == [True, False, False, True, True, False, False, False]


def test_day_first_date(spark):
    values = ["3-4-2021 9.5", "03-04-21 9.05", "31-02-2021 9.05", "03-04-2021", "03-04-2021 24.00",
              "2021-04-03 09:05", "n/a", "", None, " 07-01-2022 10.54", "07-01-2022 10.54", "7-1-2022 23.59"]
    got = [r[0] for r in _one_col(spark, values).select(parse_day_first_date(F.col("s"))).collect()]
    assert got == [dt.date(2021, 4, 3), dt.date(21, 4, 3), None, None, None, None, None, None, None, None,
                   dt.date(2022, 1, 7), dt.date(2022, 1, 7)]


def test_whole_number(spark):
    got = [r[0] for r in _one_col(spark, ["7", " 8 ", "1.5", "x", None, "-3"]).select(whole_number(F.col("s"))).collect()]
    assert got == [7, 8, None, None, None, -3]
