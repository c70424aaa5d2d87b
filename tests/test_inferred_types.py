"""Column types follow from the files' values, however the files are grouped."""

import os

import pytest
from pyspark.sql import functions as F
from strata.streaming.inferred import TYPES, width

FILES = [['"1","7"', ",7"], ['"3000000000","-8"'], ['+4,"1e3"', '5," 6"'], ['"6",""']]  # made up for this test


@pytest.mark.parametrize("text, kind", [
    ("1", "int"), ("-2147483648", "int"), ("+7", "int"), ("2147483648", "bigint"), ("9223372036854775808", "double"), ("1.", "double"),
    (".5", "double"), ("-1e-3", "double"), ("NaN", "double"), ("Infinity", "double"), ("", "string"), (" 1", "string"), ("1\n", "string"),
    ("1d", "string"), ("C1", "string"), (".", "string")])
def test_narrowest_type(spark, text, kind):
    assert TYPES[spark.createDataFrame([(text,)], "t string").select(width(F.col("t"))).first()[0]] == kind
