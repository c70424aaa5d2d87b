"""Invoice files delivered again under another name; the lines are made up for the test."""

import datetime as dt

from strata.operators.expectations import DEFAULT_RULES
from strata.plans.resent import resent_files

SCHEMA = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, "
          "CustomerID int, Country string, load_time timestamp, source_file string")


def test_copies_are_found_whatever_their_order_and_repeats(spark):
    one = ("1", None, "a", 2, "1-2-2022 9.00", 1.5, 7, "France")
    moved = ("1", "a", None, 2, "1-2-2022 9.00", 1.5, 7, "France")
    back = ("2", "b", "b", -1, "1-2-2022 9.00", 2.0, 7, None)
    files = {"b.csv": (2, [one, back]), "a.csv": (2, [back, one, one]), "first.csv": (1, [one, back]),
             "less.csv": (1, [one]), "moved.csv": (3, [moved, back]), "returns.csv": (3, [back])}
    rows = [(*line, dt.datetime(2022, 1, day), name) for name, (day, lines) in files.items() for line in lines]
    got = {r.source_file: tuple(r)[1:] for r in resent_files(spark.createDataFrame(rows, SCHEMA), list(DEFAULT_RULES)).collect()}
    assert got == {"first.csv": ("first.csv", False, 2, 3.0), "b.csv": ("first.csv", True, 2, 3.0), "a.csv": ("first.csv", True, 3, 6.0),
                   "less.csv": ("less.csv", False, 1, 3.0), "moved.csv": ("moved.csv", False, 2, 3.0), "returns.csv": ("returns.csv", False, 1, None)}


def test_only_hashes_of_lines_are_shuffled(spark):
    plan = resent_files(spark.createDataFrame([], SCHEMA), list(DEFAULT_RULES))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("Description" in line for line in dealt)
