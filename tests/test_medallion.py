"""The whole job over small landing files made up for the test: restarts, crashes and fail rules."""

import os

import pytest

from strata import report
from strata.operators import run_log
from strata.operators.expectations import DEFAULT_RULES, FAIL, ExpectationFailure, Rule

ROW_RULES = [r for r in DEFAULT_RULES if r.action != FAIL]


def land(landing, feed, name, *lines):
    header = {"customers": "CustomerID,CustomerName",
              "invoices": "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"}[feed]
    os.makedirs(f"{landing}/{feed}", exist_ok=True)
    with open(f"{landing}/{feed}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")


def sale(number, quantity=1, day=4, customer=1):
    return f"{number},A,thing,{quantity},{day}-3-2022 9.00,2.0,{customer},United Kingdom"


@pytest.fixture()
def landing(scratch):
    land(f"{scratch}/landing", "customers", "a.csv", "1,Ann", "2,Bo")
    land(f"{scratch}/landing", "invoices", "a.csv", sale(1), sale(2, -1), sale("", -3))
    return f"{scratch}/landing"


def logged(job, dataset):
    """Summed (passed, failed, dropped) of a dataset's first rule over all logged runs."""
    log = run_log.read_event_log(job.spark, job.log_path).where(f"origin.flow_name = '{dataset}'")
    row = log.selectExpr(
        "from_json(details, 'flow_progress struct<data_quality struct<dropped_records long, "
        "expectations array<struct<passed_records long, failed_records long>>>>').flow_progress.data_quality d").selectExpr(
        "sum(d.expectations[0].passed_records)", "sum(d.expectations[0].failed_records)", "sum(d.dropped_records)").first()
    return tuple(row)


@pytest.mark.parametrize("details, status, printed", [
    ('{"flow_progress": {"metrics": {"num_output_rows": 1}, "data_quality": {"expectations": '
     '[{"name": "r1", "dataset": "TEST_x", "passed_records": 1, "failed_records": 2}]}}}', 1, "failed: r1"),
    ('{"flow_progress": {"metrics": {"num_output_rows": 1}, "data_quality": {"expectations": '
     '[{"name": "r1", "dataset": "TEST_x", "passed_records": 1, "failed_records": 0}]}}}', 0, "passed"),
    ("{}", 1, "no test rules")])
def test_report_command(spark, scratch, capsys, details, status, printed):
    spark.sql("SELECT 'e' id, timestamp'2022-01-01' timestamp, named_struct('pipeline_id', 'p', 'pipeline_name', 'p', "
              "'update_id', 'u', 'flow_name', 'f') origin, 'flow_progress' event_type").selectExpr(
        "*", "'INFO' level", "'' message", f"'{details}' details").write.parquet(f"{scratch}/log")
    assert report.report(spark, f"{scratch}/log") == status
    assert printed in capsys.readouterr().out
