"""Incremental queries fed in several runs from small made-up rows: each run resumes from the
saved progress, late rows revise results, and a run with nothing new changes nothing."""

import datetime as dt
import os
import time

from strata.operators import checks as batch_checks
from strata.operators import conform, expectations, sales
from strata.operators.expectations import CUSTOMER_SILVER, DEFAULT_RULES, DROP, INVOICES_SILVER, select_rules
from strata.streaming import checks, gold, log_report
from strata.streaming.runner import batch_writes, run_available

INVOICE_DDL = ("InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
               "UnitPrice double, CustomerID bigint, Country string, load_time timestamp")
CUSTOMER_DDL = "CustomerID string, CustomerName string, load_time timestamp"
T0 = dt.datetime(2022, 3, 1)
UK = "United Kingdom"


def stop_after(query, batches: int) -> None:
    """Let a query commit some micro-batches, then stop it wherever it is, as a crash would."""
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(0.05)
    query.stop()


def _inv(no, code, qty, date, price, cust, country=UK):
    return (no, code, "ITEM", qty, date, price, cust, country, T0)


BATCHES = [
    [_inv("1", "a", 2, "3-1-2022 9.05", 1.5, 10), _inv("2", "a", 1, "4-1-2022 9.05", 2.0, 11),
     _inv(None, "b", 1, "4-1-2022 9.05", 2.0, 11)],
    [_inv("1", "b", 1, "3-1-2022 9.05", 4.0, 10), _inv("3", "a", -1, "5-1-2022 9.05", 1.0, 12)],
    [_inv("1", "a", 1, "3-1-2022 9.05", 1.0, 10), _inv("2", "c", 1, "4-1-2022 9.05", 1.0, 99)],
]


def _feed(spark, path, rows, ddl=INVOICE_DDL):
    spark.createDataFrame(rows, ddl).write.mode("append").parquet(path)


def _stream(spark, path, ddl=INVOICE_DDL):
    return spark.readStream.schema(spark.createDataFrame([], ddl).schema).parquet(path)


def _clean(stream):
    return expectations.expect_or_drop(conform.conform_invoices(stream), select_rules(DEFAULT_RULES, INVOICES_SILVER, (DROP,)))


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], INVOICE_DDL)


def test_unique_key_and_single_customer_streams(spark, scratch):
    src = f"{scratch}/src"
    firsts = {}
    for rows in BATCHES:
        _feed(spark, src, rows)
        run_available(checks.start_unique_key_stream(_clean(_stream(spark, src)), f"{scratch}/uk",
                                                     f"{scratch}/uk_bad", f"{scratch}/ck_uk"))
        run_available(checks.start_single_customer_stream(_clean(_stream(spark, src)), f"{scratch}/fd",
                                                          f"{scratch}/fd_bad", f"{scratch}/ck_fd"))
    uk = {(r["invoice_no"], r["stock_code"]): r["counter"]
          for r in checks.current_counts(spark, f"{scratch}/uk", batch_checks.INVOICE_KEY).collect()}
    want = {(r["invoice_no"], r["stock_code"]): r["counter"]
            for r in batch_checks.unique_key_check(_clean(_all_rows(spark))).collect()}
    assert uk == want and uk[("1", "a")] == 2
    assert checks.first_violation(spark, f"{scratch}/uk_bad") == 2
    fd = {r["invoice_no"]: r["counter"] for r in checks.current_counts(spark, f"{scratch}/fd", ["invoice_no"]).collect()}
    assert fd == {"1": 1, "2": 2}
    assert checks.first_violation(spark, f"{scratch}/fd_bad") == 2


def test_daily_sales_stream_revises_days(spark, scratch):
    src = f"{scratch}/src"
    for rows in BATCHES + [[]]:
        if rows:
            _feed(spark, src, rows)
        run_available(gold.start_daily_sales_stream(_clean(_stream(spark, src)), f"{scratch}/gold", f"{scratch}/ck"))
    got = {r["invoice_date"]: r["total_sales"] for r in gold.read_daily_sales(spark, f"{scratch}/gold").collect()}
    want = {r["invoice_date"]: r["total_sales"] for r in sales.daily_sales(_clean(_all_rows(spark))).collect()}
    assert got == want == {dt.date(2022, 1, 3): 8.0, dt.date(2022, 1, 4): 3.0}


def test_latest_run_report_stream(spark, scratch):
    ddl = ("id string, timestamp timestamp, origin struct<pipeline_id string, pipeline_name string, "
           "update_id string, flow_name string>, event_type string, level string, message string, details string")
    ok = '{"flow_progress": {"metrics": {}, "data_quality": {"expectations": [{"name": "r", "dataset": "TEST_a", "passed_records": 1, "failed_records": %s}]}}}'
    ev = lambda i, m, run, fail: (f"e{i}", T0 + dt.timedelta(minutes=m), ("p", "n", run, "f"), "flow_progress", "INFO", "", ok % fail)
    src = f"{scratch}/log"
    reports = []
    for rows in ([ev(1, 5, "run-b", 1)], [ev(2, 1, "run-a", 0)], [ev(3, 9, "run-c", 0), ev(4, 8, "run-c", 2)]):
        _feed(spark, src, rows, ddl)
        run_available(log_report.start_latest_run_stream(_stream(spark, src, ddl), f"{scratch}/runs", f"{scratch}/ck"))
        r = log_report.read_latest_run_report(spark, f"{scratch}/runs").first()
        reports.append((r["update_id"], r["records"], r["failed_rules"], r["verdict"]))
    assert reports == [("run-b", 1, ["r"], "failed"), ("run-b", 1, ["r"], "failed"), ("run-c", 2, ["r"], "failed")]


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_quarantine_stream_equals_batch_views(spark, scratch):
    from strata.operators import quarantine as batch_quarantine
    from strata.streaming import quarantine

    ddl = INVOICE_DDL + ", source_file string"
    cust_ddl = CUSTOMER_DDL + ", source_file string"
    invoices = [[r + (f"inv-{i}.csv",) for r in batch] for i, batch in enumerate(BATCHES)]
    # made-up customers: a blank id, a one-letter name, a NULL name, a fractional id, a clean row
    customers = [[("", "Ann", T0, "c-0.csv"), ("7", "B", T0, "c-0.csv")],
                 [("8", None, T0, "c-1.csv"), ("9.0", "Cleo", T0, "c-1.csv"), ("10", "Dan", T0, "c-1.csv")]]
    for dataset, batches, schema in ((INVOICES_SILVER, invoices, ddl), (CUSTOMER_SILVER, customers, cust_ddl)):
        raw, sink, ck = f"{scratch}/{dataset}_raw", f"{scratch}/{dataset}_q", f"{scratch}/{dataset}_ck"
        for rows in batches:
            _feed(spark, raw, rows, schema)
            run_available(quarantine.start_quarantine_stream(
                _stream(spark, raw, schema), dataset, DEFAULT_RULES, sink, ck))
        run_available(quarantine.start_quarantine_stream(  # nothing new: nothing appended
            _stream(spark, raw, schema), dataset, DEFAULT_RULES, sink, ck))
        every_row = spark.createDataFrame([r for b in batches for r in b], schema)
        streamed = quarantine.read_quarantine(spark, every_row.schema, dataset, DEFAULT_RULES, sink)
        batch = batch_quarantine.VIOLATIONS[dataset](every_row, DEFAULT_RULES)
        assert streamed.columns == batch.columns
        assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
        assert batch.count() > 0


def test_quarantine_read_before_any_batch(spark, scratch):
    from strata.streaming import quarantine

    schema = spark.createDataFrame([], INVOICE_DDL + ", source_file string").schema
    empty = quarantine.read_quarantine(spark, schema, INVOICES_SILVER, DEFAULT_RULES, f"{scratch}/none")
    assert empty.count() == 0 and "rule_name" in empty.columns


def test_unique_key_counts_are_not_held_in_a_state_store(spark, scratch):
    src = f"{scratch}/src"
    for rows in ([_inv("1", None, 1, "3-1-2022 9.05", 1.0, 10)], [_inv("1", None, 1, "3-1-2022 9.05", 1.0, 10)] * 2,
                 [_inv("2", "a", 1, "3-1-2022 9.05", 1.0, 10)]):
        _feed(spark, src, rows)
        run_available(checks.start_unique_key_stream(_clean(_stream(spark, src)), f"{scratch}/uk", f"{scratch}/bad", f"{scratch}/ck"))
    assert not os.path.exists(f"{scratch}/ck/state")
    stored = spark.read.parquet(f"{scratch}/uk").select("invoice_no", "stock_code", "counter", "batch_id").collect()
    assert sorted(map(tuple, stored), key=repr) == [("1", None, 1, 0), ("1", None, 3, 1), ("2", "a", 1, 2)]
    assert checks.first_violation(spark, f"{scratch}/bad") == 1


def test_a_batch_replaces_its_own_rows(spark, scratch):
    for number, rows in ((0, 3), (1, 5), (1, 4)):
        batch_writes(spark.range(rows), f"{scratch}/out", number)
    found = spark.read.parquet(f"{scratch}/out").groupBy("batch_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 3), (1, 4)]
