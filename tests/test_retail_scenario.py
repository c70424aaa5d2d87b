"""The retail job on a small scenario: seven customer rows and nine invoice lines, made up for
the test so that each rule and check has a row that breaks it. Expected values are worked out by
hand from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import audits, checks, columns, conform, expectations, sales
from strata.operators.expectations import CUSTOMER_SILVER, DEFAULT_RULES, DROP, INVOICES_SILVER, Rule, select_rules

LOAD = dt.datetime(2022, 1, 8, 12, 0)
CUSTOMER_DDL = "CustomerID string, CustomerName string, load_time timestamp"
INVOICE_DDL = ("InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
               "UnitPrice double, CustomerID bigint, Country string, load_time timestamp")
UK = "United Kingdom"


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("7", "Oak & Sons"), ("x-9", "Lena Ort"), (None, "Imre"), ("11", "Q"), ("12", " "), ("13", "Tarn Ltd"),
            ("7", "Oak and Sons")]
    return spark.createDataFrame([(a, b, LOAD) for a, b in rows], CUSTOMER_DDL)


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [
        ("900001", "K1", 3, "5-3-2022 9.15", 2.5, 7),
        ("900001", "K2", 1, "5-3-2022 9.15", 10.0, 7),
        ("900001", "K2", 2, "5-3-2022 9.15", 10.0, 7),         # repeats a key
        ("900002", "K1", 4, "06-03-2022 14.00", 2.5, 13),
        ("900002", "K3", 1, "06-03-2022 14.00", 0.99, 99),     # second customer, and an unknown one
        ("900003", "K4", -5, "6-3-2022 8.00", 1.0, 7),         # dropped: negative quantity
        (None, "K1", 2, "6-3-2022 8.00", 2.5, 7),              # dropped: no invoice number
        ("900004", "K5", 0, "7-3-2022 8.00", 3.0, None),       # dropped: no customer
        ("900005", "K6", 0, "7-3-2022 8.00", 3.0, 13),
    ]
    return spark.createDataFrame([(a, b, "thing", q, d, p, c, UK, LOAD) for a, b, q, d, p, c in rows], INVOICE_DDL)


def _silver(customers, invoices):
    rules = list(DEFAULT_RULES)
    cust = expectations.expect_or_drop(conform.conform_customers(customers), select_rules(rules, CUSTOMER_SILVER, (DROP,)))
    inv = expectations.expect_or_drop(conform.conform_invoices(invoices), select_rules(rules, INVOICES_SILVER, (DROP,)))
    return cust, inv


def _counts(df):
    return {(r["dataset"], r["rule_name"]): (r["passed_records"], r["failed_records"]) for r in df.collect()}


def test_clean_tables_and_rule_counters(customers, invoices):
    cust, inv = _silver(customers, invoices)
    assert sorted(r["customer_id"] for r in cust.collect()) == [7, 7, 13]
    assert inv.count() == 6
    c = _counts(expectations.rule_counts(conform.conform_customers(customers), select_rules(DEFAULT_RULES, CUSTOMER_SILVER)))
    assert c == {(CUSTOMER_SILVER, "customer_id_not_null"): (5, 2),
                 (CUSTOMER_SILVER, "customer_name_more_than_one_char"): (5, 2)}
    i = _counts(expectations.rule_counts(conform.conform_invoices(invoices), select_rules(DEFAULT_RULES, INVOICES_SILVER)))
    assert set(i.values()) == {(8, 1)} and len(i) == 3


def test_daily_sales_amounts(customers, invoices):
    _, inv = _silver(customers, invoices)
    got = {r["invoice_date"]: r["total_sales"] for r in sales.daily_sales(inv, 2022, UK).collect()}
    assert got == {dt.date(2022, 3, 5): 37.5, dt.date(2022, 3, 6): 10.99, dt.date(2022, 3, 7): 0.0}


def test_audits(customers, invoices):
    cust, inv = _silver(customers, invoices)
    assert tuple(audits.audit_customers(cust).first()) == (0, 1)
    assert tuple(audits.audit_invoices(inv).first()) == (0, 0, 0, 1)
    assert audits.audit_row_count(sales.daily_sales(inv)).first()[0] == 3
    result = {(r["rule_name"]): r["passed"] for r in audits.evaluate_constraints(
        {"TEST_customer_silver": audits.audit_customers(cust), "TEST_invoice_silver": audits.audit_invoices(inv),
         "TEST_uk_aggregation": audits.audit_row_count(sales.daily_sales(inv))},
        audits.integration_constraints(3)).collect()}
    assert result.pop("quantity_greater_than_zero") is False
    assert all(result.values())


def test_integrity_checks(customers, invoices):
    cust, inv = _silver(customers, invoices)
    assert checks.referential_check(inv, cust).first()["counter"] == 1
    keys = checks.unique_key_check(inv).collect()
    assert sorted(r["counter"] for r in keys) == [1, 1, 1, 1, 2]
    fd = {r["invoice_no"]: r["counter"] for r in checks.functional_dependency_check(inv).collect()}
    assert fd == {"900001": 1, "900002": 2, "900005": 1}
    multi = checks.invoices_with_multiple_customers(inv).collect()
    assert [(r["invoice_no"], r["customer_ids"]) for r in multi] == [("900002", [13, 99])]
    result = {r["dataset"]: r["violated"] for r in checks.integrity_checks(inv, cust, list(DEFAULT_RULES)).collect()}
    assert result == {"expect_customer_id_both_tables": True, "invoice_no_stock_code_pk": True,
                      "one_customer_id_per_invoice_no": True}
    no_fail_rules = [r for r in DEFAULT_RULES if r.action != "fail"]
    assert checks.integrity_checks(inv, cust, no_fail_rules).count() == 0


def test_null_outcomes_fail_and_double_breakers_drop_once(spark):
    rows = [(None, None, LOAD), ("5", "  ", LOAD), ("6", None, LOAD)]
    df = conform.conform_customers(spark.createDataFrame(rows, CUSTOMER_DDL))
    rules = select_rules(DEFAULT_RULES, CUSTOMER_SILVER)
    assert _counts(expectations.rule_counts(df, rules)) == {
        (CUSTOMER_SILVER, "customer_id_not_null"): (2, 1),
        (CUSTOMER_SILVER, "customer_name_more_than_one_char"): (1, 2)}
    kept = expectations.expect_or_drop(df, rules).collect()
    assert [(r["customer_id"], r["customer_name"]) for r in kept] == [(5, "  ")]
    broken = expectations.rule_violations(df, rules, ["customer_id"]).collect()
    assert sorted((r["customer_id"] or 0, r["rule_name"]) for r in broken) == [
        (0, "customer_id_not_null"), (0, "customer_name_more_than_one_char"), (6, "customer_name_more_than_one_char")]


def test_empty_input_counts_zero_and_passes(spark):
    empty = conform.conform_customers(spark.createDataFrame([], CUSTOMER_DDL))
    counts = expectations.rule_counts(empty, select_rules(DEFAULT_RULES, CUSTOMER_SILVER))
    assert {v for v in _counts(counts).values()} == {(0, 0)}
    assert len(expectations.expect_or_fail(counts)) == 2


def test_expect_or_fail_raises_with_counters(spark):
    df = spark.createDataFrame([(0,), (3,)], "counter bigint")
    rule = Rule("check", "small", "counter < 2", "fail")
    with pytest.raises(expectations.ExpectationFailure) as failure:
        expectations.expect_or_fail(expectations.rule_counts(df, [rule]))
    assert failure.value.failed[0]["failed_records"] == 1


def test_expect_or_warn_keeps_rows_and_counts(spark, invoices):
    rules = [Rule(INVOICES_SILVER, "price_above_two", "unit_price > 2", "warn")]
    observed, observation = expectations.expect_or_warn(conform.conform_invoices(invoices), rules)
    assert observed.count() == 9
    assert expectations.observed_counts(observation, rules)[0]["failed_records"] == 2


def test_sales_edge_cases(spark):
    rows = [("1", "a", "x", 2, "3-1-2022 9.05", None, 1, UK, LOAD),
            ("2", "a", "x", 1, "4-1-2022 9.05", 1.5, 1, UK, LOAD),
            ("2", "a", "x", 1, "4-1-2022 9.05", 1.5, 1, UK, LOAD),
            ("3", "a", "x", 1, "4-1-2021 9.05", 9.0, 1, UK, LOAD),
            ("4", "a", "x", 1, "4-1-2022 9.05", 9.0, 1, "united kingdom", LOAD),
            ("5", "a", "x", 1, "n/a", 9.0, 1, UK, LOAD)]
    inv = conform.conform_invoices(spark.createDataFrame(rows, INVOICE_DDL))
    got = {r["invoice_date"]: r["total_sales"] for r in sales.daily_sales(inv).collect()}
    assert got == {dt.date(2022, 1, 3): None, dt.date(2022, 1, 4): 3.0}
    everything = sales.daily_sales_all_countries(inv).collect()
    assert len(everything) == 4 and sum(r["lines"] for r in everything) == 5


def test_columns_except(spark, customers):
    names = ["CustomerID", "CustomerName", "load_time"]
    assert columns.columns_except(customers, ["CustomerName"], as_col_string=True) == ["CustomerID", "load_time"]
    for unknown in ([], None, ["customername", "other"]):
        assert columns.columns_except(customers, unknown, as_col_string=True) == names
    assert columns.columns_except(customers, names) == []
    kept = columns.select_except(customers, ["load_time", "CustomerID"])
    assert kept.columns == ["CustomerName"] and kept.count() == 7
