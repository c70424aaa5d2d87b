"""Named quality rules ("expectations") and their three actions: drop, warn and fail.

A rule is a name, a SQL boolean predicate over a dataset's clean columns, and an action. A row
passes only when the predicate is TRUE: FALSE and NULL both count as a violation, so passed plus
failed always equals the input row count. Counting is one aggregation over the input, whatever
the number of rules, and runs as partial (map-side) aggregates before a tiny final merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP, WARN, FAIL = "drop", "warn", "fail"
ACTIONS = (DROP, WARN, FAIL)


@dataclass(frozen=True)
class Rule:
    dataset: str
    name: str
    predicate: str
    action: str = DROP

    def outcome(self) -> Column:
        """TRUE when the row passes; NULL outcomes are folded to FALSE."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The job's rules as it defines them: dataset, rule name, SQL predicate and action.
CUSTOMER_SILVER = "customer_silver"
INVOICES_SILVER = "invoices_silver"
REFERENTIAL_CHECK = "expect_customer_id_both_tables"
UNIQUE_KEY_CHECK = "invoice_no_stock_code_pk"
SINGLE_CUSTOMER_CHECK = "one_customer_id_per_invoice_no"
DEFAULT_RULES = (
    Rule(CUSTOMER_SILVER, "customer_id_not_null", "customer_id IS NOT NULL", DROP),
    Rule(CUSTOMER_SILVER, "customer_name_more_than_one_char", "len(customer_name) > 1", DROP),
    Rule(INVOICES_SILVER, "invoice_no_not_null_and_number", "invoice_no IS NOT NULL", DROP),
    Rule(INVOICES_SILVER, "customer_id_not_null", "customer_id IS NOT NULL", DROP),
    Rule(INVOICES_SILVER, "quantity_non-negative", "quantity >= 0", DROP),
    Rule(REFERENTIAL_CHECK, "customer id in both tables", "counter = 0", FAIL),
    Rule(UNIQUE_KEY_CHECK, "unique_pk_invoice_id_stock_code", "counter < 2", FAIL),
    Rule(SINGLE_CUSTOMER_CHECK, "single_customer_per_invoice_no", "counter < 2", FAIL),
)


class ExpectationFailure(Exception):
    """Raised when a fail rule is violated; carries the per-rule counters."""

    def __init__(self, failed: list[dict], counts: list[dict] | None = None):
        self.failed = failed
        self.counts = counts if counts is not None else failed
        names = ", ".join(f"{r['dataset']}.{r['rule_name']} ({r['failed_records']})" for r in failed)
        super().__init__(f"fail rules violated: {names}")


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Read a rule catalogue table (``dataset, rule_name, predicate, action``) ordered by
    ``rule_id`` when present."""
    ordered = rules_df.orderBy("rule_id") if "rule_id" in rules_df.columns else rules_df
    rows = ordered.select("dataset", "rule_name", "predicate", "action").collect()
    rules = [Rule(r["dataset"], r["rule_name"], r["predicate"], r["action"]) for r in rows]
    unknown = {r.action for r in rules} - set(ACTIONS)
    if unknown:
        raise ValueError(f"unknown rule actions: {sorted(unknown)}")
    return rules


def select_rules(rules: list[Rule] | tuple[Rule, ...], dataset: str | None = None,
                 actions: tuple[str, ...] = ACTIONS) -> list[Rule]:
    return [r for r in rules if (dataset is None or r.dataset == dataset) and r.action in actions]


def all_pass(rules: list[Rule]) -> Column:
    """TRUE when a row passes every rule (the conjunction of their outcomes)."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [r.outcome() for r in rules])


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that pass every rule; a row breaking several rules is dropped once."""
    return df.filter(all_pass(rules))


def _count_columns(rules: list[Rule]) -> list[Column]:
    cols = []
    for i, rule in enumerate(rules):
        cols.append(F.count_if(rule.outcome()).alias(f"p{i}"))
        cols.append(F.count_if(~rule.outcome()).alias(f"f{i}"))
    return cols


def _stack_counts(rules: list[Rule], group_cols: list[str]) -> list[Column]:
    entries = [
        F.struct(F.lit(r.dataset).alias("dataset"), F.lit(r.name).alias("rule_name"),
                 F.lit(r.action).alias("action"),
                 F.col(f"p{i}").cast("bigint").alias("passed_records"),
                 F.col(f"f{i}").cast("bigint").alias("failed_records"))
        for i, r in enumerate(rules)
    ]
    return [*group_cols, F.inline(F.array(*entries))]


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: ``dataset, rule_name, action, passed_records, failed_records``.

    Each rule is evaluated independently on every input row (before any drop), in a single
    global aggregation; on empty input every counter is 0.
    """
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "dataset string, rule_name string, action string, passed_records bigint, failed_records bigint")
    return df.agg(*_count_columns(rules)).select(*_stack_counts(rules, []))


def rule_counts_by(df: DataFrame, rules: list[Rule], group_cols: list[str]) -> DataFrame:
    """:func:`rule_counts` per group (e.g. per source file): partial counts are combined
    map-side, so a hot group costs no more than a cold one."""
    return df.groupBy(*group_cols).agg(*_count_columns(rules)).select(*_stack_counts(rules, group_cols))


def rule_violations(df: DataFrame, rules: list[Rule], columns: list[str]) -> DataFrame:
    """One row per input row and per rule it breaks (FALSE or NULL): ``columns`` plus
    ``rule_name`` and ``action``. Rows breaking nothing vanish; no join or shuffle is needed."""
    checks = F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 r.outcome().alias("ok"))
        for r in rules
    ])
    broken = F.filter(checks, lambda c: ~c["ok"])
    return (df.select(*columns, F.explode(broken).alias("v"))
            .select(*columns, F.col("v.rule_name").alias("rule_name"), F.col("v.action").alias("action")))


def expect_or_warn(df: DataFrame, rules: list[Rule], name: str = "warn_rules") -> tuple[DataFrame, Observation]:
    """Keep every row unchanged while counting each rule's passes and failures.

    The counters ride along the query that consumes the result (``DataFrame.observe``), so no
    extra pass over the data is made; read them from the returned Observation after an action.
    """
    observation = Observation(name)
    if not rules:
        return df, observation
    return df.observe(observation, *_count_columns(rules)), observation


def observed_counts(observation: Observation, rules: list[Rule]) -> list[dict]:
    """The counters an :func:`expect_or_warn` observation collected, one dict per rule."""
    values = observation.get
    return [dict(dataset=r.dataset, rule_name=r.name, action=r.action,
                 passed_records=int(values[f"p{i}"]), failed_records=int(values[f"f{i}"]))
            for i, r in enumerate(rules)]


def expect_or_fail(counts: DataFrame) -> list[dict]:
    """Raise :class:`ExpectationFailure` when any rule in a :func:`rule_counts` result failed.

    Returns all counters (a handful of rows, one per rule) so the caller can log them before
    the decision, whether or not it raises.
    """
    rows = [r.asDict() for r in counts.collect()]
    failed = [r for r in rows if r["failed_records"] > 0]
    if failed:
        raise ExpectationFailure(failed, rows)
    return rows
