"""Choosing columns by exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_except(df: DataFrame, except_columns: list[str] | None,
                   as_col_string: bool = False) -> list[str | Column]:
    """All of ``df``'s columns but those named, in table order.

    Matching is exact and case-sensitive; unknown names are ignored and ``None`` excludes
    nothing. Returns column references, or names when ``as_col_string`` is true. Only the
    schema is consulted: no Spark job runs.
    """
    excluded = set(except_columns or [])
    kept = [name for name in df.columns if name not in excluded]
    return kept if as_col_string else [F.col(name) for name in kept]


def select_except(df: DataFrame, except_columns: list[str] | None) -> DataFrame:
    """``SELECT *`` minus the named columns, with :func:`columns_except`'s matching rules."""
    return df.select(*columns_except(df, except_columns))
