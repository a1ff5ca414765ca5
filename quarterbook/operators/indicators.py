"""Cumulative-versus-quarter indicators as paired conditional aggregates.

Each measure is computed twice in the same aggregation, once over every row up
to the cut-off and once over the rows inside the quarter, so one shuffle yields
both figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_pair(in_period: Column, cumulative: str, period: str) -> list[Column]:
    return [F.count(F.lit(1)).alias(cumulative), F.count_if(in_period).alias(period)]


def sum_pair(value: str | Column, in_period: Column, cumulative: str, period: str) -> list[Column]:
    """Sums skipping nulls; a group with nothing to sum gives 0 of the sum's type."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.coalesce(F.sum(v), F.lit(0)).alias(cumulative),
        F.coalesce(F.sum(F.when(in_period, v)), F.lit(0)).alias(period),
    ]


def zero_fill(columns: list[str]) -> dict[str, Column]:
    """Measures that a left join left null become 0 (text columns are untouched)."""
    return {c: F.coalesce(F.col(c), F.lit(0)) for c in columns}
