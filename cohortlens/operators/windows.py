"""Cohort window functions: totals and running sums within a cohort.

Totals and running sums share one ``Window.partitionBy`` so Spark sorts and
shuffles once for all of them. They run after aggregation, when a cohort is at
most one row per age.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def cohort_total(measure: str, keys: list[str]) -> Column:
    """The partition total repeated on every row."""
    return F.sum(measure).over(Window.partitionBy(*keys))


def cohort_running_sum(measure: str, keys: list[str], order: list[Column]) -> Column:
    """Running sum over a ``ROWS UNBOUNDED PRECEDING .. CURRENT ROW`` frame."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(measure).over(w)
