"""Aggregations: sums, counts and exact distinct-user counts.

Distinct users are counted in two grouping steps, first by (keys, user) and
then by keys. That gives users, paying users and revenue in one plan without
the ``Expand`` Spark uses for several ``count(DISTINCT ...)`` at once, and both
steps aggregate partially before their shuffle: a hot key (one app holding a
third of the rows) is reduced to one row per user per map task before the
first shuffle, and to one row per key per task before the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def user_partials(
    df: DataFrame, keys: list[str], user: str = "install_id_unique1", revenue: str = "revenues_usd"
) -> DataFrame:
    """Per (keys, user): whether the user paid (some revenue > 0) and their revenue.

    Partials of disjoint row sets merge with :func:`merge_user_partials`.
    """
    return df.groupBy(*keys, user).agg(
        F.max(F.col(revenue) > 0).alias("paid"),
        F.sum(revenue).alias("revenue"),
    )


def merge_user_partials(partials: DataFrame, keys: list[str], user: str = "install_id_unique1") -> DataFrame:
    return partials.groupBy(*keys, user).agg(F.max("paid").alias("paid"), F.sum("revenue").alias("revenue"))


def count_user_partials(
    partials: DataFrame,
    keys: list[str],
    user: str = "install_id_unique1",
    users_out: str = "users",
    payers_out: str = "paying_users",
    revenue_out: str = "revenues",
) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.count(user).alias(users_out),
        F.count(F.when(F.col("paid") & F.col(user).isNotNull(), F.lit(1))).alias(payers_out),
        F.sum("revenue").alias(revenue_out),
    )


def active_users(
    df: DataFrame,
    keys: list[str],
    user: str = "install_id_unique1",
    revenue: str = "revenues_usd",
    users_out: str = "users",
    payers_out: str = "paying_users",
    revenue_out: str = "revenues",
) -> DataFrame:
    """Distinct users, distinct paying users and revenue by ``keys``.

    A paying user has some row with revenue > 0. Rows without a user count in
    revenue but in neither user count. Revenue is a decimal sum, NULL when every
    value is NULL.
    """
    return count_user_partials(user_partials(df, keys, user, revenue), keys, user, users_out, payers_out, revenue_out)
