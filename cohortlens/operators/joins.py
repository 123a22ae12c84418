"""Joins of the reports: dimension lookups and fact-to-fact joins.

Lookups are left joins, so a miss gives NULL attributes and never drops a fact
row. The lookup side is broadcast only after :meth:`TableSet.lookup_is_small`
has proven its row count small; otherwise Spark plans a shuffle join (and AQE
may still convert it at runtime). Reports aggregate before they look up, so the
fact side of a lookup is already reduced to one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimension(tables, name: str, advertiser_id: int | None = None, cond: Column | None = None) -> DataFrame:
    """A lookup table, optionally limited to one tenant and a condition."""
    dim = tables.table(name)
    if advertiser_id is not None:
        dim = dim.filter(F.col("advertiser_id") == F.lit(advertiser_id))
    if cond is not None:
        dim = dim.filter(cond)
    return dim


def lookup(
    df: DataFrame,
    tables,
    name: str,
    on: dict[str, str],
    columns: dict[str, str],
    advertiser_id: int | None = None,
    cond: Column | None = None,
    dim: DataFrame | None = None,
) -> DataFrame:
    """Add lookup attributes to ``df`` by a left equi-join.

    ``on`` maps fact columns to lookup columns (several pairs give a composite
    key); ``columns`` maps lookup columns to output names. ``advertiser_id`` and
    ``cond`` filter the lookup before the join, so a filtered-out match is a miss.
    A NULL fact key matches nothing.
    """
    if dim is None:
        dim = dimension(tables, name, advertiser_id, cond)
    keys = list(on.items())
    tag = f"__{name}"
    right = dim.select(
        *[F.col(d).alias(f"{tag}_k{i}") for i, (_, d) in enumerate(keys)],
        *[F.col(src).alias(out) for src, out in columns.items()],
    )
    if tables.lookup_is_small(name):
        right = F.broadcast(right)
    cond_expr = None
    for i, (f, _) in enumerate(keys):
        c = df[f] == right[f"{tag}_k{i}"]
        cond_expr = c if cond_expr is None else cond_expr & c
    out = df.join(right, cond_expr, "left")
    return out.drop(*[f"{tag}_k{i}" for i in range(len(keys))])


def site_names(
    df: DataFrame, tables, advertiser_id: int | None, site_col: str = "site_id", out: str = "site_name"
) -> DataFrame:
    """App name among the tenant's apps; with ``advertiser_id=None`` the app must
    belong to the row's own ``advertiser_id``."""
    if advertiser_id is None:
        return lookup(df, tables, "sites", {site_col: "id", "advertiser_id": "advertiser_id"}, {"name": out})
    return lookup(df, tables, "sites", {site_col: "id"}, {"name": out}, advertiser_id=advertiser_id)


def publisher_attrs(
    df: DataFrame,
    tables,
    pub_col: str,
    columns: dict[str, str],
    active_only: bool = False,
) -> DataFrame:
    """Publisher attributes (any status unless ``active_only``: status exactly 'active')."""
    cond = (F.col("status") == "active") if active_only else None
    return lookup(df, tables, "publishers", {pub_col: "id"}, columns, cond=cond)


def tenant_names(df: DataFrame, tables, name: str, id_col: str, out: str, advertiser_id: int | None) -> DataFrame:
    """Name from a tenant-owned lookup (campaigns, site events)."""
    if advertiser_id is None:
        return lookup(df, tables, name, {id_col: "id", "advertiser_id": "advertiser_id"}, {"name": out})
    return lookup(df, tables, name, {id_col: "id"}, {"name": out}, advertiser_id=advertiser_id)


def lookup_roles(df: DataFrame, tables, name: str, roles: dict[str, dict[str, str]]) -> DataFrame:
    """Join one lookup under several roles, e.g. touch and credited publisher.

    ``roles`` maps each fact key column to ``{lookup column: output name}``.
    """
    for key, columns in roles.items():
        df = lookup(df, tables, name, {key: "id"}, columns)
    return df


def lookup_geo(df: DataFrame, tables, columns: dict[str, str]) -> DataFrame:
    """Coordinates of the postal-code rows equal on postal, country and region
    code; a postal code repeated in the lookup gives one row per match."""
    return lookup(
        df,
        tables,
        "postal_codes",
        {"postal_code": "postal_code", "country_code": "country_code", "region_code": "region_code"},
        columns,
    )


def join_counted_pairs(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, extra_keys: list[str] | None = None
) -> DataFrame:
    """Inner join of two pre-aggregated sides on an id (and shared keys).

    Each side carries a row count or sums per id, so the join moves one row per
    id and group instead of every raw row.
    """
    cond = left[left_key] == right[right_key]
    for k in extra_keys or []:
        cond = cond & (left[k] == right[k])
    out = left.join(right, cond, "inner")
    for k in extra_keys or []:
        out = out.drop(right[k])
    return out


def join_reengagement_activity(
    anchors: DataFrame, activity: DataFrame, keys: list[str], measures: dict[str, Column]
) -> DataFrame:
    """Left-join anchors to their aggregated activity on ``keys``; an anchor with
    no activity keeps one row whose measures take the given defaults."""
    joined = anchors.join(activity, keys, "left")
    return joined.select(
        *[c for c in joined.columns if c not in measures],
        *[F.coalesce(F.col(m), d).alias(m) for m, d in measures.items()],
    )
