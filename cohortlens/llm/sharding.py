"""Placement of documents on shards by a weighted hash tree.

Regions hold racks and racks hold shards, each with a weight. At every level a
row goes to the child that wins a draw: each child draws from the hash of the
row's key and its own name, scaled by the weight below it. A changed weight
alters only the draws of the nodes above it, so rows move only into or out of
those subtrees. A shard that opens a region of its own takes rows from all
others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Weights of the shards, by region and rack.
Tree = list[list[list[float]]]

#: Rows of a shard are numbered in so many independent blocks.
BLOCKS = 1_024


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, numbered last, in a region of its own."""
    return [*tree, [[weight]]]


def _winner(key: Column, names: list[str], weights: list[float]) -> Column:
    """The number of the child that wins the weighted draw for ``key``."""
    if len(names) == 1:
        return F.lit(0)

    def draw(name: str, weight: float) -> Column:
        # 53 random bits in the open interval (0, 1); the smallest -ln(u) / weight wins.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return -F.log(uniform) / F.lit(weight)

    draws = [F.struct(draw(n, w), F.lit(i).alias("child")) for i, (n, w) in enumerate(zip(names, weights, strict=True)) if w > 0]
    return F.array_min(F.array(*draws))["child"] if len(draws) > 1 else draws[0]["child"]


def _choose(which: Column, options: list[Column]) -> Column:
    chosen = F.when(which == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        chosen = chosen.when(which == i, option)
    return chosen


def shard_of(docs: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``docs`` with column ``name``: the shard that the tree gives to each value of ``key``.

    Shards are numbered from 0 in the order of the tree. Rows with a null key
    share one shard. Weights of 0 take no rows; some weight must be above 0.
    """
    if not any(w > 0 for racks in tree for shards in racks for w in shards):
        raise ValueError("the tree needs a shard with a weight above 0")
    region, rack = f"_{name}_region", f"_{name}_rack"
    column, first, shards, racks_of = F.col(key), 0, [], []
    for r, racks in enumerate(tree):
        racks_of.append(_winner(column, [f"{r}/{k}" for k in range(len(racks))], [sum(x) for x in racks]) if sum(map(sum, racks)) else F.lit(0))
        in_racks = []
        for k, weights in enumerate(racks):
            own = _winner(column, [f"{r}/{k}/{s}" for s in range(len(weights))], weights) if sum(weights) else F.lit(0)
            in_racks.append(own + first)
            first += len(weights)
        shards.append(_choose(F.col(rack), in_racks))
    regions = _winner(column, [str(r) for r in range(len(tree))], [sum(map(sum, racks)) for racks in tree])
    return (
        docs.withColumn(region, regions)
        .withColumn(rack, _choose(F.col(region), racks_of))
        .withColumn(name, _choose(F.col(region), shards).cast("int"))
        .drop(region, rack)
    )


def numbered(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: gapless numbers from 0 within each ``group``.

    The rows of a group are counted and numbered in blocks by the hash of
    ``key``, so no task gets a whole group.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit(name)), F.lit(BLOCKS)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
    starts = counts.select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key))
    return (
        rows.withColumn("_within", within)
        .join(starts, [group, "_block"])
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_block", "_start", "_within")
    )


def shard(docs: DataFrame, tree: Tree) -> DataFrame:
    """Every row of ``docs`` with its shard, its place there and its shard in a grown tree.

    Returns ``doc_id``, ``size`` (bytes of the text and 8 for the id),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in its shard) and
    ``grown_shard``: the shard if one more opened a region of its own. A null
    text counts as empty. Repeated rows share a shard and have slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = shard_of(shard_of(rows, "doc_id", tree, "shard"), "doc_id", with_new_region(tree), "grown_shard")
    return numbered(placed, "shard", "doc_id", "slot")
