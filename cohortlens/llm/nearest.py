"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised by codebooks of their own; a pair of
centroids names a cell. A query visits cells in the order of their centroids'
summed inner product with it, taken from a heap, until they hold enough
vectors, and ranks the vectors found by their exact inner products. How many
are enough is measured on the true neighbours, in the whole table, of a few
sample queries. Cells multiply with the table and are stored in blocks of
bounded size; a query goes to the blocks that hold cells it visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlens.llm.storage import checkpointed

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 10_000
#: Queries of the sample that set the search depth.
TRIALS = 200
#: Vectors in a cell on average: with fewer, choosing cells costs more than scoring what they hold.
CELL_VECTORS = 100
#: Centroids per half, at least and at most; the sample holds about 40 vectors for each.
FEWEST_CENTROIDS, MOST_CENTROIDS = 16, 256
#: Share of the true neighbours of the sample queries that the search finds.
RECALL = 0.94
BLOCK_VECTORS = 4_096
_QUERIES_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector has a length above 0 and only finite components, not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means from points spread over the sample."""
    centers = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest_center(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centers))
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def centroids_for(rows: int) -> int:
    """Centroids per half for a table of ``rows`` vectors: more and finer cells the larger it is."""
    return int(np.clip(round(np.sqrt(rows / CELL_VECTORS)), FEWEST_CENTROIDS, MOST_CENTROIDS))


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        a, b = _nearest_center(vectors[:, :half], self.first), _nearest_center(vectors[:, half:], self.second)
        return a * len(self.second) + b

    def visits(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Filled cells in descending order of summed inner products, until they hold ``enough`` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        rows, columns = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b = a.tolist(), b.tolist()
        heap, found, held = [(-a[rows[0]] - b[columns[0]], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heappop(heap)
            cell = rows[i] * len(b) + columns[j]
            if sizes[cell]:
                found.append(cell)
                held += sizes[cell]
            # (i, j + 1) follows (i, j); (i + 1, 0) follows (i, 0): every pair comes up once.
            if j + 1 < len(columns):
                heappush(heap, (-a[rows[i]] - b[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heappush(heap, (-a[rows[i + 1]] - b[columns[0]], i + 1, 0))
        return found


def fit(sample: np.ndarray, centroids: int) -> MultiIndex:
    """Codebooks of ``centroids`` entries for each half of ``sample`` (vectors in rows)."""
    half = sample.shape[1] // 2
    return MultiIndex(_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids))


def search_depth(index: MultiIndex, sizes: np.ndarray, placed: DataFrame, ids: np.ndarray, queries: np.ndarray, neighbours: int) -> float:
    """Vectors that a search must look at to find :data:`RECALL` of the true neighbours.

    The neighbours of ``queries`` are sought among all rows of ``placed`` (with
    ``vec_id``, ``embedding`` and ``cell``): each task keeps the best of its
    rows, and at most ``len(queries) * neighbours`` rows come back.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, cells = np.full((len(queries), neighbours), -np.inf), np.zeros((len(queries), neighbours), np.int32)
        for batch in batches:
            if not len(batch):
                continue
            found = queries @ _matrix(batch.column("embedding")).T
            found[ids[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            scores = np.hstack([scores, found])
            cells = np.hstack([cells, np.broadcast_to(batch.column("cell").to_numpy(), found.shape)])
            top = np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours]
            scores, cells = np.take_along_axis(scores, top, 1), np.take_along_axis(cells, top, 1)
        query, place = np.nonzero(np.isfinite(scores))
        columns = [pa.array(query.astype(np.int32)), pa.array(scores[query, place]), pa.array(cells[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "score", "cell"])

    found = placed.select("vec_id", "embedding", "cell").mapInArrow(best, "query int, score double, cell int")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= neighbours)
    looked_at, half = [], index.first.shape[1]
    for query, group in found.select("query", "cell").toPandas().groupby("query"):
        order = np.argsort(-np.add.outer(index.first @ queries[query][:half], index.second @ queries[query][half:]).ravel())
        before = np.empty(index.cells)
        before[order] = np.cumsum(sizes[order])
        looked_at += before[group["cell"]].tolist()
    return float(np.quantile(looked_at, RECALL, method="higher")) if looked_at else float(sizes.sum())


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _best(queries: pa.RecordBatch, block: tuple, neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of a block for each query that visits some of its cells."""
    ids, cells, vectors = block
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries.slice(start, _QUERIES_AT_ONCE)
        wanted, query_ids = _matrix(part.column("vector")), part.column("id").to_pylist()
        scores = wanted @ vectors.T
        found_query, found_id, found_score = [], [], []
        for k, visited in enumerate(part.column("visits")):
            open_cells = np.zeros(int(cells.max()) + 1, bool)
            visited = visited.values.to_numpy()
            open_cells[visited[visited < len(open_cells)]] = True
            at = np.flatnonzero(open_cells[cells] & (ids != query_ids[k]))
            if len(at) > neighbours:
                near = scores[k, at]
                # Matrix products round differently from place to place; ties are settled below.
                least = np.partition(near, -neighbours)[-neighbours]
                at = at[near >= least - 1e-9 * (1 + abs(least))]
            exact = (vectors[at] * wanted[k]).sum(axis=1)
            order = np.lexsort((ids[at], -exact))[:neighbours]
            found_query += [query_ids[k]] * len(order)
            found_id += ids[at][order].tolist()
            found_score += exact[order].tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found_query, pa.int64()), pa.array(found_id, pa.int64()), pa.array(found_score, pa.float64())],
            ["query_id", "vec_id", "score"],
        )


def nearest(vectors: DataFrame, is_query: Column, neighbours: int) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, the rows with the largest inner products.

    ``vectors`` has ``vec_id`` (a long) and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``,
    and rows with the query's own id are left out. Vectors that are null, all
    zero, or hold a null or non-finite component take no part, nor do those
    whose length differs from the most common one.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == lengths["length"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "embedding").toPandas()
    drawn = np.array(sample["embedding"].tolist(), np.float64)
    index = fit(drawn, centroids_for(lengths["count"]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cell_of(_matrix(batch.column("embedding"))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], [*batch.schema.names, "cell"])

    vector = rows.schema["embedding"].dataType.simpleString()
    placed = checkpointed(rows.mapInArrow(assign, f"vec_id long, embedding {vector}, asks boolean, cell int"))
    # One count for each of at most MOST_CENTROIDS ** 2 cells.
    counts = placed.groupBy("cell").count().toPandas()
    sizes = np.zeros(index.cells, np.int64)
    sizes[counts["cell"]] = counts["count"]
    enough = search_depth(index, sizes, placed, sample["vec_id"].to_numpy()[:TRIALS], drawn[:TRIALS], neighbours)
    # Cells in order fill blocks; one that is larger than a block is spread over several.
    first_block = (np.cumsum(sizes) - sizes) // BLOCK_VECTORS
    blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))
    counts["first"], counts["spread"] = first_block[counts["cell"]], blocks[counts["cell"]]

    blocks_of_cells = vectors.sparkSession.createDataFrame(counts[["cell", "first", "spread"]], "cell int, first long, spread long")
    stored = placed.join(F.broadcast(blocks_of_cells), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "spread")).alias("block"),
        F.lit(0).alias("kind"),
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
        F.array("cell").alias("visits"),
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"block": [], "row": [], "visits": []}
            for k, query in enumerate(_matrix(batch.column("vec")) if len(batch) else []):
                visits = np.array(index.visits(query, sizes, enough), np.int32)
                # Every block of every visited cell, in order of blocks.
                spread = blocks[visits]
                nth = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
                at, cells = np.repeat(first_block[visits], spread) + nth, np.repeat(visits, spread)
                order = np.argsort(at, kind="stable")
                touched, begins = np.unique(at[order], return_index=True)
                out["block"] += touched.tolist()
                out["row"] += [k] * len(touched)
                out["visits"] += np.split(cells[order], begins[1:])
            at = pa.array(out["row"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out["block"], pa.int64()),
                    pa.array(np.ones(len(at), np.int32)),
                    batch.column("id").take(at),
                    batch.column("vec").take(at),
                    pa.array(out["visits"], pa.list_(pa.int32())),
                ],
                ["block", "kind", "id", "vector", "visits"],
            )

    questions = placed.where("asks").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    asked = questions.mapInArrow(ask, f"block long, kind int, id long, vector {vector}, visits array<int>")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, its vectors first and then the queries that visit it."""
        current, parts, block = None, [], None
        for batch in batches:
            numbers, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
            edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if numbers[a] != current:
                    current, parts, block = numbers[a], [], None
                if kinds[a] == 0:
                    parts.append((part.column("id").to_numpy(), part.column("visits").flatten().to_numpy(), _matrix(part.column("vector"))))
                elif parts:
                    block = block or tuple(np.concatenate(x) for x in zip(*parts))
                    yield from _best(part, block, neighbours)

    by_block = stored.unionByName(asked).repartition("block").sortWithinPartitions("block", "kind")
    found = by_block.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
