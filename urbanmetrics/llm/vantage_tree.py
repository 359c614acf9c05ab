"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree node splits its vectors at the median distance from a vantage point.  By
the triangle inequality, a side can only hold a nearer vector if the query lies
within the current search radius of the split.  ``slack`` divides that radius:
1 restores exact search, more skips more.

Shards hold vectors around a common centre and know how far their vectors lie
from it.  A query first meets a shard of its nearest centre.  The distances found
there bound its search radius, and it only visits shards that this radius reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmetrics.llm.storage import materialise
from urbanmetrics.session import ship_package

LEAF = 256
MAX_CENTRES = 1024
APART = -1  # cell of vectors of a length that no centre has


class VantageTree:
    """Vectors in tree order; nodes are ``(start, end, vantage point, radius)`` with both halves as children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, float]] = {}

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        tree, order = cls(ids, vectors), np.argsort(ids, kind="stable")
        spans = [(0, len(ids))]
        while spans:
            start, end = spans.pop()
            if end - start <= LEAF:
                continue
            own = order[start:end]
            point = vectors[own[0]]
            far = np.sqrt(((vectors[own] - point) ** 2).sum(axis=1))
            middle = (end - start) // 2
            ranked = np.argpartition(far, middle)
            order[start:end] = own[ranked]
            tree.nodes[start, end] = (point, float(far[ranked[middle]]))
            spans += [(start, start + middle), (start + middle, end)]
        tree.ids, tree.vectors = ids[order], vectors[order]
        return tree

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, slack: float,
                limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest other vectors of each query; missing ones are infinitely far.

        Vectors farther than a query's limit may be left out.
        """
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)
        query_squares, squares = (queries ** 2).sum(axis=1), (self.vectors ** 2).sum(axis=1)

        def radius_of(rows: np.ndarray) -> np.ndarray:
            return np.minimum(best[rows, -1], limits[rows]) * (1 + 1e-9)

        def scan(start: int, end: int, rows: np.ndarray) -> None:
            # A matrix product rules out most pairs; the others are measured exactly.
            size = query_squares[rows, None] + squares[start:end]
            rough = size - 2 * queries[rows] @ self.vectors[start:end].T
            own = self.ids[start:end] == query_ids[rows, None]
            row, col = np.nonzero(~(rough > radius_of(rows)[:, None] ** 2 + 1e-9 * size) & ~own)
            far = np.full(size.shape, np.inf)
            far[row, col] = np.sqrt(((queries[rows[row]] - self.vectors[start + col]) ** 2).sum(axis=1))
            hit = np.unique(row)
            rows, far = rows[hit], np.hstack([best[rows[hit]], far[hit]])
            own = np.hstack([names[rows], np.broadcast_to(self.ids[start:end], (len(rows), end - start))])
            pick = np.lexsort((own, far), axis=1)[:, :k]
            best[rows], names[rows] = np.take_along_axis(far, pick, 1), np.take_along_axis(own, pick, 1)

        def visit(start: int, end: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if (start, end) not in self.nodes:
                scan(start, end, rows)
                return
            point, radius = self.nodes[start, end]
            gap = np.sqrt(((queries[rows] - point) ** 2).sum(axis=1)) - radius
            middle = start + (end - start) // 2
            inside = gap <= 0
            visit(start, middle, rows[inside])
            visit(middle, end, rows[~inside])
            reach = np.abs(gap) * slack <= radius_of(rows)
            visit(middle, end, rows[inside & reach])
            visit(start, middle, rows[~inside & reach])

        visit(0, len(self.ids), np.arange(len(queries)))
        return best, names


def _nearest_centre(vectors: pa.Array, centres: dict[int, np.ndarray]) -> np.ndarray:
    """Number of the nearest centre of the same length for each vector, or ``APART``."""
    cells, sizes = np.full(len(vectors), APART), vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        own = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
        least = np.full(len(rows), np.inf)
        for cell, centre in centres.items():
            if len(centre) == size:
                far = ((own - centre) ** 2).sum(axis=1)
                nearer = far < least
                least[nearer], cells[rows[nearer]] = far[nearer], cell
    return cells


def _with_cell(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``id`` and ``vector`` with the number of the nearest centre as ``cell``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pa.array(_nearest_centre(batch.column("vector"), centres), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["id", "vector", "cell"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, cell int")


def _tree_builder(centres: dict[int, np.ndarray]) -> Callable[[tuple, pa.Table], pa.Table]:
    def build(key: tuple, table: pa.Table) -> pa.Table:
        """One row with a shard's tree, its arrays as bytes."""
        cell, piece, size = (part.as_py() for part in key)
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        tree = VantageTree.build(table.column("id").to_numpy(), vectors)
        spans = np.array(list(tree.nodes), np.int64).reshape(-1, 2)
        points = np.array([point for point, _ in tree.nodes.values()]).reshape(-1, size)
        reach = np.inf if cell == APART else float(np.sqrt(((vectors - centres[cell]) ** 2).sum(axis=1)).max())
        return pa.table({
            "cell": pa.array([cell], pa.int32()), "piece": [piece], "size": pa.array([size], pa.int32()), "reach": [reach],
            "centre": pa.array([centres.get(cell)], pa.list_(pa.float64())), "ids": [tree.ids.tobytes()],
            "vectors": [tree.vectors.tobytes()], "spans": [spans.tobytes()], "points": [points.tobytes()],
            "radii": [np.array([radius for _, radius in tree.nodes.values()]).tobytes()]})
    return build


def build_index(vectors: DataFrame, shard_rows: int = 10_000) -> DataFrame:
    """Trees over the columns ``id`` and ``vector``; a shard holds about ``shard_rows`` vectors at most.

    Up to ``MAX_CENTRES`` of the vectors serve as centres.  A centre with more
    vectors than a shard holds gets several shards.  Every vector is indexed.
    An empty table gives an empty index.
    """
    ship_package(vectors.sparkSession)
    wanted = min(-(-vectors.count() // shard_rows), MAX_CENTRES)
    chosen = vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(wanted).select("vector").collect()
    centres = {k: np.array(point) for k, point in enumerate(dict.fromkeys(tuple(row["vector"]) for row in chosen))}
    placed = _with_cell(vectors, centres)
    pieces = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("pieces"))
    placed = placed.join(F.broadcast(pieces), "cell").select(  # one row for each centre
        "id", "vector", "cell", F.pmod(F.xxhash64("id", "vector"), "pieces").alias("piece"), F.size("vector").alias("size"))
    return materialise(placed.groupBy("cell", "piece", "size").applyInArrow(
        _tree_builder(centres), "cell int, piece long, size int, reach double, centre array<double>, ids binary, "
        "vectors binary, spans binary, points binary, radii binary"), "vantage-trees")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles), without missing, zero and non-finite vectors."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)))


def _search(blocks: DataFrame, index: DataFrame, k: int, slack: float) -> DataFrame:
    """The ``k`` nearest vectors that each query of a block finds in the block's shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                row = {name: batch.column(name)[place] for name in batch.schema.names}
                size = row["size"].as_py()
                tree = VantageTree(np.frombuffer(row["ids"].as_py(), np.int64),
                                   np.frombuffer(row["vectors"].as_py()).reshape(-1, size))
                spans = np.frombuffer(row["spans"].as_py(), np.int64).reshape(-1, 2).tolist()
                points = np.frombuffer(row["points"].as_py()).reshape(-1, size)
                tree.nodes = {tuple(s): (p, r) for s, p, r in zip(
                    spans, points, np.frombuffer(row["radii"].as_py()).tolist())}
                names = row["query_ids"].values.to_numpy()
                best, found = tree.nearest(names, row["queries"].values.to_numpy().reshape(-1, size), k, slack,
                                           row["limits"].values.to_numpy())
                real = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, real.sum(axis=1))), pa.array(found[real]), pa.array(best[real])],
                    names=["query_id", "vec_id", "score"])

    trees = index.drop("reach", "centre")
    return blocks.join(trees, ["cell", "piece", "size"]).mapInArrow(run, "query_id long, vec_id long, score double")


def _blocks(queries: DataFrame, blocks: int) -> DataFrame:
    """Queries with the same nearest centre, gathered in lists."""
    return (queries.groupBy("cell", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("piece"))
            .agg(F.collect_list(F.struct("id", "vector", "limit")).alias("own"))
            .select("cell", "size", "piece", F.col("own.id").alias("query_ids"), F.flatten("own.vector").alias("queries"),
                    F.col("own.limit").alias("limits")))


def _reached_shards(blocks: DataFrame, cells: list, slack: float) -> DataFrame:
    """Each block once for every shard that may hold a vector within the limit of one of its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, reached, pieces = [], [], []
            for place in range(batch.num_rows):
                size = batch.column("size")[place].as_py()
                queries = batch.column("queries")[place].values.to_numpy().reshape(-1, size)
                limits = batch.column("limits")[place].values.to_numpy() * (1 + 1e-9)
                for cell, centre, reach, shards in cells:
                    if centre is not None:
                        if len(centre) != size:
                            continue
                        gap = np.sqrt(((queries - centre) ** 2).sum(axis=1)) - reach * (1 + 1e-9)
                        if not (gap * slack <= limits).any():
                            continue
                    rows += [place] * shards
                    reached += [cell] * shards
                    pieces += range(shards)
            sent = batch.select(["size", "query_ids", "queries", "limits"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(reached, pa.int32()), pa.array(pieces, pa.int64()), *sent.columns],
                                             names=["cell", "piece", *sent.schema.names])

    return blocks.mapInArrow(run, "cell int, piece long, size int, query_ids array<long>, queries array<double>, "
                                  "limits array<double>")


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 10, slack: float = 1.0,
                       block_rows: int = 256) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).

    ``queries`` has the columns ``id`` and ``vector``; a vector with the query's
    own id is no neighbour.  Ties go to the smaller id.  Vectors of another
    length than the query's are not compared.  Queries travel in blocks, first to
    one shard of their nearest centre, then to every shard within the distance of
    the ``k``-th vector found there.  Repeated queries count once.  An empty index
    or no query gives an empty result.
    """
    cells = [(row["cell"], row["centre"] and np.array(row["centre"]), row["reach"], row["shards"])
             for row in index.groupBy("cell").agg(F.first("centre").alias("centre"), F.max("reach").alias("reach"),
                                                  (F.max("piece") + 1).alias("shards")).collect()]
    placed = _with_cell(queries.dropDuplicates(["id"]), {cell: centre for cell, centre, _, _ in cells if centre is not None})
    counts = placed.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    blocks = -(-counts // block_rows) or 1
    unbounded = placed.withColumn("limit", F.lit(float("inf")))
    first = _search(_blocks(unbounded, blocks).withColumn("piece", F.lit(0).cast("long")), index, k, slack)
    limits = first.groupBy("query_id").agg(F.max("score").alias("limit"), F.count(F.lit(1)).alias("found")).where(
        F.col("found") == k).select(F.col("query_id").alias("id"), "limit")
    bounded = placed.join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
    near = _search(_reached_shards(_blocks(bounded, blocks), cells, slack), index, k, slack)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
