"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

An extra coordinate projects all vectors onto a sphere, reducing maximum inner product search to nearest neighbor
search. Queries and vectors are then partitioned into the Voronoi cells of a few pivots. Per-cell statistics and the
triangle inequality give an upper bound on the k-th neighbor distance of any query in a cell. Nearby cells are grouped,
and a vector is replicated only to groups whose bound it may satisfy. Groups are split into tiles with a bounded
number of queries and vectors, so neither a skewed cell nor unclustered data overloads a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tidewatch.llm.arrays import from_list_array
from tidewatch.llm.tables import stage
from tidewatch.session import task_count

_MAX_PIVOTS = 1024
_MATRIX_ENTRIES = 1 << 21
# Margin added to distance bounds on the unit sphere, well above their floating-point error.
_TOLERANCE = 1e-5


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors with at most ``dimensions`` components and a norm of at most ``radius`` onto a unit sphere."""

    dimensions: int
    radius: float

    def matrix(
        self, vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
    ) -> np.ndarray:
        values, offsets = from_list_array(vectors)
        matrix = np.zeros((len(vectors), self.dimensions), dtype)
        matrix[np.arange(self.dimensions) < np.diff(offsets)[:, None]] = values
        return matrix

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool = False
    ) -> np.ndarray:
        """Project using an extra coordinate. Queries are just normalized, as their norm does not affect ranking."""
        matrix = self.matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return (
            np.hstack([matrix, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])
            / self.radius
        )


class VoronoiJoin:
    """Finds each query's top ``k`` vectors by inner product. Both inputs have integer ``vec_id, vector`` columns.

    A query never matches its own id. Rows containing nulls are dropped, and shorter vectors are zero-padded.
    Duplicate queries are deduplicated, while duplicate vectors each count; queries that share only their id are
    ranked separately. Other columns are ignored, and either input may be empty. Scores must fit in 64 bits.
    """

    def __init__(self, queries: DataFrame, vectors: DataFrame, k: int = 10) -> None:
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = vectors.sparkSession
        queries = _drop_invalid_vectors(queries).distinct()
        vectors = _drop_invalid_vectors(vectors)
        (_, query_dims, max_query_norm), (count, vector_dims, max_norm) = _vector_stats(
            queries
        ), _vector_stats(vectors)
        if max_query_norm * max_norm >= 2**63:
            raise ValueError(
                "the vectors are so long that their inner products may not fit 64 bits"
            )
        self._k = k
        self._sphere = _SphereProjection(max(vector_dims, query_dims), max_norm)
        # Floating-point products are much faster, and exact for integers below 2 ** 53.
        self._dtype = np.float64 if max_query_norm * max_norm < 2**52 else np.int64

        sample = (
            vectors.orderBy(xxhash64("vec_id", "vector"))
            .limit(min(math.isqrt(count), _MAX_PIVOTS))
            .toArrow()
        )
        pivots = np.unique(
            self._sphere.points(sample["vector"] if count else pa.array([[0]])), axis=0
        )
        queries = stage(
            _assign_cells(queries, self._sphere, pivots, are_queries=True), "queries"
        )
        vectors = stage(
            _assign_cells(
                _limit_duplicates(vectors, k), self._sphere, pivots, are_queries=False
            ),
            "vectors",
        )

        tile_rows = max(_MATRIX_ENTRIES // self._sphere.dimensions, k)
        summaries = (
            _summarize_cells(queries),
            _summarize_cells(vectors),
            _nearest_to_pivots(vectors, k),
        )
        query_groups, vector_routes = _plan_groups(
            *summaries, pivots, k, tile_rows, task_count(spark)
        )
        # Safe to broadcast: both tables have at most one row per pair of pivots.
        query_groups, vector_routes = (
            broadcast(spark.createDataFrame(table))
            for table in (query_groups, vector_routes)
        )
        self._queries = _assign_tiles(
            queries.join(query_groups, "cell"), own="part", every="slice"
        )
        candidates = vectors.join(vector_routes, "cell").where(
            col("distance") >= col("min_distance")
        )
        self._vectors = _assign_tiles(candidates, own="slice", every="part")

    def neighbors(self) -> DataFrame:
        """Return ``query_id, rank, vec_id, score``. Ranks start at 1, and ties are broken by ascending ``vec_id``."""
        k = self._k
        projection = self._sphere
        dtype = self._dtype
        tile_keys = ["group", "part", "slice"]
        candidates = (
            self._queries.groupBy(tile_keys)
            .cogroup(self._vectors.groupBy(tile_keys))
            .applyInArrow(
                lambda queries, vectors: _tile_top_k(
                    queries, vectors, projection, dtype, k
                ),
                "query_id long, query_key long, vec_id long, score long",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    def comparisons(self) -> int:
        """Count the inner products that :meth:`neighbors` computes, as a measure of pruning effectiveness."""
        tile_keys = ["group", "part", "slice"]
        query_counts, vector_counts = (
            df.groupBy(tile_keys).count() for df in (self._queries, self._vectors)
        )
        tile_counts = query_counts.withColumnRenamed("count", "queries").join(
            vector_counts, tile_keys
        )
        return tile_counts.agg(F.sum(col("queries") * col("count"))).first()[0] or 0


def _drop_invalid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.dropna().where(forall("vector", isnotnull))


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. More cannot reach the top k, and cause skew that hashing cannot fix."""
    counts = vectors.groupBy("vec_id", "vector").count()
    return counts.withColumn(
        "count", explode(sequence(lit(1), least("count", lit(k))))
    ).drop("count")


def _vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the row count, maximum dimension and maximum norm. Null or zero maximums default to 1."""
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    count, max_dims, max_norm = df.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    return count, max_dims or 1, max_norm or 1.0


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, projection: _SphereProjection, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    """Add the ``cell`` of the nearest pivot, and the ``distance`` to it."""
    chunk_size = max(_MATRIX_ENTRIES // max(pivots.shape), 1)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = _distances(
                projection.points(chunk["vector"], are_queries), pivots
            )
            columns = [*chunk.columns, distances.argmin(axis=1), distances.min(axis=1)]
            yield pa.record_batch(columns, ["vec_id", "vector", "cell", "distance"])

    return df.mapInArrow(
        assign_batches, "vec_id long, vector array<long>, cell long, distance double"
    )


def _summarize_cells(df: DataFrame) -> pa.Table:
    cell_stats = df.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    return cell_stats.toArrow().sort_by("cell")


def _nearest_to_pivots(vectors: DataFrame, k: int) -> pa.Table:
    """Return up to ``k + 1`` nearest vectors per pivot, deduplicated by id. The extra one allows for a self-match."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    ranked = vectors.select("vec_id", "cell", "distance", rank.alias("place"))
    nearest = ranked.where(col("place") <= k + 1).toArrow()
    return nearest.take(np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1])


def _plan_groups(
    query_stats: pa.Table,
    vector_stats: pa.Table,
    nearest: pa.Table,
    pivots: np.ndarray,
    k: int,
    tile_rows: int,
    num_tasks: int,
) -> tuple[pa.Table, pa.Table]:
    """Map each query cell to a group, and each vector cell to the groups needing its rows from ``min_distance`` up."""
    query_cells, query_counts, query_radii = (
        column.to_numpy() for column in query_stats.columns
    )
    cells, counts, radii = (column.to_numpy() for column in vector_stats.columns)
    pivot_distances = _distances(pivots[query_cells], pivots)

    # Compute an upper bound on the k-th neighbor distance of any query in each cell.
    upper_bounds = np.sort(
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy(),
        axis=1,
    )
    search_radii = query_radii + (upper_bounds[:, k] if len(nearest) > k else np.inf)
    lower_bounds = (
        pivot_distances[:, cells] - (query_radii + search_radii + _TOLERANCE)[:, None]
    )

    capacity = min(
        tile_rows, math.ceil(max(query_counts.sum(), 1) / math.sqrt(num_tasks))
    )
    groups = _group_cells(pivot_distances[:, query_cells], query_counts, capacity)
    min_distances = np.full((groups.max(initial=-1) + 1, len(cells)), np.inf)
    np.minimum.at(min_distances, groups, lower_bounds)
    is_needed = min_distances <= radii
    num_parts = np.ceil(np.bincount(groups, query_counts) / capacity).astype(np.int64)
    num_slices = np.maximum(
        -(-(is_needed @ counts) // tile_rows), math.isqrt(num_tasks)
    )

    def get_tile_columns(group_ids: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "group": group_ids,
            "parts": num_parts[group_ids],
            "slices": num_slices[group_ids],
        }

    group, cell = np.nonzero(is_needed)
    routes = pa.table(
        {
            "cell": cells[cell],
            "min_distance": min_distances[group, cell],
            **get_tile_columns(group),
        }
    )
    return pa.table({"cell": query_cells, **get_tile_columns(groups)}), routes


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a group id per cell, greedily grouping the nearest unassigned cells up to ``capacity`` queries."""
    groups = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[np.argsort(pivot_distances[unassigned[0], unassigned])]
        group_size = np.searchsorted(np.cumsum(counts[nearest]), capacity, "right")
        groups[nearest[: max(group_size, 1)]] = groups.max() + 1
    return groups


def _assign_tiles(df: DataFrame, own: str, every: str) -> DataFrame:
    """Hash-partition a group's rows along the ``own`` axis of its tile grid, and replicate them along ``every``."""
    row_hash = xxhash64("vec_id", "vector")
    axes = {
        own: pmod(row_hash, f"{own}s"),
        every: explode(sequence(lit(0), col(f"{every}s") - 1)),
    }
    tile_columns = (axes[axis].alias(axis) for axis in ("part", "slice"))
    return df.select("group", *tile_columns, "vec_id", "vector", row_hash.alias("key"))


def _tile_top_k(
    queries: pa.Table,
    vectors: pa.Table,
    projection: _SphereProjection,
    dtype: type,
    k: int,
) -> pa.Table:
    """Return the top ``k`` vectors for each query within one tile."""
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    matrix = projection.matrix(vectors["vector"], dtype)
    query_matrix = projection.matrix(queries["vector"], dtype)
    k = min(k, len(ids))
    chunk_size = _MATRIX_ENTRIES // (len(ids) + 1) + 1
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries) if k else 0, chunk_size):
        is_self_match = query_ids[start : start + chunk_size, None] == ids
        scores = (query_matrix[start : start + chunk_size] @ matrix.T).astype(np.int64)
        scores[is_self_match] = np.iinfo(np.int64).min
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        within_tie_limit = is_tied.cumsum(axis=1, dtype=np.int32) <= k - is_above.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero(
            (is_above | is_tied & within_tie_limit) & ~is_self_match
        )
        results.append(np.stack([start + rows, ids[columns], scores[rows, columns]]))
    rows, vec_ids, scores = np.hstack(results)
    query_keys = queries["key"].to_numpy()[rows]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "query_key": query_keys,
            "vec_id": vec_ids,
            "score": scores,
        }
    )
