"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that the leading coordinates carry most of their norm. The cosine similarity of two
vectors is then at most the dot product of their leading coordinates plus the product of their residual norms.
Tiles are compared a few coordinates at a time, pruning vectors whose upper bound falls below the threshold.

Spark range-partitions the vectors into fixed-size slabs along the first axis, and pairs two slabs only if they
are close enough on that axis. Tasks emit link counts and a spanning forest rather than pairs. No link is missed,
so the total work is still quadratic for isotropic vectors, though each unit of work has a bounded size.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens.llm.components import (
    LINKED_NODES_SCHEMA,
    assign_component_ids,
    build_linked_batch,
    find_local_roots,
)
from sensorlens.llm.frames import broadcast_if_small
from sensorlens.operators.ranking import with_row_position
from sensorlens.operators.shards import salted_join
from sensorlens.session import materialize

MIN_COSINE = 0.95
SLAB_ROWS = 8192
TILE_ROWS = 512

# Number of steps in which the partial dot products are accumulated.
_PRUNING_STEPS = 4
# Grid cells per unit of the first axis, in the lookup table of slabs within range of a vector.
_GRID_SIZE = 512
# Slack applied to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, slab_rows: int = SLAB_ROWS
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``min_cosine``, in double precision.

    Returns ``vec_id``, ``n_links`` (the number of other directly linked vectors), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, and
    neither are vectors of different dimensions. Rows with a null ``vec_id`` are dropped. Rows that share one are
    deduplicated, keeping the smallest vector. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {min_cosine}")
    vectors = materialize(_prepare_vectors(embeddings))
    unique_vectors = materialize(
        vectors.where("digest IS NOT NULL")
        .groupBy("digest", F.size("vector").alias("dims"))
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    axes = embeddings.sparkSession.sparkContext.broadcast(
        compute_principal_axes(unique_vectors)
    )

    def compare_slab_pair(slabs: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_compare_slabs(slabs, axes.value, min_cosine)])

    slab_pairs = _replicate_to_slab_pairs(
        _with_first_component(unique_vectors.drop("digest"), axes),
        _max_link_distance(min_cosine),
        slab_rows,
    )
    linked_nodes = slab_pairs.groupBy("dims", "first", "second").applyInArrow(
        compare_slab_pair, LINKED_NODES_SCHEMA
    )
    labels = assign_component_ids(
        unique_vectors.select("digest", "node", "copies"), linked_nodes
    ).where("n_links > 0")
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        vectors.drop("vector"), labels, ["digest"], "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id`` and add ``digest``, which is null unless the vector is finite and nonzero."""
    rows_with_id = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    digest = F.when(
        is_finite & F.exists("vector", lambda x: x != 0),
        F.array(F.xxhash64("vector"), F.hash("vector")),
    )
    return (
        rows_with_id.groupBy("vec_id")
        .agg(F.min("embedding").alias("vector"))
        .withColumn("digest", digest)
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors with the most common dimension.

    The axes are returned as columns, in descending order of eigenvalue.
    """
    most_common = (
        vectors.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    )
    if most_common is None or most_common["count"] == 1:
        return np.eye(0)
    dims = most_common.dims

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in filter(len, batches):
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["vector"]))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "moment": total[total != 0]}
        )

    partials = (
        vectors.where(F.col("dims") == dims)
        .select("vector")
        .mapInArrow(sum_moments, "cell long, moment double")
    )
    moments = partials.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    matrix = np.bincount(
        moments["cell"].to_numpy(), moments["moment"].to_numpy(), dims * dims
    ).reshape(dims, dims)
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def _with_first_component(vectors: DataFrame, axes: Broadcast) -> DataFrame:
    """Add ``lead``, each unit vector's projection onto the first axis."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique():
                group = batch.filter(pc.equal(batch["dims"], dims))
                yield group.append_column(
                    "lead",
                    pa.array(
                        _project_onto_axes(
                            _to_scaled_matrix(group["vector"]), axes.value
                        )[:, 0]
                    ),
                )

    return materialize(
        vectors.mapInArrow(
            project, StructType(list(vectors.schema)).add("lead", "double")
        )
    )


def _replicate_to_slab_pairs(
    vectors: DataFrame, max_distance: float, slab_rows: int
) -> DataFrame:
    """Replicate each vector once per slab within range, keyed by the slab ids ``first`` and ``second``."""
    bucket_cols = {
        "slab": F.expr(f"position div {slab_rows}"),
        "cell": F.floor(F.col("lead") * _GRID_SIZE),
    }
    bucketed = materialize(
        with_row_position(vectors, ["dims"], ["lead", "node"]).withColumns(bucket_cols)
    )
    cell_radius = math.ceil(max_distance * _GRID_SIZE)
    window = (
        Window.partitionBy("dims")
        .orderBy("cell")
        .rangeBetween(-cell_radius, cell_radius)
    )
    slab_ranges = bucketed.groupBy("dims", "cell").agg(
        F.min(F.min("slab")).over(window).alias("from_slab"),
        F.max(F.max("slab")).over(window).alias("to_slab"),
    )
    return (
        bucketed.join(broadcast_if_small(materialize(slab_ranges)), ["dims", "cell"])
        .withColumn("other", F.explode(F.sequence("from_slab", "to_slab")))
        .withColumns(
            {"first": F.least("slab", "other"), "second": F.greatest("slab", "other")}
        )
        .select("dims", "first", "second", "slab", "node", "copies", "vector")
    )


def _max_link_distance(min_cosine: float) -> float:
    """Return the maximum Euclidean distance between two linked unit vectors."""
    return math.sqrt(2 - 2 * (min_cosine - _TOLERANCE))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to float64 rows, each scaled exactly by a power of two to avoid overflow and underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the rows and, if their dimension matches, project them onto ``axes``. The bounds hold either way."""
    return (
        _normalize_rows(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _normalize_rows(matrix)
    )


class _Tile(NamedTuple):
    """A block of vectors and their bounding box. Each step holds its coordinates, followed by the residual norm."""

    places: np.ndarray
    steps: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray


def _split_into_tiles(projected: np.ndarray, indices: np.ndarray) -> list[_Tile]:
    """Split a slab into tiles along the second axis."""
    dims = projected.shape[1]
    indices = indices[np.argsort(projected[indices, min(1, dims - 1)])]
    width = -(-dims // _PRUNING_STEPS)
    tiles = []
    for start in range(0, len(indices), TILE_ROWS):
        vectors = projected[indices[start : start + TILE_ROWS]]
        steps = [
            np.column_stack(
                [
                    vectors[:, offset : offset + width],
                    np.linalg.norm(vectors[:, offset + width :], axis=1),
                ]
            )
            for offset in range(0, dims, width)
        ]
        tiles.append(
            _Tile(
                indices[start : start + TILE_ROWS],
                steps,
                vectors.min(axis=0),
                vectors.max(axis=0),
            )
        )
    return tiles


def _prune_candidates(
    left: _Tile, right: _Tile, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vectors in each tile whose bounds still allow a link to the other tile."""
    if np.linalg.norm(
        np.maximum(left.low - right.high, right.low - left.high).clip(0)
    ) > _max_link_distance(min_cosine):
        return left.places[:0], right.places[:0]
    rows = np.arange(len(left.places))
    columns = np.arange(len(right.places))
    partial_dot = None
    for left_step, right_step in zip(left.steps, right.steps):
        upper_bound = left_step[rows] @ right_step[columns].T
        if partial_dot is not None:
            upper_bound += partial_dot
        elif left is right:
            upper_bound[np.tril_indices_from(upper_bound)] = -np.inf
        is_candidate = upper_bound >= min_cosine - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        rows, columns = rows[row_mask], columns[col_mask]
        if not len(rows):
            break
        partial_dot = upper_bound[np.ix_(row_mask, col_mask)] - np.outer(
            left_step[rows, -1], right_step[columns, -1]
        )
    return left.places[rows], right.places[columns]


def _compare_slabs(
    slabs: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    """Find the links between two slabs, or within one. Candidates are verified against the unrotated vectors."""
    matrix = _to_scaled_matrix(slabs["vector"].combine_chunks())
    projected = _project_onto_axes(matrix, axes)
    norms = np.linalg.norm(matrix, axis=1)
    row_slab_ids = slabs["slab"].to_numpy()
    copies = slabs["copies"].to_numpy()
    slab_ids = sorted({slabs[side][0].as_py() for side in ("first", "second")})
    slab_tiles = [
        _split_into_tiles(projected, np.flatnonzero(row_slab_ids == slab_id))
        for slab_id in slab_ids
    ]
    roots = np.arange(len(matrix))
    n_links = np.zeros(len(matrix), np.int64)
    for left, right in (
        product(*slab_tiles)
        if len(slab_tiles) == 2
        else combinations_with_replacement(slab_tiles[0], 2)
    ):
        rows, columns = _prune_candidates(left, right, min_cosine)
        if left is right:
            rows = columns = np.union1d(rows, columns)
        links = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            >= min_cosine
        )
        if left is right:
            links = np.triu(links, 1)
        n_links[rows] += links @ copies[columns]
        n_links[columns] += copies[rows] @ links
        left_indices, right_indices = np.nonzero(links)
        roots = find_local_roots(
            len(matrix), rows[left_indices], columns[right_indices], roots
        )
    return build_linked_batch(slabs["node"].to_numpy(), roots, n_links)
