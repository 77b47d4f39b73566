"""Exact top-k search by inner product, with norm sorting and SVD-rotated partial sums (Li et al., "FEXIPRO", 2017).

Candidates are scanned in descending norm order, so a query can stop early once its norm times the next candidate's
cannot reach its k-th best score. Within a shard, all vectors are rotated onto the shard's singular vectors. The
leading coordinates then account for most of each product, Cauchy-Schwarz bounds the rest, and only pairs whose upper
bound reaches the k-th best score are computed in exact integer arithmetic.

The shard with the largest norms is searched first. This gives each query a score threshold, used to prune shards
whose norms are too small. Queries are shuffled in blocks of bounded size; neither side is broadcast or collected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    row_number,
    transform,
    when,
)

from claimloom.llm.arrays import concat_ranges, find_runs
from claimloom.llm.documents import deduplicate_by_key
from claimloom.operators.ordering import with_row_numbers
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize, ship_package

# Limits the size of both candidate shards and query blocks.
COMPONENTS_PER_BLOCK = 1 << 20
HEAD_ENERGY = 0.8
# Below this squared norm, no product or partial sum can overflow a long.
MAX_SQUARED_LENGTH = 2.0**62
_NO_SCORE = -(1 << 63)
# Well above the relative error of the rotated products, so upper bounds are never underestimated.
_BOUND_TOLERANCE = 1e-9
_PAIRS_PER_STEP = 1 << 20


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each vector component to ``floor(scale * x)``. Non-finite or out-of-range components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < MAX_SQUARED_LENGTH, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller ``vec_id``. A row is dropped if its
    id, vector or any component is null, or if its norm is large enough that a score could overflow. For duplicate ids,
    the lexicographically smallest vector is used. Shorter or empty vectors are zero-padded. Other columns are ignored,
    and no rows are returned if either input is empty. ``block`` affects only how the work is partitioned.
    """
    ship_package(queries.sparkSession)
    queries = materialize(_get_valid_vectors(queries))
    ranked = with_row_numbers(
        _get_valid_vectors(candidates), [desc("length"), "vec_id"]
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = map(
        _get_count_and_dimension, (queries, ranked)
    )
    rows_per_block = max(block // max(query_dim, candidate_dim, 1), 1)
    num_query_blocks = query_count // rows_per_block + 1
    num_shards = max(-(-candidate_count // rows_per_block), 1)

    ranked = ranked.selectExpr(
        "vec_id", "vector", "length", f"(position - 1) div {rows_per_block} AS shard"
    )
    tiles = ranked.selectExpr(
        "*", f"explode(sequence(0L, {num_query_blocks - 1})) AS block"
    )
    queries = queries.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_query_blocks}) AS block"
    )

    def search(probes: DataFrame, candidate_tiles: DataFrame) -> DataFrame:
        cogrouped = probes.groupBy("shard", "block").cogroup(
            candidate_tiles.groupBy("shard", "block")
        )
        search_func = partial(_search_tile, k=k, skip_own_id=skip_own_id)
        return cogrouped.applyInArrow(
            search_func, "query_id long, vec_id long, score long"
        )

    hits = search(
        queries.selectExpr("*", "0L AS shard", "bigint(NULL) AS floor"),
        tiles.filter("shard = 0"),
    )
    if num_shards > 1:
        hits = materialize(hits)
        threshold = when(count("*") == k, F.min("score")).alias("floor")
        thresholds = hits.groupBy(col("query_id").alias("vec_id")).agg(threshold)
        queries = materialize(queries.join(thresholds, "vec_id", "left"))
        min_norm = queries.selectExpr(
            f"coalesce(min(if(floor > 0, floor / length, 0)), 0) * {1 - _BOUND_TOLERANCE}D"
        ).first()[0]
        probes = queries.selectExpr(
            "*", f"explode(sequence(1L, {num_shards - 1})) AS shard"
        )
        max_norms = ranked.groupBy("shard").agg(F.max("length").alias("longest"))
        probes = SkewAwareJoin(["shard"], probes, num_shards).join(
            probes, max_norms, "vec_id"
        )
        eligible_probes = probes.filter(
            f"floor IS NULL OR length * longest * {1 + _BOUND_TOLERANCE}D >= floor"
        )
        hits = hits.union(
            search(
                eligible_probes,
                tiles.filter((col("shard") > 0) & (col("length") >= min_norm)),
            )
        )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    valid = df.withColumn("length", norm).filter(
        isnotnull("vec_id") & (norm < MAX_SQUARED_LENGTH**0.5)
    )
    return deduplicate_by_key(valid, ["vec_id"], "vector")


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one vector per row, zero-padded to a common dimension."""
    columns = [table["vector"].combine_chunks() for table in tables]
    sizes = [column.value_lengths().to_numpy() for column in columns]
    dim = max(1, *(size.max() for size in sizes))
    matrices = [np.zeros((len(size), dim), np.int64) for size in sizes]
    for matrix, column, size in zip(matrices, columns, sizes, strict=True):
        matrix[np.arange(dim) < size[:, None]] = column.flatten().to_numpy()
    return matrices


def compute_upper_bound_vectors(
    queries: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Return reduced query and candidate vectors whose inner products are upper bounds on the exact ones.

    Each holds the leading rotated coordinates, the norm of the remaining ones, and a floating-point error margin.
    """
    float_candidates = candidates.astype(float)
    rotation, energies, _ = np.linalg.svd(float_candidates.T @ float_candidates)
    head_dim = np.searchsorted(energies.cumsum(), HEAD_ENERGY * energies.sum()) + 1

    def reduce_dimensions(rotated: np.ndarray) -> np.ndarray:
        error_margin = np.linalg.norm(rotated, axis=1) * _BOUND_TOLERANCE**0.5
        return np.column_stack(
            [
                rotated[:, :head_dim],
                np.linalg.norm(rotated[:, head_dim:], axis=1),
                error_margin,
            ]
        )

    return [
        reduce_dimensions(queries @ rotation),
        reduce_dimensions(float_candidates @ rotation),
    ]


def _search_tile(
    visitors: pa.Table, shard: pa.Table, *, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the shard's top ``k`` hits for each query in ``visitors``, excluding scores below its threshold."""
    if not len(visitors) or not len(shard):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    query_ids = visitors["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    query_norms = visitors["length"].to_numpy() * (1 + _BOUND_TOLERANCE)
    norms = shard["length"].to_numpy()
    queries, candidates = _to_padded_matrices(visitors, shard)
    reduced_queries, reduced = compute_upper_bound_vectors(queries, candidates)
    thresholds = visitors["floor"].fill_null(_NO_SCORE).to_numpy().copy()

    top_k = np.empty((3, 0), np.int64)
    start = 0
    step = 2 * k
    while start < len(ids) and len(
        active := np.flatnonzero(query_norms * norms[start] >= thresholds)
    ):
        rows, cols = np.nonzero(
            reduced_queries[active] @ reduced[start : start + step].T
            >= thresholds[active, None]
        )
        rows, cols = active[rows], start + cols
        scores = _exact_products(queries, candidates, rows, cols)
        is_hit = (scores >= thresholds[rows]) & ~(
            skip_own_id & (query_ids[rows] == ids[cols])
        )
        top_k = _keep_top_k(
            np.hstack([top_k, np.stack([rows, ids[cols], scores])[:, is_hit]]),
            thresholds,
            k,
        )
        start = start + step
        step = min(2 * step, _PAIRS_PER_STEP // len(active) + 1)
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        np.stack([rows, cols]),
        len(rows) * queries.shape[1] // _PAIRS_PER_STEP + 1,
        axis=1,
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[left], candidates[right])
            for left, right in chunks
        ]
    )


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` (query, id, score) hits per query, raising ``thresholds`` in place to the k-th best score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    run_starts, sizes = find_runs(hits[0])
    kth_indices = run_starts[sizes >= k] + k - 1
    thresholds[hits[0, kth_indices]] = hits[2, kth_indices]
    return hits[:, concat_ranges(run_starts, np.minimum(sizes, k))]
