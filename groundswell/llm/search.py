"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

A *term* is a signed dimension. The corpus is partitioned into shards and each shard into blocks of
consecutive documents. Each block stores the maximum of every term and a forward index of its vectors.
For a query, the weighted sum of a block's maxima is an upper bound on every score in it. Blocks are
scored in descending order of their bounds until the next bound is below the current k-th best score.

Queries are split into batches, and each (batch, shard) pair is processed in one task. Both have a
bounded size, so neither side is ever collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from groundswell.llm.corpus import settle
from groundswell.operators.ordering import top_n_per_group

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
    block_rows: int = 16,
    task_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Other columns are ignored, as are rows in
    which either is null or the vector contains a null. Ties are broken by the smaller id. With
    ``exclude_own``, a query never matches a row with its own id. Duplicate corpus rows match once per
    occurrence, duplicate queries are deduplicated, and different queries with the same id share one
    ranking. Short vectors are zero-padded, and scores are clamped to the int64 range. Each shard or
    batch holds about ``task_values`` components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = settle(_filter_valid_vectors(queries).distinct())
    counts = (
        _filter_valid_vectors(corpus)
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(k)).cast("int").alias("n"))
    )
    corpus = settle(
        counts.select(inline(array_repeat(struct("vec_id", "vector"), "n")))
    )
    n_batches = _required_partitions(queries, task_values)
    n_shards = _required_partitions(corpus, task_values)

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((0, 3), np.int64)]
        if batch.num_rows and shard.num_rows:
            query_matrix, corpus_matrix = _to_exact_matrices(
                batch["vector"], shard["vector"]
            )
            index = BlockIndex(shard["vec_id"].to_numpy(), corpus_matrix, block_rows)
            for query_id, query in zip(batch["vec_id"].to_numpy(), query_matrix):
                ids, scores = index.search(query, k, query_id if exclude_own else None)
                matches.append(
                    np.column_stack([np.full(len(ids), query_id), ids, scores])
                )
        return pa.table(
            list(np.concatenate(matches).T), ["query_id", "vec_id", "score"]
        )

    # (batch, shard) pairs are small but CPU-heavy, so set the task count by the number of pairs rather than data size.
    n_tasks = min(
        n_batches * n_shards, 16 * corpus.sparkSession.sparkContext.defaultParallelism
    )
    batches, shards = (
        df.repartition(n_tasks, "batch", "shard").groupBy("batch", "shard")
        for df in (
            _partition_and_replicate(queries, "batch", n_batches, "shard", n_shards),
            _partition_and_replicate(corpus, "shard", n_shards, "batch", n_batches),
        )
    )
    matches = batches.cogroup(shards).applyInArrow(search_shard, _MATCH_SCHEMA)
    top_matches = top_n_per_group(
        matches, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_matches.select("query_id", col("rank").cast("int"), "vec_id", "score")


class BlockIndex:
    """Block-max index over one shard, storing each block's term maxima and forward index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        # Sort documents by their largest term so that similar vectors share a block, which tightens its bound.
        order = np.lexsort((ids, np.hstack([vectors, -vectors]).argmax(axis=1)))
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = order[np.minimum(slots, len(ids) - 1)]
        self._is_filled = slots < len(ids)
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents, highest score first."""
        upper_bounds = _as_long(
            self._maxima @ np.maximum(np.concatenate([query, -query]), 0)
        )
        pending_blocks = np.argsort(upper_bounds)[::-1]
        stride = 1
        ids = scores = np.empty(0, np.int64)
        while len(pending_blocks):
            # Double the stride so that a query with little pruning still takes few iterations.
            blocks = pending_blocks[:stride]
            pending_blocks = pending_blocks[stride:]
            stride = 2 * stride
            self.blocks_scored += len(blocks)
            block_scores = _as_long(self._forward[blocks] @ query)
            is_candidate = self._is_filled[blocks] & (
                block_scores >= (scores[-1] if len(scores) == k else _INT64_INFO.min)
            )
            if excluded_id is not None:
                is_candidate &= self._ids[blocks] != excluded_id
            ids = np.append(ids, self._ids[blocks][is_candidate])
            scores = np.append(scores, block_scores[is_candidate])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                # Keep blocks whose bound equals the k-th score, as they may contain a tie with a smaller id.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return ids, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _required_partitions(df: DataFrame, task_values: int) -> int:
    n_rows, width = df.agg(count("*"), F.max(array_size("vector"))).first()
    return max(1, math.ceil(n_rows * ((width or 0) + 1) / task_values))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it once per partition of the other input."""
    partition_id = pmod(F.hash("vec_id", "vector"), lit(n_partitions)).alias(
        partition_col
    )
    return df.select(
        "*",
        partition_id,
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, using the fastest dtype that keeps inner products exact."""
    columns = [column.combine_chunks() for column in columns]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    exact_dtype = (
        np.float32
        if max_abs_score <= 2**24
        else np.float64 if max_abs_score <= 2**53 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)
