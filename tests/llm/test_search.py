import math
import random

import numpy as np
import pytest

from groundswell.llm import search
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows


def find_top_k_matches(queries, corpus, k, exclude_self=True):
    for query_id, query in set(queries):
        scores = (
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_self
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [3, 10**6, 2**62])
def test_top_k_matches_brute_force_across_shards_and_batches(spark, largest):
    rng = random.Random(largest)
    corpus = [
        (n - 50, tuple(rng.randint(-largest, largest) for _ in range(4)))
        for n in range(200)
    ]
    corpus += (
        [(1000 + n, corpus[0][1]) for n in range(100)]
        + [corpus[20]] * 9
        + [(500, ()), (501, (1,))]
    )
    queries = corpus[::20] + corpus[-4:]
    invalid_rows = [(None, (1, 1, 1, 1)), (600, None), (601, (largest, None))]
    dfs = (
        spark.createDataFrame(rows + invalid_rows, "vec_id long, vector array<long>")
        for rows in (queries, corpus)
    )
    assert_same_rows(
        search.top_k(*dfs, k=5, block_rows=4, task_values=60),
        find_top_k_matches(queries, corpus, 5),
    )


def test_top_k_handles_corpus_smaller_than_k_and_skips_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = table(
        spark,
        "embeddings",
        [{"vec_id": n, "embedding": vector} for n, vector in enumerate(embeddings)],
    )
    vectors = df.withColumn("vector", search.quantize("embedding"))
    valid_rows = [(0, (128, -1)), (1, (256, 256))]
    assert_same_rows(
        search.top_k(vectors, vectors, exclude_own=False),
        find_top_k_matches(valid_rows, valid_rows, 5, False),
    )


def test_block_index_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        200 * np.eye(32)[rng.integers(32, size=3200)] + rng.integers(-5, 6, (3200, 32))
    ).astype(np.float32)
    index = search.BlockIndex(np.arange(3200), vectors, block_rows=16)
    _, scores = index.search(vectors[0], 5, None)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert index.blocks_scored <= 200 / 10
