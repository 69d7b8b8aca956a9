import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import jaccard
from groundswell.llm.prefix_tree import OrderedSets, build_tree, find_similar_sets
from tests.llm import brute_force
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows
from tests.support.frames import simulate_executor_loss

SMALL_BLOCK_CONFIG = jaccard.SimilarityConfig(
    threshold=0.6, shingle_words=1, block_sets=4
)


@pytest.fixture(scope="module")
def crowded_rows() -> list[dict]:
    """Generate documents from a small vocabulary to produce large groups and varied chains of similar pairs."""
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(130)
    ]
    texts += [f"one large group of near copies {n}" for n in range(40)] + [
        texts[0]
    ] * 30
    return [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(rng.sample(range(999), 200), texts)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.frozensets(st.integers(0, 9) | st.integers(0, 200), min_size=1),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([0.2, 0.5, 0.75, 1.0]),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold):
    sets.sort(key=len)
    sizes = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    ordered_sets = OrderedSets(
        np.concatenate([sorted(tokens) for tokens in sets]), sizes, sizes
    )
    results = find_similar_sets(
        build_tree(ordered_sets, set_ids),
        ordered_sets,
        set_ids,
        Fraction(str(threshold)),
    )
    pairs = sorted(
        (indexed_id, *match)
        for indexed_id, *match_arrays in results
        for match in zip(*match_arrays)
    )
    assert pairs == [
        pair[:3]
        for pair in brute_force.find_similar_pairs(dict(enumerate(sets)), threshold)
    ]


def test_groups_edge_case_rows_before_and_after_executor_loss(
    spark, odd_docs, odd_rows
):
    groups = jaccard.find_near_duplicate_groups(odd_docs)
    for _ in range(2):
        assert_same_rows(groups.collect(), brute_force.near_duplicate_groups(odd_rows))
        simulate_executor_loss(spark)


def test_groups_stay_connected_across_blocks(spark, crowded_rows):
    groups = jaccard.find_near_duplicate_groups(
        table(spark, "documents", crowded_rows), SMALL_BLOCK_CONFIG
    )
    assert_same_rows(
        groups, brute_force.near_duplicate_groups(crowded_rows, 0.6, width=1)
    )


def test_jaccard_join_returns_each_similar_class_pair_once(spark, crowded_rows):
    pairs, members = jaccard.jaccard_join(
        table(spark, "documents", crowded_rows), SMALL_BLOCK_CONFIG
    )
    shingle_sets = {
        doc_id: brute_force.shingles(text, 1)
        for doc_id, text in brute_force.deduplicate_and_sort_documents(crowded_rows)
    }
    class_ids = {tokens: doc_id for doc_id, tokens in reversed(shingle_sets.items())}
    assert_same_rows(
        members,
        [
            (doc_id, len(tokens), class_ids[tokens])
            for doc_id, tokens in shingle_sets.items()
        ],
    )
    assert_same_rows(
        pairs,
        brute_force.find_similar_pairs(
            {
                class_id: shingle_sets[class_id]
                for class_id in sorted(class_ids.values())
            },
            0.6,
        ),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    # With 3, 4, 5 and 7 nested shingles, only 3/4 and 4/5 reach the threshold.
    texts = {
        5: "a b c d e f g",
        9: "A b c d e f g h",
        2: "a b c d e f g h i",
        1: "a b c d e f g h i j k",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *texts.items(),
            (3, None),
            (4, ""),
            (None, "z"),
            (2, "other"),
        ]
    ]
    docs = table(spark, "documents", rows * 2)
    deduplicated_docs = jaccard.deduplicate_by_similarity(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = [
        (2, texts[2]),
        (1, texts[1]),
        (3, None),
        (4, ""),
        (None, "z"),
        (2, "other"),
    ]
    assert_same_rows(deduplicated_docs.select("doc_id", "text"), expected)
