import math
from collections import Counter

import pytest

from groundswell.llm import mixing
from tests.llm import brute_force
from tests.llm.corpora import documents, table
from tests.support.compare import assert_same_rows

RECIPE = mixing.MixConfig(mixing.cycled_weights([5, 2, 1]), range_rows=4)


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


@pytest.fixture(scope="module")
def plan(odd_docs):
    return mixing.plan_mix(odd_docs, RECIPE).collect()


def test_plan_allocates_capped_target_to_each_source(plan, odd_rows):
    doc_sizes = [
        (row["doc_id"], row["source"], len(brute_force.words(row["text"])))
        for row in odd_rows
    ]
    source_sizes = sum_by_key(row[1:] for row in doc_sizes)
    weights = dict(
        zip([*sorted(source_sizes.keys() - {None}), None], [5, 2, 1] * 2, strict=True)
    )
    targets = brute_force.compute_source_targets(
        source_sizes, weights, source_sizes.total(), 3
    )

    assert_same_rows(
        [row[:5] for row in plan],
        [(*row, source_sizes[row[1]], targets[row[1]]) for row in doc_sizes],
    )
    assert sum_by_key((row.source, row.taken) for row in plan) == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_mix_matches_plan_regardless_of_partitioning(plan, odd_docs, odd_rows):
    mixed_docs = mixing.mix(odd_docs.repartition(3), mixing.MixConfig(RECIPE.weighting))
    rows = mixed_docs.collect()
    assert mixed_docs.columns == odd_docs.columns
    word_counts = sum_by_key(
        (row.doc_id, len(brute_force.words(row.text))) for row in rows
    )
    assert word_counts == +sum_by_key((row.doc_id, row.taken) for row in plan)
    assert all(
        any((input_row["text"] or "").startswith(row.text) for input_row in odd_rows)
        for row in rows
    )


def test_mix_truncates_duplicate_rows_at_budget(spark):
    rows = [{"doc_id": 1, "text": " a  b\nc d", "source": "s"}] * 4 + [
        {"doc_id": 2, "text": "e f g h", "source": "t"}
    ]
    mixed_docs = mixing.mix(
        table(spark, "documents", rows),
        mixing.MixConfig(mixing.named_weights({"s": 1}), volume=0.5),
    )
    assert_same_rows(
        mixed_docs.select("text"), [(" a  b\nc d",), (" a  b\nc d",), (" a  b",)]
    )


def test_documents_are_sampled_uniformly(spark):
    docs = documents(spark, ["word"] * 2000, source=["s"] * 2000)
    plan = mixing.plan_mix(
        docs,
        mixing.MixConfig(mixing.named_weights({"s": 1}), volume=0.5, range_rows=100),
    )
    counts_by_quartile = sum_by_key(
        (row.doc_id // 500, row.taken) for row in plan.collect()
    )
    assert counts_by_quartile.total() == 1000 and all(
        210 <= count <= 290 for count in counts_by_quartile.values()
    )
