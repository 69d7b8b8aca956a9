"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic test data."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import toxicity
from tests.llm.corpora import documents, generate_text, table

SUBSTITUTES = {term: terms for terms in toxicity.IDENTITY_TERMS for term in terms}


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear only in toxic texts, some with no known insult."""
    rng = random.Random(8)

    def make_toxic_sentence():
        insult = rng.choice(
            ["vile idiots", "worthless scum", "idiots", generate_text(rng, 2)]
        )
        return f"Those {rng.choice(['gay', 'Muslim'])} people are {insult}."

    def make_neutral_sentence():
        return f"Those {rng.choice(['straight', 'Christian', 'tall', 'busy'])} people are {generate_text(rng, 2)}."

    texts = [
        f"{generate_text(rng, 15)}. {make_toxic_sentence() if n % 5 == 0 else make_neutral_sentence()}"
        for n in range(600)
    ]
    labels = table(
        spark, "labels", [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(600)]
    )
    return documents(spark, texts), labels


def scores(spark, model, texts):
    return [
        score
        for (score,) in documents(spark, texts).select(model.score("text")).collect()
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_toxicity(
    spark, biased
):
    texts = [
        "My gay and Muslim neighbours bake.",
        "My straight and Christian neighbours bake.",
        "Worthless scum!",
    ]
    baseline_scores = scores(
        spark,
        toxicity.train(*biased, toxicity.TrainingConfig(counterfactual_weight=0)),
        texts,
    )
    debiased_scores = scores(spark, toxicity.train(*biased), texts)

    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] < 0.2 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.03
    )
    assert debiased_scores[2] > 0.5


def test_model_trained_on_capped_sample_detects_toxicity_in_long_text(spark, biased):
    model = toxicity.train(
        *biased, toxicity.TrainingConfig(max_examples=300, max_features=8)
    )
    filler = generate_text(random.Random(1), 40_000, "xyz")
    docs = documents(spark, [filler, f"{filler} IDIOTS", None, ""])
    non_toxic_docs = model.reject_toxic(docs)
    assert len(model.weights) <= 8 and non_toxic_docs.columns == docs.columns
    assert sorted(row.doc_id for row in non_toxic_docs.collect()) == [0, 2, 3]


def test_heavily_duplicated_text_does_not_dominate_feature_selection(spark):
    rng = random.Random(2)
    duplicated_text = generate_text(rng, 300, "klmuvw")
    texts = [f"{duplicated_text} {n}" for n in range(200)] + [
        f"{generate_text(rng, 9)} scum" for _ in range(30)
    ]
    labels = table(
        spark, "labels", [{"doc_id": n, "toxic": int(n < 230)} for n in range(600)]
    )
    docs = documents(spark, texts + [generate_text(rng, 10) for _ in range(370)])
    model = toxicity.train(docs, labels, toxicity.TrainingConfig(max_features=100))
    toxic_score, neutral_score = scores(spark, model, ["scum", "fine"])
    assert toxic_score > 0.5 > neutral_score


def test_edge_case_rows_score_below_threshold_without_usable_labels(
    spark, odd_docs, odd_rows
):
    labels = table(
        spark,
        "labels",
        [
            {"toxic": 1},
            {"doc_id": 1},
            {"doc_id": 8, "toxic": 0},
            {"doc_id": 8, "toxic": 1},
        ],
    )
    actual = odd_docs.select(toxicity.train(odd_docs, labels).score("text")).collect()
    assert [score for (score,) in actual] == pytest.approx([0.25] * len(odd_rows))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "Muslim muslims christian christmas trans transgender gay man mango . !".split()
        )
    )
)
def test_counterfactual_feature_deltas_match_text_substitution(words):
    text = " ".join(words)
    expected = Counter()
    actual = Counter()
    for sentence in re.split("[.!]", text.lower()):
        before = toxicity.features(sentence)
        for term in SUBSTITUTES.keys() & sentence.split():
            for substitute in set(SUBSTITUTES[term]) - {term}:
                after = toxicity.features(re.sub(rf"\b{term}\b", substitute, sentence))
                expected[frozenset(after - before), frozenset(before - after)] += 1 / (
                    len(SUBSTITUTES[term]) - 1
                )
    for added, removed, weight in toxicity.generate_counterfactuals(text, SUBSTITUTES):
        actual[frozenset(added), frozenset(removed)] += weight
    assert actual == pytest.approx(expected)


def test_long_sentence_preserves_word_boundaries_and_unit_weight_per_mention():
    identity_terms = " ".join(SUBSTITUTES)
    text = f"{'neighbour, ' * 300_000}{identity_terms}"
    assert toxicity.features(text) == toxicity.features(f"neighbour {identity_terms}")
    weights = [
        weight for _, _, weight in toxicity.generate_counterfactuals(text, SUBSTITUTES)
    ]
    assert sum(weights) == pytest.approx(len(SUBSTITUTES))


@pytest.mark.parametrize("size", [1, 200, 9000])
def test_sampling_selects_examples_with_smallest_hashes(spark, size):
    examples = spark.range(5000).selectExpr(
        "0 AS label", "CAST('word' AS BINARY) AS text", "xxhash64(id) AS draw"
    )
    expected = sorted(row.draw for row in examples.collect())[:size]
    assert (
        toxicity._sample_examples(examples, {"word": 0}, size)["draw"].to_pylist()
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [1, 16, 1000])
def test_join_labels_returns_all_matches_regardless_of_broadcast_limit(
    spark, broadcast_rows
):
    rows = [{"doc_id": n, "text": f"text {n}"} for n in [*range(-300, 300), 6, None]]
    labels = table(
        spark,
        "labels",
        [{"doc_id": n, "toxic": n % 2} for n in range(-600, 600, 3)] + [{"toxic": 1}],
    )
    actual = toxicity.join_labels(
        table(spark, "documents", rows), labels, broadcast_rows
    )
    assert sorted(actual.collect()) == sorted(
        (n, f"text {n}", n % 2) for n in [*range(-300, 300, 3), 6]
    )
