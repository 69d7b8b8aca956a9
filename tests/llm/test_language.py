import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from groundswell.llm import language
from tests.llm.corpora import documents, generate_text

MODEL_ORDER = 2

# Synthetic languages that differ only in letter frequencies.
LETTERS_BY_LANGUAGE = {"aa": "aaabbcé", "bb": "abbccéé"}


def iter_byte_contexts(text: str):
    data = b"\xff" * MODEL_ORDER + text.encode()
    for position in range(MODEL_ORDER, len(data)):
        yield data[position], [
            data[position - length : position] for length in range(MODEL_ORDER, -1, -1)
        ]


def compute_reference_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length in bits using PPM method C with exclusions, one byte at a time."""
    context_counts, bits = defaultdict(Counter), 0
    for byte, contexts in (
        step for example in training_texts for step in iter_byte_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(5)
    return {
        lang: [generate_text(rng, 40, letters) for _ in range(20)]
        for lang, letters in LETTERS_BY_LANGUAGE.items()
    }


@pytest.fixture(scope="module")
def docs(spark, examples):
    labelled_texts = [
        (lang, text) for lang, texts in examples.items() for text in texts
    ]
    langs, texts = zip(*labelled_texts, (None, "zz"), ("cc", None))
    return documents(spark, texts, lang=langs)


@pytest.fixture(scope="module")
def model(docs):
    return language.train(docs, MODEL_ORDER)


def test_code_lengths_match_reference_implementation(model, examples, monkeypatch):
    monkeypatch.setattr(language, "_CHUNK_BYTES", 50)
    texts = [
        "",
        "a",
        "  unseen 🙂 bytes\0",
        generate_text(random.Random(1), 80, "abcéz"),
    ]
    expected = [
        [
            compute_reference_code_length(training_texts, text)
            for training_texts in examples.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(
        pa.array([text.encode() for text in texts])
    ) == pytest.approx(np.array(expected))


def test_pruned_trees_respect_node_limit_and_probabilities_sum_to_one(docs):
    trees = language.train(docs, MODEL_ORDER, max_nodes=60).trees.values()
    assert 30 < sum(len(tree._grams) for tree in trees) <= 60
    for tree in trees:
        for context in (b"aa", b"b ", b"za", b"zz"):
            ngrams = (int.from_bytes(b"\1" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams, MODEL_ORDER)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60, LETTERS_BY_LANGUAGE["aa"]),
        f"{generate_text(rng, 2000, LETTERS_BY_LANGUAGE['aa'])} {generate_text(rng, 9000, LETTERS_BY_LANGUAGE['bb'])}",
    ]
    predictions = (
        documents(spark, [*texts, None, "", "12 🙂!"])
        .select(model.identify("text"))
        .collect()
    )
    assert [(row.lang, round(row.score, 2)) for (row,) in predictions] == [
        ("aa", 1),
        ("bb", 1),
        *[("und", 0)] * 3,
    ]


def test_training_and_identification_handle_edge_case_rows(odd_docs, odd_rows):
    predictions = odd_docs.select(
        "text", language.train(odd_docs).identify("text")
    ).collect()
    assert len(predictions) == len(odd_rows)
    for text, result in predictions:
        assert result.lang in (
            ("aa", "bb") if any(map(str.isalpha, text or "")) else ("und",)
        )
        assert 0 <= result.score <= 1


def test_language_is_undetermined_without_labelled_training_data(spark):
    docs = documents(spark, ["words"])
    assert docs.select(language.train(docs).identify("text")).first()[0] == (
        "und",
        0,
        None,
    )
