"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abuse often names a group, so a naive classifier learns that the name itself is toxic and then rejects
neutral texts about that group. To counter this, every labelled sentence with an identity term is paired
with counterfactuals that swap the term for others in the same category, and training is penalised by the
squared logit difference within each pair.

The model is a logistic regression on binary word and word-stem features. Weights are non-negative,
so adding harmless text cannot lower the score of a toxic one.
"""

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    desc,
    lit,
    log,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from groundswell.llm.corpus import get_consistent_labels, settle, settled, encode_utf8
from groundswell.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from groundswell.llm.ragged import batch_by_size, values_of
from groundswell.operators.ordering import top_n_per_group

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Word prefixes act as language-independent stems that cover inflections and compounds.
STEM_LENGTHS = (5, 7)

_TOKEN = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
# Matches about a million characters, extended to the end of a word.
_TEXT_CHUNK = re.compile(r".{1,1000000}\w*", re.DOTALL)
_COUNT_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    Features are selected from document frequencies over all labelled texts: at most ``max_features`` that
    are more common in toxic texts, with a G statistic of at least ``min_evidence``. To stop one heavily
    duplicated text from dominating the selection, each feature is attributed to the first toxic text that
    contains it (in hash order), and each text contributes at most ``features_per_text``.

    The weights are fitted in one process on a hash sample of at most ``max_examples`` texts, and on the
    ``max_pairs`` most common swap effects. ``broadcast_rows`` affects only the query plan; see :func:`join_labels`.
    """

    counterfactual_weight: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    sparsity: float = 0.5
    min_evidence: float = 10.0
    max_features: int = 2_000
    features_per_text: int = 64
    max_examples: int = 100_000
    max_pairs: int = 100_000
    broadcast_rows: int = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with at most ``TrainingConfig.max_features`` weights."""

    bias: float
    weights: dict[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. Null and empty texts score the same as harmless ones."""
        bias, weights = self.bias, self.weights

        @arrow_udf("DOUBLE")
        def toxicity(texts: pa.Array) -> pa.Array:
            active_features = (
                weights.keys() & features(text.decode(errors="replace"))
                for text in values_of(texts)
            )
            return pa.array(
                sigmoid(
                    bias
                    + np.array(
                        [
                            math.fsum(map(weights.get, names))
                            for names in active_features
                        ]
                    )
                )
            )

        # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
        return toxicity.asNondeterministic()(encode_utf8(text))

    def reject_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, keeping all columns."""
        return docs.filter(self.score("text") < threshold)


def features(text: str) -> set[str]:
    """Return the distinct lower-case words of a text, plus the stems of the longer ones."""
    return _with_stems(_distinct_words(text))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label, using only ``text`` for features.

    Null texts are treated as empty and null ids as unlabelled. Without toxic examples, all scores are below 0.5.
    """
    labelled = join_labels(docs, labels, config.broadcast_rows)
    sample_hash = xxhash64("doc_id", "text").alias("draw")
    with settled(
        labelled.select(
            col("label").cast("int"), encode_utf8("text").alias("text"), sample_hash
        )
    ) as examples:
        feature_names = _select_features(examples, config)
        feature_to_index = {name: index for index, name in enumerate(feature_names)}
        sample = _sample_examples(examples, feature_to_index, config.max_examples)
        swaps = _compute_swap_effects(examples, feature_to_index, config)

    bias, weights = fit_paired_logistic(
        SparseRows.of(sample["held"]),
        sample["label"].to_numpy(),
        SparseRows.of(swaps["gained"], swaps["lost"]),
        config.counterfactual_weight * swaps["weight"].to_numpy(),
        len(feature_names),
        config.sparsity,
    )
    return ToxicityModel(
        bias,
        {
            name: weight
            for name, weight in zip(feature_names, weights.tolist())
            if weight
        },
    )


def join_labels(docs: DataFrame, labels: DataFrame, broadcast_rows: int) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of every labelled document without shuffling the whole corpus.

    Up to ``broadcast_rows`` labels use a broadcast join. Above that, texts are prefiltered with a Bloom
    filter of ``broadcast_rows`` 64-bit words, and only those that pass are shuffled for the exact join.
    """
    texts = docs.select("doc_id", "text")
    valid_labels = settle(get_consistent_labels(labels, "toxic"))
    if valid_labels.count() <= broadcast_rows:
        return texts.join(broadcast(valid_labels), "doc_id")
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(shiftright(id_hash, 6), lit(broadcast_rows))
    bit_index = id_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom = valid_labels.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    candidates = (
        texts.withColumn("word", word_index)
        .join(broadcast(bloom), "word")
        .filter(bit_get("bits", bit_index) == 1)
    )
    return candidates.select(*texts.columns).join(valid_labels, "doc_id")


def generate_counterfactuals(
    text: str, substitutes: dict[str, Sequence[str]]
) -> Iterator[tuple[set[str], set[str], float]]:
    """Yield the features gained, the features lost and a weight for each identity-term swap in each sentence.

    The weights for one term in one sentence sum to 1. Swapped sentences are never materialized, so the
    cost grows with sentence length rather than with length times the number of identity terms.
    """
    if substitutes.keys().isdisjoint(_distinct_words(text)):
        return
    for sentence in _SENTENCE.finditer(text):
        words = _distinct_words(sentence[0])
        terms = substitutes.keys() & words
        if not terms:
            continue
        feature_counts = Counter(name for word in words for name in _with_stems({word}))
        for term in terms:
            unique_to_term = {
                name for name in features(term) if feature_counts[name] == 1
            }
            swaps = [
                features(substitute)
                for substitute in substitutes[term]
                if substitute != term
            ]
            for new_features in swaps:
                yield {
                    name for name in new_features if name not in feature_counts
                }, unique_to_term - new_features, 1 / len(swaps)


def _distinct_words(text: str) -> set[str]:
    """Return the distinct lower-case words of a text, tokenizing it in chunks of bounded size."""
    words = set()
    for chunk in _TEXT_CHUNK.finditer(text.lower()):
        words.update(_TOKEN.findall(chunk[0]))
    return words


def _with_stems(words: set[str]) -> set[str]:
    return words | {
        word[:length] + "-"
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    }


def _select_features(examples: DataFrame, config: TrainingConfig) -> list[str]:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            zip(*map(values_of, batch.columns)) for batch in batches
        )
        for group in batch_by_size(rows, _COUNT_BATCH_BYTES, lambda row: len(row[1])):
            counts_by_label = (Counter(), Counter())
            min_sample_hashes = {}
            for label, text, sample_hash in sorted(group, key=lambda row: -row[2]):
                text_features = features(text.decode(errors="replace"))
                counts_by_label[label].update(text_features)
                if label:
                    min_sample_hashes.update(dict.fromkeys(text_features, sample_hash))
            for label, counts in enumerate(counts_by_label):
                if counts:
                    sample_hashes = (
                        pa.array(map(min_sample_hashes.get, counts))
                        if label
                        else pa.nulls(len(counts), pa.int64())
                    )
                    columns = [
                        list(counts),
                        np.full(len(counts), label),
                        list(counts.values()),
                        sample_hashes,
                    ]
                    yield pa.record_batch(
                        columns, ["feature", "label", "texts", "draw"]
                    )

    is_toxic = col("label") == 1
    n_toxic, n_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    partial_counts = examples.mapInArrow(
        count_features, "feature STRING, label BIGINT, texts BIGINT, draw BIGINT"
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        F.sum(col("label") * col("texts")).cast("double").alias("toxic"),
        F.sum((1 - col("label")) * col("texts")).cast("double").alias("clean"),
        F.min("draw").alias("first_text"),
    )
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(lit(float(n_toxic)), lit(float(n_clean)))
    )
    significant_features = feature_counts.filter(
        (toxic * n_clean > clean * n_toxic) & (g_statistic >= config.min_evidence)
    )
    sort_order = [g_statistic.desc(), asc("feature")]
    top_per_text = top_n_per_group(
        significant_features,
        ["first_text"],
        sort_order,
        config.features_per_text,
        "place",
    )
    return [
        row.feature
        for row in top_per_text.orderBy(*sort_order).take(config.max_features)
    ]


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    toxic_term, clean_term = (
        when(n > 0, n * log(n / (toxic + clean))).otherwise(0.0) for n in (toxic, clean)
    )
    return toxic_term + clean_term


def _sample_examples(
    examples: DataFrame, feature_to_index: dict[str, int], sample_size: int
) -> pa.Table:
    """Return the ``label`` and feature indices (``held``) of the examples with the smallest sampling hashes (``draw``)."""

    @arrow_udf("ARRAY<INT>")
    def encode_features(texts: pa.Array) -> pa.Array:
        indices = (
            _to_feature_indices(
                features(text.decode(errors="replace")), feature_to_index
            )
            for text in values_of(texts)
        )
        return pa.array(list(indices), pa.list_(pa.int32()))

    # Prefilter by hash, since a limit alone would let every partition send that many rows to one task.
    # Oversample by ten standard deviations so that enough rows remain to fill the sample.
    fraction = (sample_size + 10 * math.sqrt(sample_size)) / max(examples.count(), 1)
    candidates = examples.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    encoded = candidates.select(
        "draw", "label", encode_features.asNondeterministic()("text").alias("held")
    )
    return encoded.orderBy("draw").limit(sample_size).toArrow()


def _compute_swap_effects(
    examples: DataFrame, feature_to_index: dict[str, int], config: TrainingConfig
) -> pa.Table:
    """Aggregate the features gained and lost by identity-term swaps. The weights for one mention sum to 1."""
    substitutes = {term: terms for terms in config.identity_terms for term in terms}

    def aggregate_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects = Counter()
            for text in values_of(batch["text"]):
                for gained, lost, weight in generate_counterfactuals(
                    text.decode(errors="replace"), substitutes
                ):
                    effects[
                        _to_feature_indices(gained, feature_to_index),
                        _to_feature_indices(lost, feature_to_index),
                    ] += weight
            if effects:
                gained, lost = (
                    pa.array(indices, pa.list_(pa.int32())) for indices in zip(*effects)
                )
                yield pa.record_batch(
                    [gained, lost, list(effects.values())], ["gained", "lost", "weight"]
                )

    effects = examples.select("text").mapInArrow(
        aggregate_effects, "gained ARRAY<INT>, lost ARRAY<INT>, weight DOUBLE"
    )
    grouped_effects = effects.filter(col("gained") != col("lost")).groupBy(
        "gained", "lost"
    )
    sorted_effects = grouped_effects.agg(
        F.round(F.sum("weight"), 6).alias("weight")
    ).orderBy(desc("weight"), "gained", "lost")
    return sorted_effects.limit(config.max_pairs).toArrow()


def _to_feature_indices(
    feature_names: set[str], feature_to_index: dict[str, int]
) -> tuple[int, ...]:
    return tuple(
        sorted(map(feature_to_index.get, feature_to_index.keys() & feature_names))
    )
