"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context
in which it was observed. Every longer context in the tree costs an escape, whose count is the number of
distinct bytes observed there (method C), and excludes those bytes from the shorter context. Below the
empty context, the remaining bytes are uniformly distributed. Counts are frozen after training, and a
text is assigned the language that encodes it in the fewest bits.

An n-gram of up to seven bytes is packed into one integer: a sentinel 1 bit followed by its bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    isnotnull,
    log2,
    when,
)

from groundswell.llm.corpus import or_empty, settle, encode_utf8
from groundswell.llm.ragged import batch_by_size, lengths_to_offsets, values_of

UNDETERMINED = "und"
MAX_ORDER = 6

# Padding used as the context for a text's first bytes. 0xFF never occurs in UTF-8.
_START_PADDING = b"\xff" * 7
_CHUNK_BYTES = 1 << 21


class ContextTree:
    """Static PPM model for one language, stored as the code length of each byte and escape."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Build the tree from ``grams``, each a context plus one byte. Every n-gram's suffixes must be included."""
        order = np.argsort(grams)
        self._grams, counts = grams[order], counts[order]
        self._contexts, context_ids, escapes = np.unique(
            self._grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts, len(escapes)) + escapes
        self._byte_bits = np.log2(totals[context_ids] / counts)

        # Excluding a context's bytes scales up all other probabilities in the backoff context by the same factor.
        is_root = self._contexts == 1
        backoff_counts = counts[
            np.minimum(
                self._grams.searchsorted(_drop_first_byte(self._grams)), len(counts) - 1
            )
        ]
        excluded = np.where(
            is_root,
            np.minimum(escapes, 255),
            np.bincount(context_ids, backoff_counts, len(escapes)),
        )
        backoff_totals = np.where(
            is_root,
            256,
            totals[self._contexts.searchsorted(_drop_first_byte(self._contexts))],
        )
        self._escape_bits = np.log2(totals / escapes) + np.log2(
            1 - excluded / backoff_totals
        )

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding ``order`` bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for _ in range(order + 1 if len(self._grams) else 0):
            is_seen, indices = _search_sorted(self._grams, grams)
            bits[pending[is_seen]] += self._byte_bits[indices]
            pending = pending[~is_seen]
            grams = grams[~is_seen]
            needs_escape, indices = _search_sorted(self._contexts, grams >> 8)
            bits[pending[needs_escape]] += self._escape_bits[indices]
            grams = _drop_first_byte(grams)
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, lengths, grams in _iter_gram_chunks(values_of(texts), self.order):
            codes, unique_grams = pd.factorize(grams)
            for column, tree in zip(bits.T, self.trees.values()):
                byte_bits = tree.bits(unique_grams, self.order)[codes]
                np.add.at(
                    column,
                    rows,
                    np.add.reduceat(byte_bits, lengths_to_offsets(lengths)[:-1]),
                )
        return bits

    def identify(self, text: Column | str) -> Column:
        """Return a struct of each text's predicted ``lang``, posterior ``score`` under a uniform prior, and ``bits``.

        Ties go to the first language by name. Texts that are null or contain no letters get ``und`` with
        score 0 and null bits, as do all texts if the model has no languages.
        """
        labels = np.array([*self.trees, UNDETERMINED])

        @arrow_udf("lang STRING, score DOUBLE, bits DOUBLE")
        def identify_language(texts: pa.Array) -> pa.Array:
            is_unknown = (pc.binary_length(texts).to_numpy() == 0) | (not self.trees)
            bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
            min_bits = bits.min(axis=1)
            scores = np.where(
                is_unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            )
            fields = [
                labels[np.where(is_unknown, -1, bits.argmin(axis=1))],
                scores,
                pa.array(min_bits, mask=is_unknown),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "bits"])

        text_with_letters = when(or_empty(text).rlike(r"\p{L}"), or_empty(text))
        # Mark the UDF nondeterministic so that the optimizer does not duplicate it for each struct field access.
        return identify_language.asNondeterministic()(encode_utf8(text_with_letters))


def train(docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000) -> LanguageModel:
    """Train a model by counting the byte n-grams of each full ``text``, grouped by ``lang``.

    Rows without a language or text are ignored, and duplicate rows are counted each time. The trees are
    copied to every task, so they are pruned to at most ``max_nodes`` nodes in total, keeping those with the
    highest relative frequency in their language. Pruned n-grams are encoded through escapes, like unseen ones.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, _, grams in _iter_gram_chunks(
                    values_of(batch["text"].filter(pc.equal(batch["lang"], lang))),
                    order,
                ):
                    grams, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        [pa.repeat(lang, len(grams)), grams, counts],
                        ["lang", "gram", "n"],
                    )

    examples = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    max_order_counts = _sum_gram_counts(
        examples.mapInArrow(count_grams, "lang STRING, gram BIGINT, n BIGINT")
    )
    suffixes = array(
        *(col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    nodes = settle(
        _sum_gram_counts(max_order_counts.withColumn("gram", explode(suffixes)))
    )

    by_lang = (
        _prune_rare_grams(nodes, max_nodes)
        .toArrow()
        .group_by("lang")
        .aggregate([("gram", "list"), ("n", "list")])
    )
    trees = {
        lang.as_py(): ContextTree(grams.values.to_numpy(), counts.values.to_numpy())
        for lang, grams, counts in zip(
            by_lang["lang"], by_lang["gram_list"], by_lang["n_list"]
        )
    }
    return LanguageModel({lang: trees[lang] for lang in sorted(trees)}, order)


def _sum_gram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_rare_grams(nodes: DataFrame, limit: int) -> DataFrame:
    """Prune by a relative frequency threshold, which never keeps an n-gram without its suffixes."""
    totals = settle(nodes.groupBy("lang").agg(F.sum("n").alias("total")))
    scored = nodes.join(totals, "lang").withColumn(
        "rarity", floor(8 * log2(col("total") / col("n")))
    )
    histogram = np.array(
        sorted(scored.groupBy("rarity").count().collect()), np.int64
    ).reshape(-1, 2)
    max_rarity = histogram[histogram[:, 1].cumsum() <= limit, 0].max(initial=-1)
    return scored.where(col("rarity") <= int(max_rarity)).select(*nodes.columns)


def _iter_gram_chunks(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-bounded chunks of (text indices, segment lengths, n-grams), with one n-gram per byte."""

    def iter_segments() -> Iterator[tuple[int, np.ndarray]]:
        for row, text in enumerate(texts):
            windows = np.ndarray(len(text), ">i8", _START_PADDING + text, strides=1)
            yield from (
                (row, windows[start : start + _CHUNK_BYTES])
                for start in range(0, len(text), _CHUNK_BYTES)
            )

    sentinel = 256 ** (order + 1)
    for chunk in batch_by_size(
        iter_segments(), _CHUNK_BYTES, lambda segment: len(segment[1])
    ):
        rows, segments = zip(*chunk)
        grams = np.concatenate(segments, dtype=np.int64)
        grams &= sentinel - 1
        grams |= sentinel
        yield np.array(rows), np.array(list(map(len, segments))), grams


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each packed n-gram, leaving the empty n-gram unchanged."""
    sentinels = 256 ** np.arange(MAX_ORDER + 2)
    sentinel = sentinels[np.maximum(sentinels.searchsorted(grams, side="right") - 2, 0)]
    return grams & sentinel - 1 | sentinel


def _search_sorted(
    ascending: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in ``ascending``, and the indices of the matches."""
    indices = np.minimum(ascending.searchsorted(keys), len(ascending) - 1)
    is_found = ascending[indices] == keys
    return is_found, indices[is_found]
