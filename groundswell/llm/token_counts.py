"""Token counting with vectorized byte-pair encoding (BPE) merges.

The distinct pre-tokens of a batch are concatenated into one array. In each iteration, all of them merge
their own lowest-ranked pair at once, and those with no merges left are dropped from the array. Only the
resulting symbols are counted; token ids are never materialized per text, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from groundswell.llm.corpus import encode_utf8
from groundswell.llm.ragged import (
    batch_by_size,
    lengths_to_offsets,
    segment_sums,
    values_of,
)
from groundswell.llm.vocabulary import (
    BATCH_BYTES,
    NO_MERGE_RANK,
    PreTokens,
    Vocabulary,
    drop_overlapping_pairs,
)

_UNKNOWN = -1


def token_count(
    text: Column | str, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the total number of tokens in each text.

    Null and empty texts have 0 tokens. A special token counts as one, and none are added. Invalid
    UTF-8 is counted as U+FFFD. Each task processes about ``batch_bytes`` of text at a time.
    """

    def count_batch_tokens(batch: PreTokens) -> np.ndarray:
        return segment_sums(
            count_symbols_after_merges(batch.symbols, batch.lengths, vocabulary)[
                batch.uses
            ],
            batch.uses_per_text,
        )

    @arrow_udf("BIGINT")
    def count_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in batch_by_size(values_of(column), batch_bytes):
                yield pa.array(
                    sum(
                        map(
                            count_batch_tokens,
                            vocabulary.pre_tokenize(texts, batch_bytes),
                        )
                    )
                )

    return count_tokens(encode_utf8(text))


def count_symbols_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the number of symbols in each sequence after applying all merges."""
    symbols = symbols.copy()
    counts = lengths.copy()
    active = np.arange(len(lengths))
    ranks = np.full(len(symbols), _UNKNOWN, np.int32)
    while len(active):
        lengths = counts[active]
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE_RANK
        stale_indices = np.flatnonzero(ranks == _UNKNOWN)
        ranks[stale_indices] = vocabulary.ranks(
            symbols[stale_indices], symbols[stale_indices + 1]
        )

        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        keep_mask = np.repeat(min_ranks != NO_MERGE_RANK, lengths)
        pair_starts = np.flatnonzero(
            keep_mask & (ranks == np.repeat(min_ranks, lengths))
        )
        pair_starts = drop_overlapping_pairs(pair_starts, pair_starts + 1)
        symbols[pair_starts] = vocabulary.merged[ranks[pair_starts]]
        ranks[pair_starts] = ranks[pair_starts - 1] = _UNKNOWN
        keep_mask[pair_starts + 1] = False

        counts[active] -= np.diff(pair_starts.searchsorted(offsets))
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[min_ranks != NO_MERGE_RANK]
    return counts
