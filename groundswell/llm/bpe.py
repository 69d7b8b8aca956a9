"""Byte-level BPE encoding and decoding. The encoder uses an inverted index of pair positions.

Each task indexes the positions of all mergeable pairs in its pre-tokens. It then processes the merge
ranks present in ascending order, merging all occurrences of each pair at once and indexing the new
pairs formed on either side. The cost scales with the number of merges applied; the input is never rescanned.
"""

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from groundswell.llm.corpus import encode_utf8
from groundswell.llm.ragged import (
    batch_by_size,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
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

_DECODE_ROWS = 256


def encode(
    text: Column | str, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Encode each text as an array of token ids, without truncation.

    Null and empty texts yield an empty array. Special tokens in the text map to their own ids, and none
    are added. Invalid UTF-8 is replaced with U+FFFD. To bound memory, each partition is indexed in
    batches of about ``batch_bytes``.
    """

    def encode_batch(batch: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = merge_by_index(batch.symbols, batch.lengths, vocabulary)
        starts = lengths_to_offsets(lengths)[batch.uses]
        lengths = lengths[batch.uses]
        return ids[concat_ranges(starts, lengths)], segment_sums(
            lengths, batch.uses_per_text
        )

    @arrow_udf("ARRAY<INT>")
    def encode_texts(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            for texts in batch_by_size(values_of(arrow_batch), batch_bytes):
                ids, counts = zip(
                    *map(encode_batch, vocabulary.pre_tokenize(texts, batch_bytes))
                )
                yield to_list_array(np.concatenate(ids), sum(counts))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses the ids.
    return encode_texts.asNondeterministic()(encode_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to text, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = [*vocabulary.spellings, b""]
    unknown_id = vocabulary.size

    @arrow_udf("STRING")
    def decode_ids(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_bytes = pa.array(token_bytes, pa.binary())
        for arrow_batch in arrow_batches:
            for start in range(0, len(arrow_batch), _DECODE_ROWS):
                id_lists = arrow_batch.slice(start, _DECODE_ROWS)
                flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
                tokens = id_to_bytes.take(
                    np.where(
                        (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
                    )
                )
                joined = pc.binary_join(
                    to_list_array(
                        tokens, id_lists.value_lengths().fill_null(0).to_numpy()
                    ),
                    b"",
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )

    return decode_ids(ids)


def merge_by_index(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to each sequence and return the merged symbols and the new sequence lengths."""
    # The symbols form doubly linked lists. A sentinel slot represents "no neighbour" and holds an id that never merges.
    sentinel_pos = len(symbols)
    sentinel_id = vocabulary.size
    offsets = lengths_to_offsets(lengths)
    symbols = np.append(symbols, np.int32(sentinel_id))
    next_pos = np.arange(1, sentinel_pos + 2)
    prev_pos = np.arange(-1, sentinel_pos)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel_pos

    index = _PairIndex()
    index.add(vocabulary.ranks(symbols, symbols[next_pos]), np.arange(sentinel_pos + 1))
    for rank, left_pos in index.ascending():
        left_id = vocabulary.left[rank]
        right_id = vocabulary.right[rank]
        left_pos = left_pos[
            (symbols[left_pos] == left_id) & (symbols[next_pos[left_pos]] == right_id)
        ]
        if left_id == right_id:
            left_pos = np.unique(left_pos)
            left_pos = drop_overlapping_pairs(left_pos, next_pos[left_pos])
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = vocabulary.merged[rank], sentinel_id
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
        index.add(
            vocabulary.ranks(symbols[changed_pos], symbols[next_pos[changed_pos]]),
            changed_pos,
        )

    keep_mask = symbols != sentinel_id
    return symbols[keep_mask], segment_sums(keep_mask, lengths)


class _PairIndex:
    """Index of pair positions by merge rank. Merges leave stale entries, so callers must validate each position."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != NO_MERGE_RANK)
        if not len(mergeable):
            return
        mergeable = mergeable[ranks[mergeable].argsort()]
        ranks = ranks[mergeable]
        positions = positions[mergeable]
        boundaries = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def ascending(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield ``(rank, positions)``, lowest rank first, including entries added during iteration."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            yield rank, np.concatenate(self._positions.pop(rank))
