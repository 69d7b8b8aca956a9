"""Array-backed byte-level BPE vocabulary and pre-tokenization."""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundswell.llm.pre_tokens import build_char_class_table, find_pre_token_boundaries
from groundswell.llm.ragged import lengths_to_offsets, concat_ranges

# Sentinel rank for pairs that have no merge rule.
NO_MERGE_RANK = np.iinfo(np.int32).max

# Approximate number of text bytes a task tokenizes per batch.
BATCH_BYTES = 4 << 20

# Bytes that map to their own code point in a vocabulary file. The rest map to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Always a pre-token boundary, so splitting here does not change how either side is pre-tokenized.
_SAFE_SPLIT_POINT = re.compile(r"(?<=\S)[ \n]")


class PreTokens(NamedTuple):
    """A batch of texts stored as dictionary-encoded pre-tokens."""

    symbols: np.ndarray  # concatenated unmerged token ids of the distinct pre-tokens
    lengths: np.ndarray  # symbol count of each distinct pre-token
    uses: (
        np.ndarray
    )  # dictionary index of each pre-token occurrence, concatenated across texts
    uses_per_text: np.ndarray


class Vocabulary:
    """Tokens and ranked merges from a ``tokenizer.json`` file. Its size is independent of the corpus."""

    def __init__(self, description: dict) -> None:
        _require_plain_byte_level(description)
        token_ids = description["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        self.size = max([*token_ids.values(), *self.special.values()]) + 1

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        )
        merge_rules = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        self.left, self.right, self.merged = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )
        self._require_ascending_merges()
        keys = np.append(self._pair_keys(self.left, self.right), np.iinfo(np.int64).max)
        self._rank_of_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._rank_of_key]

        self._character_kinds = build_char_class_table()
        self._byte_ids = np.array(
            [token_ids[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        )
        self.spellings = [b""] * self.size
        for token, token_id in (token_ids | self.special).items():
            is_byte_encoded = all(char in alphabet for char in token)
            self.spellings[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_encoded else token.encode()
            )
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[
            list(
                {
                    left << 8 | right
                    for token in self.spellings
                    for left, right in pairwise(token)
                }
            )
        ] = True

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the file ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE_RANK`` if it has no merge rule."""
        keys = self._pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(
            self._keys[indices] == keys, self._rank_of_key[indices], NO_MERGE_RANK
        )

    def pre_tokenize(
        self, texts: list[bytes], chunk_size: int = BATCH_BYTES
    ) -> Iterator[PreTokens]:
        """Split texts on special tokens, which become one symbol each, and then by the split pattern.

        If the last text is longer than ``chunk_size``, its remainder is yielded in additional batches of its own.
        """
        *leading_texts, last_text = (text.decode(errors="replace") for text in texts)
        start = 0
        can_split = not any(map(_SAFE_SPLIT_POINT.search, self.special))
        while can_split and (
            split_point := _SAFE_SPLIT_POINT.search(last_text, start + chunk_size)
        ):
            yield self._pre_tokens(
                [*leading_texts, last_text[start : split_point.start()]]
            )
            leading_texts = [""] * len(leading_texts)
            start = split_point.start()
        yield self._pre_tokens([*leading_texts, last_text[start:]])

    def _pre_tokens(self, texts: list[str]) -> PreTokens:
        longest_first = sorted(self.special, key=len, reverse=True)
        split_at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        parts = [part for text in texts for part in split_at_special(text)]
        joined = "".join(texts)
        part_offsets = lengths_to_offsets(list(map(len, parts)))
        split_mask = find_pre_token_boundaries(
            joined, part_offsets, self._character_kinds
        )
        for part, start in zip(parts, part_offsets):
            if part in self.special:
                split_mask[start + 1 : start + len(part)] = False

        data = np.frombuffer(f"{joined} ".encode(), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        # Bytes that are never adjacent in a token cannot be merged. Splitting between them breaks up very long words.
        is_boundary = np.append(
            True, ~self._joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        is_boundary[char_offsets.compress(split_mask)] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        uses_per_text = np.diff(
            offsets.searchsorted(
                char_offsets[lengths_to_offsets(list(map(len, texts)))]
            )
        )
        return PreTokens(
            *self._unmerged(pre_tokens.dictionary),
            pre_tokens.indices.to_numpy(),
            uses_per_text,
        )

    def _unmerged(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        byte_lengths = pc.binary_length(pre_tokens).to_numpy()
        special_idx = (
            pc.index_in(pre_tokens, pa.array(list(self.special), pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.where(special_idx < 0, byte_lengths, 1)
        data = np.frombuffer(pre_tokens.buffers()[2] or b"", np.uint8)
        symbols = self._byte_ids.take(
            data[concat_ranges(lengths_to_offsets(byte_lengths)[:-1], lengths)]
        )
        symbols[lengths_to_offsets(lengths)[:-1][special_idx >= 0]] = np.take(
            list(self.special.values()), special_idx[special_idx >= 0]
        )
        return symbols, lengths

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _require_ascending_merges(self) -> None:
        """Validate that no merge creates a lower-ranked pair, so all occurrences of a pair can be merged at once."""
        ranks = np.arange(len(self.merged))
        producer_rank = np.full(self.size, -1)
        np.maximum.at(producer_rank, self.merged, ranks)
        if (
            np.maximum(producer_rank[self.left], producer_rank[self.right]) >= ranks
        ).any():
            raise ValueError(
                "a merge of this vocabulary ranks before one that makes its parts"
            )


def drop_overlapping_pairs(
    pair_positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs from ascending positions, left to right: ``aaa`` merges to ``aa a``."""
    indices = np.arange(len(pair_positions))
    overlaps_previous = pair_positions == np.roll(right_positions, 1)
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return pair_positions[(indices - run_starts) % 2 == 0]


def _build_byte_alphabet() -> dict[str, int]:
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    return {chr(byte): byte for byte in _PRINTABLE} | {
        chr(code): byte for code, byte in enumerate(non_printable, 256)
    }


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    options = [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token[flag]
        for token in description["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space or word markers is supported"
        )
