"""Brute-force reference implementations of the operators in plain Python."""

import itertools
import re
from collections import Counter
from fractions import Fraction

from tests.support.plain import find_connected_components


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_and_sort_documents(rows: list[dict]) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs sorted by ID, with nulls last."""
    return sorted(
        {(row["doc_id"], row["text"]) for row in rows},
        key=lambda pair: (pair[0] is None, pair[0] or 0),
    )


def compute_quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    is_low_quality = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(
        tokens
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


def find_duplicate_spans(
    rows: list[dict], min_bytes: int
) -> dict[tuple, list[tuple[int, int]]]:
    seen, spans_by_document = set(), {}
    for document in deduplicate_and_sort_documents(rows):
        data = (document[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans_by_document[document] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ]
    return spans_by_document


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    return [
        data[start:stop]
        for start, stop in itertools.batched(
            [0, *itertools.chain(*spans), len(data)], 2
        )
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return frozenset(" ".join(tokens[start : start + width]) for start in starts)


def find_similar_pairs(sets: dict, threshold: float) -> list[tuple]:
    min_similarity = Fraction(str(threshold))
    return [
        (left, right, len(a & b), len(a | b))
        for (left, a), (right, b) in itertools.combinations(sets.items(), 2)
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
    ]


def near_duplicate_groups(
    rows: list[dict], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    """Return each row's ID, its shingle count and the smallest ID in its near-duplicate group."""
    sorted_docs = deduplicate_and_sort_documents(rows)
    shingle_sets = {
        index: shingles(text, width) for index, (_, text) in enumerate(sorted_docs)
    }
    groups = find_connected_components(
        shingle_sets, [pair[:2] for pair in find_similar_pairs(shingle_sets, threshold)]
    )
    results_by_document = {
        sorted_docs[index]: (len(shingle_sets[index]), sorted_docs[min(group)][0])
        for group in groups
        for index in group
    }
    return [
        (row["doc_id"], *results_by_document[row["doc_id"], row["text"]])
        for row in rows
    ]


def compute_source_targets(
    sizes: dict, weights: dict, total_budget: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (total_budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            source: float(max_epochs * sizes[source]) for source in uncapped_weights
        }
        newly_capped = {
            source: cap
            for source, cap in newly_capped.items()
            if budget_per_weight * uncapped_weights[source] > cap
        }
        if not newly_capped:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
