import itertools
import os
import random
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import repeats
from groundswell.llm.induced_sort import sort_suffixes
from groundswell.llm.task_files import PriorityQueue, Spool, PagedArray
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, table
from tests.support.compare import assert_same_rows
from tests.support.frames import simulate_executor_loss

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"ab",
    b"\0",
    b"\xff",
    b"c" * 12,
    b"abc" * 9,
    bytes(range(20)),
    bytes(range(20, 0, -1)),
]


def write_to_tape(data: bytes, spool: Spool) -> PagedArray:
    paged_array = PagedArray(spool, np.uint8)
    for start in range(0, len(data), 16 * spool.block_rows):
        paged_array.append(
            np.frombuffer(data[start : start + 16 * spool.block_rows], np.uint8)
        )
    return paged_array


def compute_expected_rows(rows, min_bytes):
    spans = brute_force.find_duplicate_spans(rows, min_bytes)
    for doc_id, text in ((row["doc_id"], row["text"]) for row in rows):
        deduplicated = b"".join(brute_force.remove_spans(text, spans[doc_id, text]))
        yield doc_id, len((text or "").encode()), spans[doc_id, text], deduplicated


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS) | st.binary(max_size=6), max_size=30).map(
        b"".join
    ),
    st.integers(1, 3),
    st.sampled_from([1, 2, 7, 100, 255, 5000]),
    st.sampled_from([4096, 1 << 14, 1 << 24]),
)
def test_sort_suffixes_returns_descending_order_with_lcp(
    tmp_path_factory, data, n_copies, depth, memory_bytes
):
    data, spool = data * n_copies, Spool(
        str(tmp_path_factory.getbasetemp()), memory_bytes
    )
    blocks = sort_suffixes(write_to_tape(data, spool), depth, spool)
    actual = [pair for block in blocks for pair in block[["position", "lcp"]].tolist()]

    assert sorted(position for position, _ in actual) == list(range(len(data)))
    suffixes = [data[position : position + depth] for position, _ in actual]
    assert suffixes == sorted(suffixes, reverse=True)
    assert [lcp for _, lcp in actual] == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *suffixes])
    ]


def test_oversized_shard_spills_to_disk_and_cleans_up(tmp_path):
    half = generate_text(random.Random(0), 30_000).encode()
    data = half + b"\xff" + half
    spool = Spool(str(tmp_path), memory_bytes=1 << 18)
    flags = np.concatenate(
        [
            flags
            for _, flags in repeats.find_repeated_windows(
                write_to_tape(data, spool), 100, spool
            )
        ]
    )

    assert flags.nonzero()[0].tolist() == list(range(len(half) + 1, len(data) - 99))
    assert len(data) > 1 << 18 and spool.spilled_bytes > 50 * (1 << 18)
    assert not list(tmp_path.iterdir())


def test_priority_queue_is_stable_and_respects_memory_budget(tmp_path):
    queue = PriorityQueue(Spool(str(tmp_path), 1 << 20))
    budget = 1 << 20
    tracemalloc.start()
    for n in range(1000):
        queue.push(n % 7, np.full(4000, n))
    order = [int(block[0]) for _, block in queue.drain()]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert order == sorted(range(1000), key=lambda n: n % 7)
    assert peak < 3 * budget


def test_edge_case_repeats_match_brute_force_before_and_after_executor_loss(
    spark, odd_docs, odd_rows
):
    actual = repeats.find_repeats(odd_docs)
    for _ in range(2):
        assert_same_rows(actual.collect(), compute_expected_rows(odd_rows, 100))
        simulate_executor_loss(spark)


def test_splits_skewed_shard_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(6)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 3)
    texts = [
        f"{generate_text(rng, 4, 'ab')} {rng.choice([passage, line])} {generate_text(rng, 4, 'ab')}"
        for _ in range(150)
    ]
    rows = [
        {"doc_id": n, "text": text}
        for n, text in zip(rng.sample(range(999), 200), texts + [passage] * 50)
    ]

    search_calls = []
    search_shards = repeats._search_shards
    monkeypatch.setattr(
        repeats,
        "_search_shards",
        lambda *args: search_calls.append(1) or search_shards(*args),
    )
    actual = repeats.find_repeats(
        table(spark, "documents", rows), repeats.RepeatConfig(20, 6, shard_bytes=8000)
    )
    assert_same_rows(actual, compute_expected_rows(rows, 20))
    assert len(search_calls) > 1


def test_remove_repeats_preserves_valid_utf8_and_columns(spark):
    # The first repeat ends inside "è", and the match in the next text is one byte short of min_bytes.
    docs = documents(
        spark, ["0123456789é!", "x0123456789è?", "y012345678z", "0123456789é!", None]
    )
    cleaned = repeats.remove_repeats(
        docs, repeats.RepeatConfig(min_bytes=10, anchor_bytes=4)
    )
    assert cleaned.columns == docs.columns
    expected = ["0123456789é!", "x?", "y012345678z", "", None]
    assert_same_rows(cleaned.select("doc_id", "text"), enumerate(expected))


def test_remove_repeats_drops_only_split_characters_at_span_boundaries(spark):
    # The emoji differ only in their third or last byte. U+FFFD is valid input here, not a decoding error.
    texts = [
        "0123456789🙂abcdefghij",
        "\ufffd0123456789\ufffd",
        "0123456789🙃?",
        "!😂abcdefghij",
        "0123456789🐂abcdefghij",
    ]
    cleaned = repeats.remove_repeats(
        documents(spark, texts), repeats.RepeatConfig(min_bytes=10, anchor_bytes=4)
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        enumerate([texts[0], "\ufffd\ufffd", "?", "!", ""]),
    )
