"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. A byte is removed if it lies in a
window that also occurs earlier: in a document with a smaller id, or earlier in the same one. Matches are
evaluated against the original input, and windows may overlap.

Identical windows only need to be co-located in one shard. Each window therefore has an *anchor*, the
minimum hash of its short substrings (a minimizer), and each repeated anchor has an *owner*, one of the
locations where it occurs. Windows are partitioned by their anchor's owner, which keeps a duplicated
passage contiguous. Each shard's suffixes are then ordered by external-memory induced sorting, and their
longest common prefixes identify equal windows. Hashes are used only for partitioning; every removal is
based on a byte comparison. Identical pieces of a shard are deduplicated before sorting.

A passage with too many copies for one shard is salted across several shards. Only the text that each of
them retains is repartitioned, this time by the hash of the whole window.

Null texts are treated as empty, and invalid UTF-8 is read as U+FFFD. Rows are ordered and identified by
``document_key``, so duplicate rows get the same result.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from groundswell.llm.corpus import (
    evaluate_once,
    document_key,
    settle,
    settled,
    encode_utf8,
)
from groundswell.llm.induced_sort import sort_suffixes
from groundswell.llm.ragged import (
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    values_of,
)
from groundswell.llm.task_files import PriorityQueue, Spool, PagedArray
from groundswell.sources.storage import qualify_path
from groundswell.sources.workspace import scratch_folder

# Maximum number of windows per shard piece; also the granularity of owner locations.
_WINDOWS_PER_PIECE = 4096
_HASH_BATCH_BYTES = 1 << 16
_MIN_SHARD_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Terminates each piece of a shard. This byte never occurs in UTF-8, so a window that crosses it cannot match a real one.
_SEPARATOR = b"\xff"

_KEY_FIELDS = ["unnamed", "id", "text_hash"]
_PIECE_DTYPE = np.dtype(
    {
        "names": [*_KEY_FIELDS, "start", "split", "size"],
        "formats": ["?", "i8", "i8", "i8", "?", "i8"],
    }
)
_RANGE_RESULT_SCHEMA = "unnamed BOOLEAN, id BIGINT, text_hash BIGINT, start BIGINT, stop BIGINT, data BINARY"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeat detection and sharding. Only ``min_bytes`` affects the result.

    A shard holds about ``shard_bytes`` of text. Its queues spill to the shared folder above ``memory_bytes``.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 4 << 20
    memory_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_bytes <= self.min_bytes:
            raise ValueError("an anchor must have from 1 to min_bytes bytes")


def find_repeats(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_bytes``, the maximal byte ``spans`` to remove, and the ``kept`` bytes."""
    with_spans = _with_repeat_spans(docs.select("doc_id", "text"), repeats)
    kept_bytes = (
        array_join(_slices_outside_spans(_slice_bytes), "").cast("binary").alias("kept")
    )
    return with_spans.select(
        "row.doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes,
    )


def remove_repeats(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated spans from ``text``, keeping all rows and columns. Partially covered characters are removed too."""
    deduplicated_text = array_join(_slices_outside_spans(_slice_whole_characters), "")
    text = when(array_size("spans") > 0, deduplicated_text).otherwise(col("row.text"))
    return (
        _with_repeat_spans(docs, repeats)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_repeat_spans(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    pieces = docs.select(
        document_key().alias("key"),
        lit(0).cast("long").alias("start"),
        _to_valid_utf8_bytes("text"),
    )
    ranges_per_pass = []
    short_anchor_bytes = repeats.anchor_bytes
    window_bytes = repeats.min_bytes
    for anchor_bytes, allow_salting in [
        (short_anchor_bytes, True),
        (window_bytes, True),
        (window_bytes, False),
    ]:
        results = _search_shards(
            _build_shards(pieces, repeats, anchor_bytes, allow_salting), repeats
        )
        ranges_per_pass.append(results.filter(isnull("data")))
        pieces = results.filter(isnotnull("data")).drop("stop")
        if pieces.isEmpty():
            break

    repeated_ranges = functools.reduce(DataFrame.union, ranges_per_pass)
    spans_by_doc = repeated_ranges.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    spans = settle(
        spans_by_doc.withColumn(
            "spans",
            _merge_spans("spans", lambda left, right: right["start"] <= left["stop"]),
        )
    )
    with_spans = docs.select(
        document_key().alias("key"), struct("*").alias("row")
    ).join(spans, "key", "left")
    return with_spans.select(
        "row",
        _to_valid_utf8_bytes("row.text"),
        coalesce("spans", array()).alias("spans"),
    )


def _to_valid_utf8_bytes(text: str) -> Column:
    return encode_utf8(make_valid_utf8(text)).alias("data")


def _slices_outside_spans(
    slice_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Return the slices of ``data`` not covered by ``spans``."""
    starts = array_prepend("spans.stop", lit(0).cast("long"))
    stops = array_append("spans.start", octet_length("data").cast("long"))

    def extract_slices(data: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: slice_fn(data, start, stop).cast("string"),
        )

    return evaluate_once(col("data"), extract_slices)


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (stop - start).cast("int"))


def _slice_whole_characters(data: Column, start: Column, stop: Column) -> Column:
    """Return the complete characters within a range of UTF-8 bytes."""

    def find_char_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * distance for distance in range(4)]
        return coalesce(
            *(
                when(~_slice_bytes(data, pos, pos + 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    return _slice_bytes(
        data, find_char_boundary(start, 1), find_char_boundary(stop, -1)
    )


def _merge_spans(
    spans: str, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans of a sorted array wherever ``should_merge`` is true."""
    first_spans = F.filter(
        spans,
        lambda span, index: ~should_merge(get(spans, index - 1), span).eqNullSafe(True),
    )
    last_spans = F.filter(
        spans,
        lambda span, index: ~should_merge(span, get(spans, index + 1)).eqNullSafe(True),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _build_shards(
    pieces: DataFrame, repeats: RepeatConfig, anchor_bytes: int, allow_salting: bool
) -> DataFrame:
    """Return the slices of ``pieces`` that may repeat, with one shard per partition, sorted in corpus order."""
    keyed_pieces = pieces.withColumns(
        {"id": col("key.id"), "piece": xxhash64("key", "start")}
    )
    with settled(
        _extract_anchors(keyed_pieces, repeats.min_bytes, anchor_bytes)
    ) as anchors:
        runs = _find_runs_by_owner(anchors, repeats.min_bytes)
    bytes_per_owner = settle(
        runs.groupBy("owner").agg(F.sum(col("stop") - col("start")).alias("load"))
    )
    total_bytes = bytes_per_owner.agg(F.sum("load")).first()[0] or 1
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(
            total_bytes / repeats.shard_bytes,
            min(total_bytes / _MIN_SHARD_BYTES, parallelism),
        )
    )

    n_salts = ceil(2 * col("load") / repeats.shard_bytes) if allow_salting else lit(1)
    grouped_runs = runs.join(bytes_per_owner, "owner").groupBy("id", "piece")
    runs_by_piece = grouped_runs.agg(
        collect_list(struct("start", "stop", "owner", n_salts.alias("salts"))).alias(
            "runs"
        )
    )

    def slice_run(data: Column, run: Column) -> Column:
        start = col("start") + run["start"]
        return struct(
            start.alias("start"),
            (run["salts"] > 1).alias("split"),
            _slice_bytes(data, run["start"], run["stop"]).alias("data"),
            xxhash64(run["owner"], pmod(xxhash64("key", start), run["salts"])).alias(
                "route"
            ),
        )

    pieces_with_runs = keyed_pieces.dropDuplicates(["id", "piece"]).join(
        runs_by_piece, ["id", "piece"]
    )
    run_slices = evaluate_once(
        col("data"), lambda data: transform("runs", lambda run: slice_run(data, run))
    )
    candidates = pieces_with_runs.select("key.*", inline(run_slices))
    return (
        candidates.repartition(n_shards, "route")
        .drop("route")
        .sortWithinPartitions(*_KEY_FIELDS, "start")
    )


def _extract_anchors(pieces: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Apply :func:`compute_anchors` to all pieces, hashing them in chunks of bounded size."""

    def extract_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (
                    row_index,
                    start,
                    data[start : start + _HASH_BATCH_BYTES + min_bytes - 1],
                )
                for row_index, data in enumerate(values_of(batch["data"]))
                for start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_BYTES)
            )
            for group in batch_by_size(
                chunks, _HASH_BATCH_BYTES, lambda chunk: len(chunk[2])
            ):
                row_indices, offsets, texts = zip(*group)
                text_indices, starts, *rest = compute_anchors(
                    texts, min_bytes, anchor_bytes
                )
                key_columns = (
                    batch.select(["id", "piece"])
                    .take(np.take(row_indices, text_indices))
                    .columns
                )
                columns = [*key_columns, np.take(offsets, text_indices) + starts, *rest]
                yield pa.record_batch(
                    columns, ["id", "piece", "start", "windows", "anchor", "times"]
                )

    schema = "id BIGINT, piece BIGINT, start BIGINT, windows BIGINT, anchor BIGINT, times BIGINT"
    return pieces.select("id", "piece", "data").mapInArrow(
        extract_partition_anchors, schema
    )


def _find_runs_by_owner(anchors: DataFrame, min_bytes: int) -> DataFrame:
    """Find the byte ranges of each piece whose windows have repeated anchors with the same ``owner``."""
    location_hash = F.hash("piece", floor(col("start") / _WINDOWS_PER_PIECE))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.min(location_hash).alias("owner"), F.sum("times").alias("times")
    )
    owners = settle(anchor_counts.filter(col("times") > 1).drop("times"))

    def should_merge(left: Column, right: Column) -> Column:
        return (left["stop"] == right["start"]) & (left["owner"] == right["owner"])

    span = struct("start", (col("start") + col("windows")).alias("stop"), "owner")
    spans_by_piece = (
        anchors.join(owners, "anchor")
        .groupBy("id", "piece")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    runs = spans_by_piece.select(
        "id", "piece", inline(_merge_spans("spans", should_merge))
    )
    chunked_runs = runs.withColumn(
        "start", explode(sequence("start", col("stop") - 1, lit(_WINDOWS_PER_PIECE)))
    )
    return settle(
        chunked_runs.withColumn(
            "stop", least("stop", col("start") + _WINDOWS_PER_PIECE) + min_bytes - 1
        )
    )


def compute_anchors(
    texts: tuple[bytes, ...], min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the runs of consecutive windows that share an anchor.

    Returns parallel arrays of each run's text index, start offset, window count, anchor hash and
    number of anchor occurrences.
    """
    data = b"".join(texts)
    width = min(anchor_bytes, 8)
    hashes = np.ndarray(len(data), "<u8", data + bytes(7), strides=1) & np.uint64(
        256**width - 1
    )
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = _mix_hashes(hashes[:-step], width) + hashes[step:]
        width = width + step
    hashes = _mix_hashes(hashes, 0)

    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = anchor_bytes
    while width < min_bytes:
        step = min(width - anchor_bytes + 1, min_bytes - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    sizes = np.array(list(map(len, texts)))
    window_offsets = lengths_to_offsets(sizes - min_bytes + 1)
    minima = minima[
        concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - min_bytes + 1)
    ]
    is_text_start = np.zeros(len(minima), bool)
    is_text_start[window_offsets[:-1]] = True
    argmin_changes = np.flatnonzero(is_text_start | (minima != np.roll(minima, 1)))
    anchors = hashes[minima[argmin_changes] & position_mask].view(np.int64)
    anchor_changes = np.flatnonzero(
        is_text_start[argmin_changes] | (anchors != np.roll(anchors, 1))
    )
    starts = argmin_changes[anchor_changes]
    text_indices = window_offsets.searchsorted(starts, side="right") - 1
    n_windows = np.diff(starts, append=len(minima))
    n_occurrences = np.diff(anchor_changes, append=len(argmin_changes))
    return (
        text_indices,
        starts - window_offsets[text_indices],
        n_windows,
        anchors[anchor_changes],
        n_occurrences,
    )


def _mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    mixed = hashes * (_HASH_MULTIPLIER + np.uint64(2 * seed))
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _search_shards(shards: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the byte ranges that repeat within their shard (``data`` is null) or need another pass (``data`` is set)."""
    spark = shards.sparkSession
    spill_folder = qualify_path(spark, scratch_folder(spark, "spill"))
    min_bytes = repeats.min_bytes
    memory_bytes = repeats.memory_bytes

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spool = Spool(spill_folder, memory_bytes)
        text = PagedArray(spool, np.uint8)
        metadata_pages = []
        rows = itertools.chain.from_iterable(
            zip(*map(values_of, batch.columns)) for batch in batches
        )
        for group in batch_by_size(rows, memory_bytes // 8, lambda row: len(row[-1])):
            first_indices = {}
            is_duplicate = np.array(
                [
                    first_indices.setdefault(row[-1], index) < index
                    for index, row in enumerate(group)
                ]
            )
            pieces = np.array(
                [(*metadata, len(data)) for *metadata, data in group], _PIECE_DTYPE
            )
            text.append(np.frombuffer(_SEPARATOR.join([*first_indices, b""]), np.uint8))
            metadata_pages.append(spool.put(pieces[~is_duplicate]))
            yield _build_range_batch(
                pieces[is_duplicate],
                0,
                pieces["size"][is_duplicate],
                [None] * is_duplicate.sum(),
            )
        for page, (data, is_repeat) in zip(
            metadata_pages, find_repeated_windows(text, min_bytes, spool)
        ):
            yield from _iter_range_results(page.read(), data, is_repeat, min_bytes)

    results = shards.mapInArrow(search_shard, _RANGE_RESULT_SCHEMA)
    return settle(
        results.select(struct(*_KEY_FIELDS).alias("key"), "start", "stop", "data")
    )


def find_repeated_windows(
    text: PagedArray, min_bytes: int, spool: Spool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each page of ``text`` with a mask of the positions whose window also occurs earlier in the text."""
    repeats_by_page = PriorityQueue(spool)
    carried_min = 0
    for page in range(len(text.offsets) - 1):
        repeats_by_page.push(page, np.empty(0, np.int64))
    for block in sort_suffixes(text, min_bytes, spool):
        # Equal windows are adjacent in suffix order. A group may span blocks, so carry its earliest position forward.
        positions = np.append(np.int64(carried_min), block["position"])
        group_starts = np.flatnonzero(np.append(True, block["lcp"] < min_bytes))
        first_positions = np.minimum.reduceat(positions, group_starts)
        repeat_positions = positions[
            positions
            != np.repeat(first_positions, np.diff(group_starts, append=len(positions)))
        ]
        repeats_by_page.push_each(
            np.searchsorted(text.offsets, repeat_positions, side="right") - 1,
            repeat_positions,
        )
        carried_min = first_positions[-1]

    for page, blocks in itertools.groupby(
        repeats_by_page.drain(), lambda entry: entry[0]
    ):
        start, stop = text.offsets[page : page + 2]
        is_repeat = np.zeros(stop - start, bool)
        for _, positions in blocks:
            is_repeat[positions - start] = True
        yield text.read(start, stop), is_repeat


def _iter_range_results(
    pieces: np.ndarray, data: np.ndarray, is_repeat: np.ndarray, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(pieces["size"] + len(_SEPARATOR))
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], pieces["size"] - min_bytes + 1)] = True
    is_unresolved = ~is_repeat & np.repeat(pieces["split"], np.diff(offsets))
    for mask, needs_data in [(is_repeat, False), (is_unresolved, True)]:
        edges = np.flatnonzero(np.diff(mask & is_window_start, prepend=False))
        starts, stops = edges[::2], edges[1::2] + min_bytes - 1
        piece_indices = offsets.searchsorted(starts, side="right") - 1
        texts = [
            data[start:stop].tobytes() if needs_data else None
            for start, stop in zip(starts, stops)
        ]
        yield _build_range_batch(
            pieces[piece_indices],
            starts - offsets[piece_indices],
            stops - offsets[piece_indices],
            texts,
        )


def _build_range_batch(
    pieces: np.ndarray, starts: np.ndarray | int, stops: np.ndarray, texts: list
) -> pa.RecordBatch:
    """Build a result batch with one byte range per piece, converting piece offsets to document offsets."""
    columns = [
        *(pieces[name].copy() for name in _KEY_FIELDS),
        pieces["start"] + starts,
        pieces["start"] + stops,
    ]
    return pa.record_batch(
        [*columns, pa.array(texts, pa.binary())],
        [*_KEY_FIELDS, "start", "stop", "data"],
    )
