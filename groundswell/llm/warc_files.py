"""Read and write WARC archives (ISO 28500) as a chunked record table.

A record spans one or more rows that share a ``record_id`` and have a zero-based ``chunk_no``. Each row holds
the record's ``head`` (its WARC header, plus the HTTP header for HTTP messages) and a size-limited payload
chunk in ``data``. Reads and writes stream these rows, so a record can be far larger than memory.

Tasks open archives with ``pyarrow.fs``, so the folder must be on storage shared by all executors.
"""

import base64
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, regexp_extract_all, substring_index

from groundswell.llm.corpus import settle
from groundswell.llm.ragged import batch_by_size, values_of
from groundswell.llm.task_files import resolve_uri
from groundswell.sources.storage import ManagedFolder, qualify_path

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
MAX_HEADER_BYTES = 1 << 26

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_HEADER_FIELD = re.compile(rb"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)

_CHUNK_SCHEMA = """
    archive STRING, record_id STRING, chunk_no BIGINT, head BINARY, data BINARY,
    payload_bytes BIGINT, payload_digest STRING, is_last BOOLEAN
"""


class Chunk(NamedTuple):
    """A chunk row read from an archive. Payload length and digest are cumulative through the end of ``data``."""

    archive: str
    record_id: str
    chunk_no: int
    head: bytes
    data: bytes
    payload_bytes: int
    payload_digest: str
    is_last: bool


def header_field(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if it is absent."""
    warc_header = substring_index(col("head").cast("string"), "\r\n\r\n", 1)
    return get(
        regexp_extract_all(warc_header, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write a chunk table to a new folder, one gzip member per record, and return each archive's ``path``.

    Output rolls over to a new archive after the record that reaches ``archive_bytes``. Set ``in_order`` to skip
    the shuffle when each record's chunks are already contiguous and sorted. Missing or unexpected chunks raise
    an error. An archive is moved to its final name only once complete, and a retried task overwrites its own files.
    """
    spark = chunks.sparkSession
    output_uri = qualify_path(spark, ManagedFolder(spark, folder).path)
    chunk_rows = chunks.select("record_id", "chunk_no", "head", "data")
    if not in_order:
        chunk_rows = chunk_rows.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = resolve_uri(output_uri)
        rows = itertools.chain.from_iterable(
            zip(*map(values_of, batch.columns)) for batch in batches
        )
        records = (record for _, record in itertools.groupby(rows, lambda row: row[0]))
        for archive_no, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():05}-{archive_no:03}.warc.gz"
            )
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=CHUNK_BYTES
            ) as archive:
                for record in itertools.chain([first_record], records):
                    archive.writelines(_compress_record(record, gzip_level))
                    if archive.tell() >= archive_bytes:
                        break
            fs.move(temp_path, f"{output_dir}/{filename}")
            yield pa.record_batch([[f"{output_uri}/{filename}"]], ["path"])

    return settle(chunk_rows.mapInArrow(write_partition, "path STRING"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or ``.gz`` archives listed in the ``path`` column as :class:`Chunk` rows.

    A record without a payload yields one empty chunk. Null paths are skipped and duplicate paths are read
    once. Truncated or malformed archives raise an error to prevent silent data loss.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = itertools.chain.from_iterable(
            values_of(batch["path"]) for batch in batches
        )
        chunks = itertools.chain.from_iterable(
            read_archive(path, chunk_bytes) for path in paths
        )
        for chunk_batch in batch_by_size(
            chunks, _BATCH_BYTES, lambda chunk: len(chunk.head) + len(chunk.data)
        ):
            yield pa.record_batch(list(map(list, zip(*chunk_batch))), Chunk._fields)

    paths = archives.select("path").dropna()
    partitioned_paths = paths.repartitionByRange(
        max(paths.count(), 1), "path"
    ).distinct()
    return partitioned_paths.mapInArrow(read_partition, _CHUNK_SCHEMA)


def read_archive(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Stream the chunks of one archive."""
    fs, file_path = resolve_uri(path)
    with io.BufferedReader(fs.open_input_stream(file_path), 1 << 16) as stream:
        while stream.peek(1):
            head = _read_header(stream, MAX_HEADER_BYTES)
            fields = _fields(head)
            if (
                not head.startswith(b"WARC/")
                or not {b"warc-record-id", b"content-length"} <= fields.keys()
            ):
                raise ValueError(
                    f"{path} has no record header where one should start: {head[:80]!r}"
                )
            record_id, remaining = fields[b"warc-record-id"].decode(), int(
                fields[b"content-length"]
            )
            if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
                http_header = _read_header(stream, min(remaining, MAX_HEADER_BYTES))
                head, remaining = head + http_header, remaining - len(http_header)

            hasher, payload_bytes = hashlib.sha1(), remaining
            for chunk_no in itertools.count():
                data = stream.read(min(remaining, chunk_bytes))
                remaining -= len(data)
                if (
                    len(data) < chunk_bytes
                    if remaining
                    else stream.read(len(_RECORD_END)) != _RECORD_END
                ):
                    raise ValueError(
                        f"record {record_id} of {path} does not end where its header says"
                    )
                hasher.update(data)
                running_digest = base64.b32encode(hasher.digest()).decode()
                yield Chunk(
                    path,
                    record_id,
                    chunk_no,
                    head,
                    data,
                    payload_bytes - remaining,
                    running_digest,
                    not remaining,
                )
                if not remaining:
                    break


def _compress_record(
    rows: Iterator[tuple[str, int, bytes, bytes]], gzip_level: int
) -> Iterator[bytes]:
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    remaining = 0
    for expected_no, (record_id, chunk_no, head, data) in enumerate(rows):
        if chunk_no != expected_no:
            raise ValueError(
                f"record {record_id} has chunk {chunk_no} in the place of chunk {expected_no}"
            )
        if chunk_no == 0:
            warc_header, _, http_header = head.partition(_RECORD_END)
            remaining = int(_fields(warc_header)[b"content-length"]) - len(http_header)
            yield compressor.compress(head)
        remaining -= len(data or b"")
        yield compressor.compress(data or b"")
    if remaining:
        raise ValueError(
            f"the chunks of record {record_id} do not add up to the length in its header"
        )
    yield compressor.compress(_RECORD_END) + compressor.flush()


def _read_header(stream: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.rstrip() for name, value in _HEADER_FIELD.findall(header)
    }
