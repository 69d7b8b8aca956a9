"""Tests for reading and writing WARC files. All pages and archives are synthetic; some are deliberately corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from groundswell.llm import warc, warc_files
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows

LONG_TEXT = "é<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5000
PAGES = [
    *(
        (5, "http://a/", "same"),
        (3, "http://b/ \r\nWARC-Type: x", "same"),
        (3, "http://b/ \r\nWARC-Type: x", "same"),
    ),
    *(
        (None, None, "same"),
        (8, "", None),
        (9, "http://é/", ""),
        (1, "http://c/", LONG_TEXT),
        (2, "http://d/", LONG_TEXT),
    ),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    return table(
        spark, "pages", [dict(zip(("page_id", "url", "html"), page)) for page in PAGES]
    )


@pytest.mark.parametrize(
    ("min_revisit_bytes", "refers_to"),
    [(0, [3, None, 3, 3, None, 8, None, 1]), (5, [*[None] * 7, 1])],
)
def test_round_trip_preserves_pages(pages, tmp_path, min_revisit_bytes, refers_to):
    chunks = warc.build_page_records(pages, min_revisit_bytes, chunk_bytes=999)
    archives = warc_files.write_archives(
        chunks, f"{tmp_path}/an archive", in_order=True, archive_bytes=500
    )
    index = warc.build_record_index(
        warc_files.read_archives(archives, chunk_bytes=777)
    ).collect()

    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert_same_rows(
        [
            (
                row.page_id,
                row.payload_bytes,
                row.payload_digest,
                row.record_type,
                row.refers_to,
            )
            for row in index
        ],
        [
            (
                page[0],
                len(payload),
                digest(payload),
                "revisit" if target else "response",
                target,
            )
            for page, payload, target in zip(PAGES, payloads, refers_to)
        ],
    )
    assert len({row.record_id for row in index}) == len(PAGES)
    assert {"about:blank", "", "http://b/%20%0D%0AWARC-Type:%20x"} <= {
        row.url for row in index
    }
    warc_content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(tmp_path, "an archive").iterdir()
    )
    assert (
        warc_content.startswith(b"WARC/1.1\r\n")
        and warc_content.count(LONG_TEXT.encode()) == 1
    )
    assert (
        warc_content.count(f"WARC-Payload-Digest: sha1:{digest(b'same')}\r\n".encode())
        == 4
    )


def test_records_for_heavily_duplicated_row_span_multiple_partitions(spark):
    pages = spark.range(40_000).selectExpr(
        "7L AS page_id", "'http://a/' AS url", "'same' AS html"
    )
    records = (
        warc.build_page_records(pages)
        .select("record_id", spark_partition_id().alias("task"))
        .toArrow()
    )
    assert len(records) == len(records["record_id"].unique()) == 40_000
    assert len(records["task"].unique()) > 1


def test_write_archives_accepts_unordered_chunks_and_fails_on_missing_chunks(
    pages, tmp_path
):
    chunks = warc.build_page_records(
        pages.filter("page_id = 1"), chunk_bytes=50_000
    ).repartition(3)
    actual = warc_files.read_archives(
        warc_files.write_archives(chunks, f"{tmp_path}/whole"), chunk_bytes=50_000
    )
    assert_same_rows(actual.select(*chunks.columns), chunks)
    with pytest.raises(PythonException, match="do not add up"):
        warc_files.write_archives(chunks.filter(col("chunk_no") < 2), f"{tmp_path}/cut")
    with pytest.raises(FileExistsError):
        warc_files.write_archives(chunks, f"{tmp_path}/whole")


def test_streams_oversized_record_with_running_digests(tmp_path):
    payload = bytes(range(256)) * (1 << 17)
    path = tmp_path / "large.warc.gz"
    path.write_bytes(gzip.compress(record(payload), 1))
    tracemalloc.start()
    chunk_metadata = [
        (chunk.payload_bytes, chunk.payload_digest, chunk.is_last)
        for chunk in warc_files.read_archive(str(path))
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(chunk_metadata) == 32 and peak < len(payload) / 4
    assert [chunk_metadata[1], chunk_metadata[-1]] == [
        (2 << 20, digest(payload[: 2 << 20]), False),
        (32 << 20, digest(payload), True),
    ]


@pytest.mark.parametrize(
    "content",
    [record(b"0123456789")[:end] for end in (-1, -9, 30)] + [record(b"") + b"junk"],
)
def test_corrupt_archive_raises_value_error(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError):
        list(warc_files.read_archive(f"{tmp_path}/damaged.warc", chunk_bytes=4))
