"""Convert web pages to WARC records with deduplicated payloads. See ``warc_files`` for the chunk table schema."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from groundswell.llm.corpus import evaluate_once, settle, encode_utf8
from groundswell.llm.warc_files import CHUNK_BYTES, header_field
from groundswell.operators.ordering import top_n_per_group

PAGE_ID_FIELD = "Page-ID"
DEFAULT_URL = "about:blank"

# Records for a heavily duplicated row are generated in batches of this size, so they can be spread across tasks.
_DUPLICATES_PER_BATCH = 4096
_RECORDS_PER_TASK = 1 << 18

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, returned as ordered chunks.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest page id gets a response record
    and the rest get revisit records. Null html becomes an empty payload, a null url becomes ``about:blank``,
    and null ids sort last. Line breaks, tabs and spaces in urls are percent-encoded. Duplicate rows each get
    a record, and extra columns are ignored. A task shuffles each payload once, however many copies it reads.
    """
    payload = encode_utf8("html")
    hashed_pages = pages.select(
        struct(
            isnull("page_id").alias("unnamed"), "page_id", _target_uri().alias("url")
        ).alias("page"),
        _record_id(payload).alias("first_id"),
        octet_length(payload).alias("size"),
        sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    canonical_records = top_n_per_group(
        hashed_pages, ["first_id"], [col("page")], 1, "place"
    ).select(
        col("first_id").alias("record_id"),
        "page",
        "sha1",
        lit(None).cast("string").alias("refers_to"),
        "payload",
    )
    records = canonical_records.unionByName(
        _build_duplicate_records(hashed_pages, min_revisit_bytes)
    )

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(
            lit(1), greatest(octet_length(data), lit(1)), lit(chunk_bytes)
        )
        return transform(starts, lambda start: substring(data, start, lit(chunk_bytes)))

    chunks = evaluate_once(col("payload"), split_into_chunks)
    with_headers = records.select(
        "record_id",
        _build_record_headers(captured_at or datetime.now(UTC)).alias("head"),
        chunks.alias("pieces"),
    )
    return with_headers.select(
        "record_id", "head", posexplode("pieces").alias("chunk_no", "data")
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Index chunks read from archives: one row per record, with its computed payload length and digest.

    A revisit inherits the length and digest of the response it references, and gets that response's page id
    as ``refers_to``. All three are null if the response is not in the table.
    """
    records = settle(
        chunks.filter("is_last").select(
            "archive",
            "record_id",
            header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To").alias("refers_to_record"),
            "payload_bytes",
            "payload_digest",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    targets = originals.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to_record", "refers_to", *payload_cols
    )
    revisits = (
        records.filter(is_revisit)
        .drop(*payload_cols)
        .join(targets, "refers_to_record", "left")
    )
    return originals.unionByName(revisits, allowMissingColumns=True)


def _build_duplicate_records(
    hashed_pages: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Build records for all but the first page per payload. Only payloads below ``min_revisit_bytes`` are retained."""
    is_revisit = col("size") >= min_revisit_bytes
    pruned = hashed_pages.withColumn(
        "payload", when(is_revisit, lit(b"")).otherwise(col("payload"))
    )
    row_counts = settle(pruned.groupBy(*pruned.columns).agg(count("*").alias("copies")))
    duplicate_groups = row_counts.groupBy("first_id").agg(
        F.min("page").alias("first_page"), F.sum("copies").alias("pages")
    )
    duplicate_groups = settle(duplicate_groups.filter(col("pages") > 1))
    batches = row_counts.join(duplicate_groups, "first_id").withColumn(
        "first_copy", explode(sequence(lit(1), "copies", lit(_DUPLICATES_PER_BATCH)))
    )
    # Each batch is one small row until it is exploded, so base the partition count on the output record count.
    num_records = duplicate_groups.agg(F.sum("pages")).first()[0] or 1
    parallelism = hashed_pages.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            num_records / _RECORDS_PER_TASK,
            min(num_records / _DUPLICATES_PER_BATCH, parallelism),
        )
    )
    batch_keys = "first_id", "page", "first_copy"
    repartitioned = batches.repartition(
        num_partitions, *batch_keys
    ).sortWithinPartitions(*batch_keys)
    last_copy = least("copies", col("first_copy") + _DUPLICATES_PER_BATCH - 1)
    copies = repartitioned.withColumn(
        "copy", explode(sequence("first_copy", last_copy))
    )
    return copies.filter((col("page") != col("first_page")) | (col("copy") > 1)).select(
        _record_id(to_json(struct("first_id", "page", "copy"))).alias("record_id"),
        "page",
        "sha1",
        when(is_revisit, col("first_id")).alias("refers_to"),
        "payload",
    )


def _build_record_headers(captured_at: datetime) -> Column:
    is_revisit = isnotnull("refers_to")
    payload_bytes = octet_length("payload")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": when(~is_revisit, payload_bytes),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": col("refers_to"),
        PAGE_ID_FIELD: col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + payload_bytes.cast("long"),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _target_uri() -> Column:
    url = coalesce("url", lit(DEFAULT_URL))
    for char in "\t\n\r ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def _record_id(name: Column) -> Column:
    """Build a name-based UUIDv8, so record ids are deterministic across task retries."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
