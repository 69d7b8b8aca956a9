"""Streaming source for batches saved by a queue consumer, with one JSON envelope per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform, xxhash64

from groundswell.sources.storage import to_stream_path
from groundswell.sources.tables import MAX_FILES_PER_BATCH, file_stream

_ENVELOPE_SCHEMA = "Records ARRAY<STRUCT<kinesis: STRUCT<partitionKey: STRING, sequenceNumber: STRING, data: STRING>>>"


def stream_envelopes(
    spark: SparkSession, folder: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream envelopes from a folder and map them to the deliveries schema.

    ``received_at`` is the file's modification time, and ``delivery_id`` is a hash of its name.
    Malformed JSON fails the stream instead of being treated as an empty delivery.
    """

    def rename_fields(record: Column) -> Column:
        kinesis = record.kinesis
        fields = kinesis.partitionKey.alias(
            "message_key"
        ), kinesis.sequenceNumber.alias("sequence_number")
        return struct(struct(*fields, kinesis.data.alias("data")).alias("kinesis"))

    reader = file_stream(spark, _ENVELOPE_SCHEMA, max_files)
    return reader.json(
        to_stream_path(spark, folder), multiLine=True, mode="FAILFAST"
    ).select(
        xxhash64("_metadata.file_name").alias("delivery_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        transform("Records", rename_fields).alias("records"),
    )
