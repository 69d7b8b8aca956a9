"""The wire format: serialise events as keyed JSON messages and unpack queue delivery envelopes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    timestamp_seconds,
    to_json,
    try_to_binary,
    when,
)

from groundswell import schemas
from groundswell.functions.text import is_missing, message_key
from groundswell.operators.payloads import validate_payloads
from groundswell.settings import WINDOW_SECONDS


def to_messages(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialise events to ``key``, UTF-8 JSON ``value`` and ``timestamp``, preceded by the ``keep`` columns."""
    payload = to_json(struct(*schemas.EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        *keep,
        message_key(col("subreddit")).alias("key"),
        payload.cast("binary").alias("value"),
        timestamp_seconds("ingested_epoch").alias("timestamp"),
    )


def from_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialise :func:`to_messages` output into the ``keep`` columns, ``message_key`` and all seven event fields."""
    decoded = messages.withColumn(
        "_event", from_json(col("value").cast("string"), schemas.EVENT)
    )
    return decoded.select(*keep, col("key").alias("message_key"), "_event.*")


def explode_deliveries(deliveries: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``records`` into one row per element, with its 0-based position in ``record_no``.

    With ``keep_empty``, an empty delivery produces one row with a null ``record_no``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = deliveries.select(
        "delivery_id", "received_at", explode("records").alias("at", "item")
    )
    record_no = col("at").cast("long").alias("record_no")
    return exploded.select("delivery_id", "received_at", record_no, "item.kinesis.*")


def validate_deliveries(
    deliveries: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Base64-decode each delivered message and validate it with :func:`validate_payloads`.

    Two additional rejection reasons take precedence: ``no_data`` and ``bad_base64``.
    """
    data, decoded = col("data"), col("_decoded")
    # Spark's decoder accepts whitespace and missing padding, so compare lengths to detect them.
    padding = when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
    is_base64 = (octet_length(data) / 4).eqNullSafe(
        (octet_length(decoded) + padding) / 3
    )
    decode_error = when(is_missing(data), "no_data").when(~is_base64, "bad_base64")
    messages = (
        explode_deliveries(deliveries, keep_empty)
        .withColumn("_decoded", try_to_binary(data, lit("base64")))
        .withColumn("_fault", decode_error)
    )
    validated = validate_payloads(messages, decoded, col("received_at"), window_seconds)
    return validated.withColumn("reason", coalesce("_fault", "reason")).drop(
        "_decoded", "_fault"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the columns needed to debug them."""
    failed = validated.filter(col("reason").isNotNull())
    return failed.select("delivery_id", "record_no", "reason", "data")


def summarise_deliveries(validated: DataFrame) -> DataFrame:
    """Count the total, processed and failed messages per delivery."""
    message_count = count("record_no")
    valid_count = count_if(col("reason").isNull())
    return validated.groupBy("delivery_id").agg(
        message_count.alias("messages"),
        valid_count.alias("processed"),
        valid_count.alias("comments_counted"),
        (message_count - valid_count).alias("failed"),
    )
