"""Strictly validate message payloads and decode the fields needed for counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    unix_seconds,
    when,
)

from groundswell.functions.clock import floor_to
from groundswell.functions.strict_json import parse_strict_json
from groundswell.functions.text import is_missing
from groundswell.settings import UNKNOWN, WINDOW_SECONDS

# Spark's JSON parser stops after the first value and would accept `{} junk`. To detect trailing data,
# each payload is wrapped as the first item of a two-item array that must end with a sentinel.
_PAYLOAD_PREFIX = '{"~items":['
_PAYLOAD_SUFFIX = ',{"~end":true}]}'

# Only a payload that contains a literal or escaped tilde could spoof the wrapper's keys.
_TILDE_ENCODINGS = ("~", r"\u007e", r"\u007E")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def validate_payloads(
    messages: DataFrame,
    payload: Column,
    received_at: Column,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Decode each message's subreddit and time, or record why it failed validation.

    ``reason`` is null for a valid message, and otherwise ``bad_json`` (not exactly one UTF-8 JSON
    object), ``bad_time`` (``ingested_epoch`` is not a 64-bit number) or ``bad_key`` (``subreddit`` is
    empty or not a string). Only absent fields are defaulted, to ``unknown`` or to ``received_at``.
    Valid messages gain ``subreddit``, ``event_epoch``, ``window_start``, ``key_defaulted`` and ``time_defaulted``.
    """
    subreddit = when(col("key_defaulted"), UNKNOWN).otherwise(col("_found.key"))
    epoch = when(col("time_defaulted"), unix_seconds(received_at)).otherwise(
        col("_found.time")
    )
    reason = (
        when(~col("_found.is_object"), "bad_json")
        .when(col("window_start").isNull(), "bad_time")
        .when(is_missing(col("subreddit")), "bad_key")
    )
    result = struct(
        "subreddit",
        "event_epoch",
        "window_start",
        "key_defaulted",
        "time_defaulted",
        "reason",
    )
    return (
        _parse_payload_fields(messages, payload)
        .withColumns(
            {
                "key_defaulted": ~col("_found.has_key"),
                "time_defaulted": ~col("_found.has_time"),
            }
        )
        .withColumns({"subreddit": subreddit, "event_epoch": epoch})
        .withColumn("window_start", floor_to(col("event_epoch"), window_seconds))
        .withColumn("reason", reason)
        # The generator blocks predicate pushdown. Without it, each filter would parse the JSON again.
        .select(*messages.columns, inline(array(result)))
    )


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.filter(col("reason").isNull())


def _parse_payload_fields(messages: DataFrame, payload: Column) -> DataFrame:
    """Add ``_found``, a struct of parsed fields in the format returned by :func:`parse_strict_json`.

    Spark's native parser handles typical payloads. Its failures do not distinguish bad syntax from duplicate
    keys within a field or its own size limits, so only unresolved payloads fall back to the strict parser.
    """
    text = try_validate_utf8(payload.cast("string"))
    has_tilde = greatest(*(text.contains(tilde) for tilde in _TILDE_ENCODINGS))
    wrapped = when(~has_tilde, concat(lit(_PAYLOAD_PREFIX), text, lit(_PAYLOAD_SUFFIX)))
    # VARIANT distinguishes a null value from an absent field, and 12 from "12".
    item_schema = "STRUCT<subreddit: VARIANT, ingested_epoch: VARIANT, `~end`: BOOLEAN>"
    return (
        messages.withColumn(
            "_frame",
            from_json(
                wrapped,
                f"`~items` ARRAY<{item_schema}>, unreadable STRING",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn(
            "_found", explode_outer(array(_natively_parsed_fields(col("_frame"))))
        )
        .withColumn(
            "_unsettled",
            when(isnull("_found"), coalesce(payload.cast("binary"), lit(b""))),
        )
        .withColumn("_found", coalesce("_found", parse_strict_json(col("_unsettled"))))
    )


def _natively_parsed_fields(wrapper: Column) -> Column:
    items = wrapper["~items"]
    fields = get(items, 0)
    sentinel = get(items, 1)["~end"]
    is_object = (
        wrapper.unreadable.isNull()
        & (array_size(items) == 2)
        & fields.isNotNull()
        & sentinel
    )

    key = fields.subreddit
    time = fields.ingested_epoch
    time_type = schema_of_variant(time)
    # Casting truncates negative decimals toward zero, and a double has already lost precision.
    is_unsafe_cast = (time_type == "DOUBLE") | time_type.startswith("DECIMAL") & (
        time.try_cast("double") < 0
    )
    parsed = struct(
        lit(True).alias("is_object"),
        key.isNotNull().alias("has_key"),
        when(schema_of_variant(key) == "STRING", key.try_cast("string")).alias("key"),
        time.isNotNull().alias("has_time"),
        when(
            (time_type == "BIGINT") | time_type.startswith("DECIMAL"),
            time.try_cast("long"),
        ).alias("time"),
    )
    return when(is_object & ~is_unsafe_cast.eqNullSafe(True), parsed)
