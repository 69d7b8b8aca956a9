"""Validate and clean raw comments into the seven-field events used by the live layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    length,
    unix_seconds,
    when,
)

from groundswell.functions.clock import format_iso_timestamp
from groundswell.functions.numbers import (
    is_infinite,
    parse_lenient_double,
    truncate_to_long,
)
from groundswell.functions.text import (
    clean_author,
    clean_subreddit,
    clip_body,
    is_missing,
)
from groundswell.operators.ordering import top_n, with_rank
from groundswell.settings import MAX_BODY_LENGTH

NUMBER_FIELDS = ("created_utc", "score")


def bad_field() -> Column:
    """Return the name of a raw comment's first invalid field, or null if the comment is valid.

    Only infinite values are invalid. Unparseable numeric values just become null.
    """
    return coalesce(*(when(is_infinite(col(name)), name) for name in NUMBER_FIELDS))


def filter_valid_comments(comments: DataFrame) -> DataFrame:
    """Return the raw comments that can be converted to events."""
    return comments.filter(bad_field().isNull())


def filter_invalid_comments(comments: DataFrame) -> DataFrame:
    """Return the invalid raw comments with all their columns, plus ``bad_field`` and ``bad_value``."""
    invalid_comments = comments.withColumn("bad_field", bad_field()).filter(
        col("bad_field").isNotNull()
    )
    values = (when(col("bad_field") == name, col(name)) for name in NUMBER_FIELDS)
    return invalid_comments.withColumn("bad_value", coalesce(*values))


def clean_fields(comments: DataFrame) -> DataFrame:
    """Default, trim, truncate and cast the five comment fields, and add each row's ``bad_field``."""
    numeric_cols = {name: parse_lenient_double(col(name)) for name in NUMBER_FIELDS}
    return comments.withColumns({**numeric_cols, "bad_field": bad_field()}).withColumns(
        {
            "subreddit": clean_subreddit(col("subreddit")),
            "body": clip_body(col("body")),
            "author": clean_author(col("author")),
            **{name: truncate_to_long(col(name)) for name in NUMBER_FIELDS},
        }
    )


def with_send_time(cleaned: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Convert cleaned comments to events by adding ingestion timestamps from ``sent_at`` (default: now).

    Live windows use this time, not the comment's creation time.
    """
    sent_at = current_timestamp() if sent_at is None else sent_at
    timestamp_cols = {
        "ingested_at": format_iso_timestamp(sent_at),
        "ingested_epoch": unix_seconds(sent_at),
    }
    return cleaned.withColumns(timestamp_cols)


def take_first_valid_comments(
    comments: DataFrame, limit: int | None, order_by: str = "row_no"
) -> DataFrame:
    """Return the first ``limit`` valid comments (all if 0 or None), cleaned and numbered in ``send_no``."""
    order = [asc(order_by)]
    valid_comments = filter_valid_comments(comments)
    if not limit:
        return with_rank(clean_fields(valid_comments), order, "send_no")
    # Find the cutoff first to avoid reading the bodies of later rows.
    cutoff = top_n(valid_comments.select(order_by), order, limit, "send_no").agg(
        F.max(order_by)
    )
    selected = valid_comments.filter(col(order_by) <= cutoff.scalar())
    return top_n(clean_fields(selected), order, limit, "send_no")


def summarise_ingest(comments: DataFrame) -> DataFrame:
    """Return one row counting total, sent and skipped comments, defaulted subreddits and truncated bodies."""
    is_sent = col("_sent")
    return comments.withColumn("_sent", bad_field().isNull()).agg(
        count("*").alias("total_rows"),
        count_if(is_sent).alias("sent"),
        count_if(~is_sent).alias("skipped"),
        count_if(is_sent & is_missing(col("subreddit"))).alias("defaulted_subreddits"),
        count_if(is_sent & (length("body") > MAX_BODY_LENGTH)).alias("clipped_bodies"),
    )
