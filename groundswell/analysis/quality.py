"""Data quality checks to run on an export before it feeds a baseline or a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)

from groundswell.functions.numbers import is_integer_text
from groundswell.functions.text import clean_subreddit, is_missing, is_padded
from groundswell.operators.events import NUMBER_FIELDS
from groundswell.schemas import COMMENT_FIELDS


def find_spelling_mismatches(comments: DataFrame) -> DataFrame:
    """Find subreddit names that the producer normalizes but the batch layer leaves unchanged.

    History stored under such a name never joins to a live count. ``clean_comments`` is the number of
    historical comments that do match the normalized name.
    """
    raw_subreddit = coalesce("subreddit", lit("")).alias("raw_subreddit")
    name_counts = comments.groupBy(raw_subreddit).agg(count("*").alias("comments"))
    matched_count = when(col("live_subreddit") != "", col("clean_comments"))
    return (
        name_counts.withColumn("live_subreddit", clean_subreddit(col("raw_subreddit")))
        .filter(col("live_subreddit") != col("raw_subreddit"))
        .join(
            name_counts.toDF("live_subreddit", "clean_comments"),
            "live_subreddit",
            "left",
        )
        .withColumn("clean_comments", zeroifnull(matched_count))
        .select("raw_subreddit", "live_subreddit", "comments", "clean_comments")
    )


def profile_fields(comments: DataFrame) -> DataFrame:
    """Return one row per comment field with its maximum length and missing, padded and non-integer counts."""

    def profile_field(name: str) -> Column:
        value = col(name)
        non_integer_count = count_if(~is_missing(value) & ~is_integer_text(value))
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("total_rows"),
            count_if(is_missing(value)).alias("missing_rows"),
            count_if(is_padded(value)).alias("padded_rows"),
            zeroifnull(F.max(length(value))).cast("long").alias("max_length"),
            (non_integer_count if name in NUMBER_FIELDS else lit(None))
            .cast("long")
            .alias("non_integer_rows"),
        )

    profiles = comments.agg(
        array(*map(profile_field, COMMENT_FIELDS)).alias("profiles")
    )
    return profiles.select(inline("profiles"))


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads with identical content, which would be counted more than once in a baseline."""
    uploads_by_hash = uploads.groupBy(sha2("content", 256).alias("sha256")).agg(
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
        count("*").alias("uploads"),
        F.max(octet_length("content")).cast("long").alias("bytes"),
    )
    return uploads_by_hash.filter(col("uploads") > 1)
