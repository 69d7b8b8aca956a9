"""Schema definitions for the tables and documents that the jobs exchange."""

COMMENT_FIELDS = ("subreddit", "body", "created_utc", "score", "author")
EVENT_FIELDS = (*COMMENT_FIELDS, "ingested_at", "ingested_epoch")

# Composite key that identifies one subreddit in one window.
WINDOW_KEY = ("subreddit", "window_start")

RAW_COMMENTS = (
    "row_no BIGINT, read_at TIMESTAMP, subreddit STRING, body STRING, created_utc STRING,"
    " score STRING, author STRING, comment_id STRING"
)

UPLOADS = "file_id BIGINT, file_name STRING, content BINARY"

EVENT = (
    "subreddit STRING, body STRING, created_utc BIGINT, score BIGINT, author STRING,"
    " ingested_at STRING, ingested_epoch BIGINT"
)

LIVE_EVENTS = f"seq_no BIGINT, arrived_at TIMESTAMP, {EVENT}"

MESSAGES = "key STRING, value BINARY, timestamp TIMESTAMP"

DELIVERIES = (
    "delivery_id BIGINT, received_at TIMESTAMP, records ARRAY<STRUCT<kinesis:"
    " STRUCT<message_key: STRING, sequence_number: STRING, data: STRING>>>"
)

BASELINE = (
    "subreddit STRING, total_comments BIGINT, earliest_ts BIGINT, latest_ts BIGINT,"
    " hours_covered DOUBLE, avg_comments_per_hour DOUBLE"
)

COUNTERS = (
    "subreddit STRING, window_start BIGINT, comment_count BIGINT, expiry_time BIGINT"
)

RESULT_FIELDS = (
    "subreddit",
    "current_5min",
    "current_per_hour",
    "baseline_per_hour",
    "ratio",
    "status",
)

SNAPSHOT = (
    "generated_at STRING, historical_subreddits BIGINT, live_subreddits BIGINT,"
    " trending_count BIGINT, threshold DOUBLE, results ARRAY<STRUCT<subreddit: STRING,"
    " current_5min: BIGINT, current_per_hour: DOUBLE, baseline_per_hour: DOUBLE, ratio: DOUBLE,"
    " status: STRING>>"
)
