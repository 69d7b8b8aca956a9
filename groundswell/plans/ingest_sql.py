"""Reference SQL for the ingestion queries."""

from groundswell.plans import shared_sql as sql

_TEXT_COLUMNS = ("subreddit", "body", "created_utc", "score", "author", "comment_id")

SPLIT_HISTORY_LIVE = f"""
WITH {sql.HISTORY_SPLIT_CTE}
SELECT row_no, portion, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}
FROM portions
"""

SPLIT_SUMMARY = f"""
WITH {sql.HISTORY_SPLIT_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (portion = 'history') AS history_rows,
       count(*) FILTER (portion = 'live') AS live_rows,
       max(row_no) FILTER (portion = 'history') AS last_history_row_no,
       min(row_no) FILTER (portion = 'live') AS first_live_row_no
FROM portions
"""

SKIPPED_COMMENTS = f"""
WITH {sql.SENT_EVENTS_CTE}
SELECT row_no, subreddit, bad_field, if(bad_field = 'score', score, created_utc) AS bad_value
FROM checked WHERE bad_field IS NOT NULL
"""

INGEST_SUMMARY = f"""
WITH {sql.SENT_EVENTS_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (bad_field IS NULL) AS sent,
       count(bad_field) AS skipped,
       count(*) FILTER (bad_field IS NULL AND coalesce(subreddit, '') = '') AS defaulted_subreddits,
       count(*) FILTER (bad_field IS NULL AND length(body) > 500) AS clipped_bodies
FROM checked
"""

FIRST_SENT_EVENTS = f"""
WITH {sql.SENT_EVENTS_CTE}
SELECT row_number() OVER (ORDER BY row_no) AS send_no, * EXCLUDE (read_at)
FROM sent QUALIFY send_no <= 500
"""

PUBLISH_COMMENT_STREAM = f"""
WITH {sql.SENT_EVENTS_CTE}
SELECT row_no, coalesce(nullif(left(subreddit, 256), ''), 'default') AS message_key,
       subreddit, body, created_utc, score, author,
       replace(strftime(make_timestamp(epoch_us(read_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || '+00:00' AS ingested_at,
       {sql.epoch("read_at")} AS ingested_epoch
FROM sent
"""

KEY_SPELLING_AUDIT = f"""
WITH spellings AS (
    SELECT coalesce(subreddit, '') AS raw_subreddit, {sql.normalize_subreddit("subreddit")} AS live_subreddit,
           count(*) AS comments
    FROM raw_comments GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM raw_comments WHERE subreddit = live_subreddit AND subreddit <> '')
          AS clean_comments
FROM spellings WHERE raw_subreddit <> live_subreddit
"""

COMMENT_FIELD_QUALITY = " UNION ALL ".join(f"""
SELECT '{name}' AS field_name, count(*) AS total_rows,
       count(*) FILTER (coalesce({name}, '') = '') AS missing_rows,
       count(*) FILTER (regexp_matches({name}, '^[{sql.WHITE_SPACE}]|[{sql.WHITE_SPACE}]$'))
           AS padded_rows,
       coalesce(max(length({name})), 0) AS max_length,
       CASE WHEN '{name}' IN ('created_utc', 'score')
            THEN count(*) FILTER ({name} <> '' AND NOT regexp_full_match({name}, '-?[0-9]+'))
       END AS non_integer_rows
FROM raw_comments
""" for name in ("subreddit", "body", "created_utc", "score", "author"))

DUPLICATE_UPLOADS = """
SELECT sha256(content) AS sha256, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
       count(*) AS uploads, octet_length(content) AS bytes
FROM comment_files GROUP BY content HAVING uploads > 1
"""
