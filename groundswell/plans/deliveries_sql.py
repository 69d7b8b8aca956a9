"""Reference SQL for the delivery queries."""

from groundswell.plans import shared_sql as sql

_DELIVERY_RECORDS_CTE = f"""elements AS (
    SELECT delivery_id, {sql.epoch("received_at")} AS received, record_no,
           item.kinesis.message_key, item.kinesis.sequence_number, item.kinesis.data
    FROM (SELECT *, unnest(records) AS item, generate_subscripts(records, 1) - 1 AS record_no
          FROM deliveries)
)"""


def _extract_last_json_field(name: str) -> str:
    return f"json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), '{name}')]"


_MESSAGES_CTE = f"""{_DELIVERY_RECORDS_CTE}, texts AS (
    SELECT *, length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]+=?=?') AS is_base64,
           try(decode(from_base64(data))) AS text
    FROM elements
), documents AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS document FROM texts
), fields AS (
    SELECT *, NOT list_contains(json_keys(document), 'subreddit') AS key_defaulted,
           NOT list_contains(json_keys(document), 'ingested_epoch') AS time_defaulted,
           {_extract_last_json_field("subreddit")} AS key_value, {_extract_last_json_field("ingested_epoch")} AS time_value
    FROM documents
), messages AS (
    SELECT *,
           CASE WHEN key_defaulted THEN 'unknown'
                WHEN json_type(key_value) = 'VARCHAR' THEN key_value ->> '$' END AS subreddit,
           CASE WHEN time_defaulted THEN received
                WHEN json_type(time_value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(time_value AS BIGINT)
                WHEN json_type(time_value) = 'DOUBLE'
                    THEN TRY_CAST(floor(TRY_CAST(time_value AS DOUBLE)) AS BIGINT) END AS event_epoch,
           CASE WHEN coalesce(data, '') = '' THEN 'no_data'
                WHEN NOT is_base64 THEN 'bad_base64'
                WHEN document IS NULL THEN 'bad_json'
                WHEN event_epoch IS NULL THEN 'bad_time'
                WHEN coalesce(subreddit, '') = '' THEN 'bad_key' END AS reason
    FROM fields
), valid AS (
    SELECT *, {sql.floor_to("event_epoch", 300)} AS window_start FROM messages WHERE reason IS NULL
), increments AS (
    SELECT subreddit, window_start, count(*) AS comment_count, max(received) + 3600 AS expiry_time
    FROM valid GROUP BY ALL
)"""

DECODE_DELIVERIES = f"""
WITH {_MESSAGES_CTE}
SELECT delivery_id, record_no, subreddit, event_epoch, window_start, key_defaulted, time_defaulted
FROM valid
"""

REJECTED_MESSAGES = f"""
WITH {_MESSAGES_CTE} SELECT delivery_id, record_no, reason, data FROM messages WHERE reason IS NOT NULL
"""

DELIVERY_SUMMARY = f"""
WITH {_MESSAGES_CTE}, successes AS (SELECT delivery_id, count(*) AS n FROM valid GROUP BY ALL)
SELECT delivery_id, coalesce(len(records), 0) AS messages, coalesce(n, 0) AS processed,
       processed AS comments_counted, messages - processed AS failed
FROM deliveries LEFT JOIN successes USING (delivery_id)
"""

DELIVERY_HEALTH = f"""
WITH {_MESSAGES_CTE}, batches AS (
    SELECT {sql.floor_to(sql.epoch("received_at"), 300)} AS received_window, count(*) AS deliveries,
           coalesce(sum(len(records)), 0)::BIGINT AS messages
    FROM deliveries GROUP BY ALL
)
SELECT batches.*, batches.messages - count(window_start) AS failed,
       count(*) FILTER (key_defaulted OR time_defaulted) AS defaulted,
       count(*) FILTER (window_start < received_window) AS late,
       count(*) FILTER (window_start > received_window) AS early
FROM batches LEFT JOIN valid ON {sql.floor_to("received", 300)} = received_window
GROUP BY received_window, batches.deliveries, batches.messages
"""

COUNT_DELIVERIES_STREAM = f"WITH {_MESSAGES_CTE} SELECT * FROM increments"

UPSERT_COUNTER_STORE = f"""
WITH {_MESSAGES_CTE}
SELECT subreddit, window_start,
       coalesce(s.comment_count, 0) + coalesce(i.comment_count, 0) AS comment_count,
       coalesce(i.expiry_time, s.expiry_time) AS expiry_time,
       CASE WHEN i.comment_count IS NULL THEN 'unchanged'
            WHEN s.comment_count IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM window_counters s FULL JOIN increments i USING (subreddit, window_start)
"""

MESSAGE_KEY_LOAD = f"""
WITH {_DELIVERY_RECORDS_CTE}, minutes AS (
    SELECT message_key, {sql.floor_to("received", 60)} AS minute_start, count(*) AS n,
           sum(coalesce(length(data), 0)) AS chars
    FROM elements WHERE message_key IS NOT NULL GROUP BY ALL
)
SELECT message_key, sum(n)::BIGINT AS messages, sum(n) / (SELECT sum(n) FROM minutes) AS share,
       sum(chars)::BIGINT AS data_chars, max(n) AS peak_per_minute,
       first(minute_start ORDER BY n DESC, minute_start) AS peak_minute
FROM minutes GROUP BY message_key
"""

REDELIVERY_OVERCOUNT = f"""
WITH {_MESSAGES_CTE}, marked AS (
    SELECT subreddit, window_start, sequence_number IS NOT NULL AND
           row_number() OVER (PARTITION BY sequence_number ORDER BY delivery_id, record_no) > 1 AS again
    FROM valid
)
SELECT subreddit, window_start, count(*) AS counted, count(*) FILTER (again) AS redelivered,
       counted - redelivered AS true_count
FROM marked GROUP BY subreddit, window_start HAVING redelivered > 0
"""
