"""Reference SQL for the final output of the streaming queries, computed over the full event log."""

from groundswell.plans import shared_sql as sql

_IS_FIRST_HALF = """2 * epoch_us(arrived_at)
    <= (SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM live_events)"""

STREAM_WINDOW_COUNTS = f"""
WITH {sql.WINDOW_COUNTS_CTE}
SELECT subreddit, window_start, count(*) FILTER ({_IS_FIRST_HALF}) AS count_at_stop,
       count(*) AS comment_count
FROM counted GROUP BY subreddit, window_start
"""

STREAM_COUNTER_RETENTION = f"""
WITH {sql.WINDOW_COUNTS_CTE}, gaps AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY subreddit, window_start ORDER BY arrival) AS gap
    FROM counted
), lives AS (
    SELECT *, max(arrival) FILTER (gap IS NULL OR gap >= 3600)
              OVER (PARTITION BY subreddit, window_start) AS started
    FROM gaps
)
SELECT subreddit, window_start, count(*) AS comment_count, max(arrival) + 3600 AS expiry_time
FROM lives WHERE arrival >= started GROUP BY subreddit, window_start
HAVING expiry_time > (SELECT {sql.epoch("max(arrived_at)")} FROM live_events)
"""

STREAM_DEDUP_COUNTS = f"""
WITH {sql.WINDOW_COUNTS_CTE}
SELECT subreddit, window_start, count(*) AS comment_count
FROM (SELECT DISTINCT * EXCLUDE (seq_no, arrived_at, arrival) FROM counted) GROUP BY ALL
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {sql.WINDOW_COUNTS_CTE}, gaps AS (
    SELECT subreddit, ingested_epoch, ingested_epoch::HUGEINT
           - lag(ingested_epoch) OVER (PARTITION BY subreddit ORDER BY ingested_epoch) AS gap
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY subreddit ORDER BY ingested_epoch) AS n
    FROM gaps
)
SELECT subreddit, min(ingested_epoch) AS first_epoch, max(ingested_epoch) AS last_epoch,
       count(*) AS comment_count
FROM numbered GROUP BY subreddit, n
"""

STREAM_EVENT_ARCHIVE = f"""
WITH filed AS (
    SELECT DISTINCT *, make_timestamp(1000000 * if(ingested_epoch BETWEEN 0 AND 253402300799,
                                                   ingested_epoch, {sql.epoch("arrived_at")})) AS moment
    FROM live_events
)
SELECT seq_no, moment::DATE AS event_date, hour(moment)::INTEGER AS event_hour,
       * EXCLUDE (seq_no, arrived_at, moment)
FROM filed
"""

BASELINE_FROM_ARCHIVE = sql.baseline_query(
    "(SELECT DISTINCT seq_no, subreddit, nullif(created_utc, 0)::VARCHAR AS created_utc FROM live_events)"
)

STREAM_TREND_SCORES = f"""
WITH {sql.SCORED_WINDOWS_CTE}
SELECT subreddit, window_start, comment_count AS current_5min,
       comment_count::DOUBLE * 12 AS current_per_hour, avg_comments_per_hour AS baseline_per_hour,
       ratio, {sql.status()} AS status
FROM scored
"""

STREAM_SLIDING_TRENDS = f"""
WITH {sql.WINDOW_COUNTS_CTE}, {sql.SUPPORTED_BASELINE_CTE}, slid AS (
    SELECT subreddit, {sql.floor_to("ingested_epoch", 60)} - age AS window_start,
           count(*) AS comment_count
    FROM (SELECT subreddit, ingested_epoch, unnest(range(0, 300, 60)) AS age FROM counted) GROUP BY ALL
)
SELECT slid.*, {sql.ratio("comment_count * 12")} AS ratio
FROM slid JOIN supported USING (subreddit) WHERE ratio >= 2
"""

STREAM_TREND_ALERTS = f"""
WITH {sql.WINDOW_COUNTS_CTE}, {sql.SUPPORTED_BASELINE_CTE}, running AS (
    SELECT *, row_number() OVER (PARTITION BY subreddit, window_start ORDER BY seq_no) AS n
    FROM counted JOIN supported USING (subreddit)
)
SELECT subreddit, window_start, seq_no AS alert_seq_no,
       make_timestamp(epoch_us(arrived_at)) AS alerted_at,
       n AS count_at_alert, {sql.ratio("n * 12")} AS ratio_at_alert
FROM running WHERE ratio_at_alert >= 2 AND {sql.ratio("(n - 1) * 12")} < 2
"""

STREAM_BASELINE_SWAP = f"""
WITH {sql.WINDOW_COUNTS_CTE}, {sql.HISTORY_SPLIT_CTE}, rates AS (
    SELECT subreddit, 1 AS baseline_version, avg_comments_per_hour FROM ({sql.baseline_query("history")})
    UNION ALL
    SELECT subreddit, 2, avg_comments_per_hour FROM stored_baseline
), met AS (
    SELECT subreddit, window_start, count(*) AS comment_count,
           max(if({_IS_FIRST_HALF}, 1, 2))::BIGINT AS baseline_version
    FROM counted GROUP BY subreddit, window_start
)
SELECT met.*, avg_comments_per_hour AS baseline_per_hour, {sql.ratio("comment_count * 12")} AS ratio
FROM met LEFT JOIN rates USING (subreddit, baseline_version)
"""
