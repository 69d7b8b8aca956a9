"""Reference SQL for the activity queries."""

from groundswell.plans import shared_sql as sql

WINDOW_COUNTS_AS_OF = f"""
WITH {sql.WINDOW_COUNTS_CTE}, past AS (
    SELECT make_timestamp(epoch_us(max(arrived_at)) - 1800 * 1000000) AS instant FROM live_events
)
SELECT subreddit, window_start, count(*) AS comment_count, max(arrival) + 3600 AS expiry_time
FROM counted
WHERE window_start = (SELECT {sql.floor_to(sql.epoch("instant"), 300)} FROM past)
  AND epoch_us(arrived_at) <= (SELECT epoch_us(instant) FROM past)
GROUP BY ALL
"""

EXPIRE_COUNTERS = """
SELECT * FROM window_counters WHERE expiry_time > (SELECT max(expiry_time) - 3600 FROM window_counters)
"""

RECONCILE_COUNTERS = f"""
WITH span AS (
    SELECT min({sql.epoch("arrived_at")}) AS begins, max({sql.epoch("arrived_at")}) AS clock FROM event_log
), logged AS (
    SELECT subreddit, {sql.floor_to("ingested_epoch", 300)} AS window_start,
           count(DISTINCT seq_no) AS events, max({sql.epoch("arrived_at")}) + 3600 AS expires
    FROM event_log WHERE subreddit <> '' AND ingested_epoch IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT *, coalesce(window_start >= begins AND window_start + 300 <= clock, false) AS checked
    FROM drifted_counters FULL JOIN logged USING (subreddit, window_start), span
)
SELECT subreddit, window_start, cells.comment_count AS stored_count,
       CASE WHEN checked THEN coalesce(events, 0) ELSE stored_count END AS comment_count,
       coalesce(cells.expiry_time, expires) AS expiry_time,
       CASE WHEN NOT checked THEN 'unchecked' WHEN stored_count IS NULL THEN 'inserted'
            WHEN stored_count = coalesce(events, 0) THEN 'confirmed' ELSE 'corrected' END AS outcome
FROM cells WHERE cells.comment_count IS NOT NULL OR checked AND expires > clock
"""

ACTIVITY_ROLLUP = f"""
WITH {sql.WINDOW_COUNTS_CTE}, periods AS (
    SELECT *, {sql.floor_to("ingested_epoch", "period_seconds")} AS period_start
    FROM (SELECT *, unnest([300, 3600, 86400])::BIGINT AS period_seconds FROM counted)
)
SELECT period_seconds, period_start, coalesce(periods.subreddit, '') AS subreddit,
       count(*) AS comment_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
       count(DISTINCT author) FILTER ({sql.HAS_KNOWN_AUTHOR}) AS named_authors
FROM periods GROUP BY period_seconds, period_start, ROLLUP (periods.subreddit)
"""

CLOCK_COMPARISON = f"""
WITH {sql.WINDOW_COUNTS_CTE}, timed AS (
    SELECT subreddit, window_start AS sent, created_utc // 300 * 300 AS written
    FROM counted WHERE created_utc > 0
), slots AS (
    SELECT subreddit, sent AS window_start FROM timed UNION SELECT subreddit, written FROM timed
)
SELECT subreddit, window_start,
       count(*) FILTER (sent = window_start) AS sent_count,
       count(*) FILTER (written = window_start) AS written_count,
       count(*) FILTER (sent = window_start AND written = window_start) AS both_count
FROM slots JOIN timed USING (subreddit) GROUP BY subreddit, window_start
"""

ARRIVAL_LAG = f"""
WITH messages AS (
    SELECT DISTINCT seq_no, {sql.epoch("arrived_at")} AS arrival, ingested_epoch,
           {sql.floor_to("ingested_epoch", 300)} AS window_start
    FROM live_events WHERE ingested_epoch IS NOT NULL
), sorted AS (
    SELECT window_start, count(*) AS n, list_sort(list(arrival - ingested_epoch)) AS lags,
           count(*) FILTER (arrival - 300 >= window_start) AS after_close,
           count(*) FILTER (arrival - 3900 >= window_start) AS after_retention
    FROM messages GROUP BY window_start
)
SELECT window_start, n AS messages, lags[ceil(n * 50 / 100)::BIGINT] AS lag_p50,
       lags[ceil(n * 99 / 100)::BIGINT] AS lag_p99, lags[n] AS lag_max, after_close, after_retention
FROM sorted
"""
