"""Reference SQL for the serving queries."""

from groundswell.plans import shared_sql as sql

_RANKED_CTE = f"""results AS (
    SELECT subreddit, comment_count AS current_5min, comment_count::DOUBLE * 12 AS current_per_hour,
           avg_comments_per_hour AS baseline_per_hour, {sql.ratio("current_per_hour")} AS ratio,
           {sql.status()} AS status
    FROM live JOIN supported USING (subreddit) WHERE comment_count <> 0
), ranked AS (SELECT *, {sql.RATIO_RANK} AS ratio_rank FROM results)"""

_SERVING_CTE = f"""{sql.SUPPORTED_BASELINE_CTE}, clock AS (
    SELECT max(expiry_time) - 3600 AS moment, {sql.floor_to("moment", 300)} AS open_window
    FROM window_counters
), live AS (
    SELECT * FROM window_counters WHERE window_start = (SELECT open_window FROM clock)
), {_RANKED_CTE}"""

_SUMMARY_COLUMNS = """
       (SELECT strftime(make_timestamp(moment * 1000000), '%Y-%m-%d %H:%M:%S UTC') FROM clock)
           AS generated_at,
       (SELECT count(*) FROM supported) AS historical_subreddits,
       (SELECT count(*) FROM live) AS live_subreddits,
       (SELECT count(*) FROM results WHERE status = 'TRENDING') AS trending_count,
       2::DOUBLE AS threshold"""

TRENDS_END_TO_END = f"""
WITH {sql.HISTORY_SPLIT_CTE}, {sql.SENT_EVENTS_CTE}, supported AS (
    SELECT * FROM ({sql.baseline_query("history")}) WHERE total_comments >= 10
), streamed AS (
    SELECT row_no, {sql.floor_to(sql.epoch("read_at"), 300)} AS window_start
    FROM portions WHERE portion = 'live'
), live AS (
    SELECT subreddit, count(*) AS comment_count FROM sent JOIN streamed USING (row_no)
    WHERE subreddit <> '' AND window_start = (SELECT max(window_start) FROM streamed) GROUP BY ALL
), {_RANKED_CTE}
SELECT * FROM ranked
"""

SERVING_MERGE_JOB = f"WITH {_SERVING_CTE} SELECT * FROM ranked"

PUBLISH_SNAPSHOT = f"""
WITH {_SERVING_CTE}
SELECT {_SUMMARY_COLUMNS},
       (SELECT coalesce(list(r ORDER BY ratio DESC, subreddit), []) FROM results r) AS results
"""

DASHBOARD_FEED = f"WITH {_SERVING_CTE} SELECT *, {_SUMMARY_COLUMNS} FROM ranked"

TREND_SUMMARY = f"""
WITH {_SERVING_CTE}
SELECT (SELECT open_window FROM clock) AS window_start,
       (SELECT count(*) FROM supported) AS historical_subreddits,
       (SELECT count(*) FROM live) AS live_subreddits,
       count(*) FILTER (status = 'NORMAL') AS normal_count,
       count(*) FILTER (status = 'TRENDING') AS trending_count
FROM results
"""

TRENDING_TABLE = f"""
WITH {_SERVING_CTE} SELECT * EXCLUDE (current_5min) FROM ranked WHERE status = 'TRENDING'
"""

TOP_BY_RATIO = f"""
WITH {_SERVING_CTE} SELECT subreddit, ratio, status, ratio_rank FROM ranked WHERE ratio_rank <= 15
"""

RATE_COMPARISON = f"""
WITH {_SERVING_CTE}
SELECT subreddit, unnest(['Current/hr', 'Baseline/hr']) AS series,
       unnest([current_per_hour, baseline_per_hour]) AS per_hour, ratio_rank
FROM ranked WHERE ratio_rank <= 15
"""

STATUS_DISTRIBUTION = f"""
WITH {_SERVING_CTE}
SELECT status, count(*) AS subreddits, count(*) / (SELECT count(*) FROM results) AS share,
       row_number() OVER (ORDER BY count(*) DESC, status) AS status_rank
FROM results GROUP BY status
"""

OPEN_WINDOW_PROJECTION = f"""
WITH {_SERVING_CTE}, timed AS (
    SELECT *, (SELECT moment - open_window + 1 FROM clock) AS elapsed_seconds FROM results
)
SELECT subreddit, current_5min AS comment_count, elapsed_seconds, ratio,
       current_5min::DOUBLE * 3600 / elapsed_seconds AS projected_per_hour,
       {sql.ratio("projected_per_hour", "baseline_per_hour")} AS projected_ratio,
       projected_ratio >= 2 AND ratio < 2 AS early_trend
FROM timed
"""

TREND_TRANSITIONS = f"""
WITH {_SERVING_CTE}, aged AS (
    SELECT subreddit, (SELECT open_window FROM clock) - window_start AS age,
           {sql.ratio("comment_count::DOUBLE * 12")} AS ratio
    FROM window_counters JOIN supported USING (subreddit)
), compared AS (
    SELECT subreddit, (SELECT open_window - 300 FROM clock) AS window_start,
           coalesce(earlier.ratio, 0) AS previous_ratio, coalesce(later.ratio, 0) AS ratio
    FROM (FROM aged WHERE age = 600) earlier FULL JOIN (FROM aged WHERE age = 300) later USING (subreddit)
)
SELECT *, CASE WHEN previous_ratio < 2 THEN 'started' WHEN ratio < 2 THEN 'ended' ELSE 'continued' END AS change
FROM compared WHERE greatest(previous_ratio, ratio) >= 2
"""

UNIFIED_COMMENT_TOTALS = """
WITH recent AS (
    SELECT subreddit, sum(comment_count)::BIGINT AS comments, max(window_start) AS latest_window
    FROM window_counters
    WHERE coalesce(window_start > (SELECT max(latest_ts) FROM stored_baseline), true) GROUP BY ALL
)
SELECT subreddit, coalesce(total_comments, 0) AS batch_comments, coalesce(comments, 0) AS live_comments,
       batch_comments + live_comments AS all_comments, latest_window
FROM stored_baseline FULL JOIN recent USING (subreddit)
"""

KEYED_EVENT_TRENDS = f"""
WITH ordered AS (
    SELECT user_id, {sql.epoch("ts")} AS seconds,
           row_number() OVER (ORDER BY event_id NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST)
               <= count(*) OVER () * 3 // 4 AS is_history
    FROM events
), usual AS (
    SELECT user_id, count(*) / ((max(seconds) - min(seconds)) / 3600 + 0.0001) AS baseline_per_hour
    FROM ordered WHERE is_history GROUP BY user_id HAVING count(*) >= 50
), today AS (
    SELECT user_id, count(*) AS current_count FROM ordered
    WHERE NOT is_history AND seconds >= (SELECT {sql.floor_to("max(seconds)", 86400)} FROM ordered)
    GROUP BY user_id
)
SELECT user_id, current_count, current_count * (3600 / 86400) AS current_per_hour, baseline_per_hour,
       {sql.ratio("current_per_hour", "baseline_per_hour")} AS ratio, {sql.status()} AS status
FROM today JOIN usual USING (user_id)
"""
