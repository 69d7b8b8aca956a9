"""Reference SQL for the baseline queries."""

from groundswell.plans import shared_sql as sql

HOURLY_CTE = f"""hourly AS (
    SELECT subreddit, {sql.CREATED_EPOCH} // 3600 * 3600 AS hour_start, count(*) AS comment_count
    FROM raw_comments WHERE subreddit <> '' AND {sql.CREATED_EPOCH} > 0 GROUP BY ALL
), hours AS (SELECT DISTINCT hour_start FROM hourly)"""

HISTORY_BASELINE = f"WITH {sql.HISTORY_SPLIT_CTE} {sql.baseline_query('history')}"

TOP_BY_VOLUME = f"""
SELECT *, row_number() OVER (ORDER BY total_comments DESC, subreddit) AS volume_rank
FROM ({sql.baseline_query("raw_comments")}) QUALIFY volume_rank <= 20
"""

SUPPORTED_BASELINE = f"""
WITH {sql.SUPPORTED_BASELINE_CTE} SELECT subreddit, total_comments, avg_comments_per_hour FROM supported
"""

MERGE_LIVE_INTO_BASELINE = """
WITH added AS (
    SELECT subreddit, count(*) AS comments,
           min(nullif(created_utc, 0)) AS earliest, max(nullif(created_utc, 0)) AS latest
    FROM (SELECT DISTINCT ON (seq_no) * FROM live_events) WHERE subreddit <> '' GROUP BY ALL
), touched AS (
    SELECT subreddit, coalesce(s.total_comments, 0) + comments AS total_comments,
           least(s.earliest_ts, earliest) AS earliest_ts, greatest(s.latest_ts, latest) AS latest_ts,
           if(s.total_comments IS NULL, 'inserted', 'updated') AS outcome
    FROM added LEFT JOIN stored_baseline s USING (subreddit)
)
SELECT * EXCLUDE (outcome), (latest_ts::HUGEINT - earliest_ts)::DOUBLE / 3600 AS hours_covered,
       total_comments / (hours_covered + 0.0001) AS avg_comments_per_hour, outcome
FROM touched
UNION ALL
SELECT *, 'unchanged' FROM stored_baseline ANTI JOIN added USING (subreddit)
"""

HOUR_OF_DAY_BASELINE = f"""
WITH {HOURLY_CTE}, slots AS (
    SELECT subreddit, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT subreddit FROM hourly)
), totals AS (
    SELECT *,
           (SELECT coalesce(sum(comment_count), 0)::BIGINT FROM hourly h
            WHERE h.subreddit = slots.subreddit AND hour_start // 3600 % 24 = hour_of_day)
               AS total_comments,
           (SELECT count(*) FROM hours WHERE hour_start // 3600 % 24 = hour_of_day) AS observed_hours
    FROM slots
)
SELECT *, total_comments / nullif(observed_hours, 0) AS avg_comments_per_hour FROM totals
"""

SEASONAL_TREND_SCORES = f"""
WITH {HOURLY_CTE}, compared AS (
    SELECT *,
           (SELECT count(*) FROM hours p
            WHERE p.hour_start < h.hour_start AND p.hour_start % 86400 = h.hour_start % 86400) AS peers,
           (SELECT sum(comment_count) FROM hourly p
            WHERE p.hour_start < h.hour_start AND p.hour_start % 86400 = h.hour_start % 86400
              AND p.subreddit = h.subreddit) AS earlier
    FROM hourly h
)
SELECT subreddit, hour_start, comment_count, earlier / peers AS baseline_per_hour,
       comment_count * peers / earlier AS ratio, {sql.status()} AS status
FROM compared WHERE earlier > 0
"""

ROLLING_BASELINE_SCORES = f"""
WITH {HOURLY_CTE}, compared AS (
    SELECT *, (SELECT coalesce(sum(comment_count), 0)::BIGINT FROM hourly p
               WHERE p.subreddit = h.subreddit AND h.hour_start - p.hour_start BETWEEN 1 AND 86400)
              AS trailing_comments
    FROM hourly h
)
SELECT *, trailing_comments / 24 AS baseline_per_hour,
       if(trailing_comments = 0, 0, comment_count * 24 / trailing_comments) AS ratio,
       {sql.status()} AS status
FROM compared
"""
