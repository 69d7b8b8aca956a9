"""Reference SQL for the historical trend queries."""

from groundswell.plans import shared_sql as sql

_SERIES_CTE = """series AS (
    SELECT subreddit, avg_comments_per_hour, window_start, coalesce(comment_count, 0) AS comment_count
    FROM (SELECT *, unnest((SELECT list(window_start) FROM observed)) AS window_start FROM supported)
    LEFT JOIN cells USING (subreddit, window_start)
)"""

TREND_BACKTEST = f"""
WITH {sql.SCORED_WINDOWS_CTE}
SELECT window_start, sum(cells.comment_count)::BIGINT AS comments, count(*) AS live_subreddits,
       count(ratio) AS scored_subreddits, count(*) FILTER (ratio >= 2) AS trending_count,
       first(subreddit ORDER BY ratio DESC, subreddit) FILTER (ratio IS NOT NULL) AS top_subreddit,
       max(ratio) AS top_ratio
FROM cells LEFT JOIN scored USING (subreddit, window_start) GROUP BY window_start
"""

TREND_EPISODES = f"""
WITH {sql.SCORED_WINDOWS_CTE}, runs AS (
    SELECT *, window_start // 300 - row_number() OVER (PARTITION BY subreddit ORDER BY window_start)
              AS run
    FROM trending
)
SELECT subreddit, min(window_start) AS episode_start, max(window_start) + 300 AS episode_end,
       count(*) AS windows, sum(comment_count)::BIGINT AS comments, max(ratio) AS peak_ratio,
       first(window_start ORDER BY ratio DESC, window_start) AS peak_window
FROM runs GROUP BY subreddit, run
"""

TREND_PARAMETER_SWEEP = f"""
WITH {sql.WINDOW_COUNTS_CTE}, lengths AS (
    SELECT unnest([60, 300, 900])::BIGINT AS window_seconds
), settings AS (
    SELECT *, unnest([1.5, 2, 4])::DOUBLE AS threshold
    FROM (SELECT *, unnest([100, 1000, 10000])::BIGINT AS min_support FROM lengths)
), sized AS (
    SELECT seconds, subreddit, {sql.floor_to("ingested_epoch", "seconds")} AS start, count(*) AS n
    FROM (SELECT *, unnest([60, 300, 900]) AS seconds FROM counted) GROUP BY ALL
), rated AS (
    SELECT *, {sql.ratio("n * (3600 / seconds)")} AS ratio
    FROM sized JOIN stored_baseline USING (subreddit)
)
SELECT window_seconds, min_support, threshold, count(ratio) AS scored_cells,
       count(*) FILTER (ratio >= threshold) AS trending_cells,
       count(DISTINCT subreddit) FILTER (ratio >= threshold) AS trending_subreddits
FROM settings LEFT JOIN rated ON seconds = window_seconds AND total_comments >= min_support
GROUP BY window_seconds, min_support, threshold
"""

WINDOW_LEADERBOARD = f"""
WITH {sql.SCORED_WINDOWS_CTE}, ranked AS (
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY ratio DESC, subreddit) AS ratio_rank,
           subreddit, ratio, {sql.status()} AS status
    FROM scored
)
SELECT r.*, p.ratio_rank AS previous_rank, p.status AS previous_status
FROM ranked r LEFT JOIN ranked p ON p.subreddit = r.subreddit AND p.window_start = r.window_start - 300
WHERE r.ratio_rank <= 15
"""

LATE_TREND_CORRECTIONS = f"""
WITH {sql.SCORED_WINDOWS_CTE}, punctual AS (
    SELECT subreddit, window_start, count(*) FILTER (arrival - 300 < window_start) AS on_time_count
    FROM counted GROUP BY ALL
)
SELECT subreddit, window_start, on_time_count, comment_count AS final_count,
       {sql.ratio("on_time_count * 12")} AS on_time_ratio, ratio AS final_ratio,
       final_ratio >= 2 AND on_time_ratio < 2 AS missed_trend
FROM scored JOIN punctual USING (subreddit, window_start) WHERE on_time_count < comment_count
"""

LATENESS_TRADEOFF = f"""
WITH {sql.SCORED_WINDOWS_CTE}, closed AS (
    SELECT lateness_seconds, subreddit, window_start, count(*) AS n,
           count(*) FILTER (arrival - 300 - lateness_seconds < window_start) AS kept
    FROM (SELECT *, unnest([0, 60, 300, 900, 1800, 3600, 7200])::BIGINT AS lateness_seconds FROM counted)
    GROUP BY ALL
)
SELECT lateness_seconds, sum(n - kept)::BIGINT AS dropped_comments, sum(n - kept) / sum(n) AS dropped_share,
       count(*) FILTER (kept < n) AS wrong_counters, count(ratio) AS trends,
       count(ratio) FILTER ({sql.ratio("kept * 12")} < 2) AS missed_trends
FROM closed LEFT JOIN trending USING (subreddit, window_start) GROUP BY lateness_seconds
"""

UNSCORED_LIVE_SUBREDDITS = f"""
WITH {sql.WINDOW_COUNTS_CTE}
SELECT subreddit,
       CASE WHEN total_comments IS NULL THEN 'no_baseline'
            WHEN total_comments < 1000 THEN 'low_support'
            WHEN NOT {sql.is_positive("avg_comments_per_hour")} THEN 'no_rate' END AS reason,
       total_comments AS history_comments, sum(comment_count)::BIGINT AS live_comments,
       max(comment_count) AS peak_5min,
       first(window_start ORDER BY comment_count DESC, window_start) AS peak_window
FROM cells LEFT JOIN stored_baseline USING (subreddit) WHERE reason IS NOT NULL GROUP BY ALL
"""

SILENT_SUBREDDITS = f"""
WITH {sql.SUPPORTED_BASELINE_CTE}, seen AS (
    SELECT subreddit, max(ingested_epoch) AS last_seen,
           (SELECT {sql.epoch("max(arrived_at)")} FROM live_events) - max(ingested_epoch)
               AS silent_seconds
    FROM live_events GROUP BY subreddit
)
SELECT subreddit, avg_comments_per_hour AS baseline_per_hour, last_seen, silent_seconds
FROM supported LEFT JOIN seen USING (subreddit) WHERE last_seen IS NULL OR silent_seconds >= 3600
"""

BASELINE_DRIFT = f"""
WITH {sql.WINDOW_COUNTS_CTE}, {sql.SUPPORTED_BASELINE_CTE}, {_SERIES_CTE}, lately AS (
    SELECT subreddit, sum(comment_count)::BIGINT AS comments, comments * 12 / count(*) AS mean_rate,
           median(comment_count) * 12 AS median_rate
    FROM series GROUP BY subreddit
)
SELECT subreddit, coalesce(comments, 0) AS live_comments, coalesce(mean_rate, 0) AS live_per_hour,
       coalesce(median_rate, 0) AS median_per_hour, avg_comments_per_hour AS baseline_per_hour,
       CASE WHEN {sql.is_positive("baseline_per_hour")} THEN live_per_hour / baseline_per_hour END
           AS drift
FROM supported LEFT JOIN lately USING (subreddit)
"""

SURGE_SIGNIFICANCE = f"""
WITH {sql.SCORED_WINDOWS_CTE}, outcomes AS (
    SELECT *, avg_comments_per_hour / 12 AS expected_count,
           unnest(range(comment_count, comment_count + 100)) AS k
    FROM trending
)
SELECT subreddit, window_start, comment_count, expected_count,
       greatest(sum(exp(k * ln(expected_count) - expected_count - lgamma(k + 1))), 1e-100) AS p_value,
       p_value < 0.001 AS significant
FROM outcomes GROUP BY subreddit, window_start, comment_count, expected_count
"""

TREND_AUTHOR_CONCENTRATION = f"""
WITH {sql.SCORED_WINDOWS_CTE}, writers AS (
    SELECT subreddit, window_start, count(*) AS authors,
           first(author ORDER BY n DESC, author) AS top_author, max(n) AS most
    FROM (SELECT subreddit, window_start, author, count(*) AS n
          FROM counted WHERE {sql.HAS_KNOWN_AUTHOR} GROUP BY ALL)
    GROUP BY ALL
)
SELECT subreddit, window_start, comment_count, coalesce(authors, 0) AS named_authors, top_author,
       coalesce(most, 0) AS top_author_comments,
       {sql.ratio("(comment_count - top_author_comments) * 12")} >= 2 AS trends_without_top
FROM trending LEFT JOIN writers USING (subreddit, window_start)
"""

TREND_TOP_COMMENTS = f"""
WITH {sql.SCORED_WINDOWS_CTE}
SELECT subreddit, window_start,
       row_number() OVER (PARTITION BY subreddit, window_start ORDER BY score DESC NULLS LAST, seq_no)
           AS comment_rank,
       seq_no, author, score, body
FROM (SELECT DISTINCT * FROM counted) SEMI JOIN trending USING (subreddit, window_start)
QUALIFY comment_rank <= 3
"""

TREND_TERMS = rf"""
WITH {sql.SCORED_WINDOWS_CTE}, words AS (
    SELECT *, unnest(regexp_extract_all(body, '\pL{{3,}}')) AS word
    FROM (SELECT row_number() OVER () AS event_no, subreddit, window_start, body FROM counted)
), terms AS (
    SELECT subreddit, lower(word) AS term,
           count(DISTINCT event_no) FILTER (ratio IS NOT NULL) AS trending_comments,
           count(DISTINCT event_no) FILTER (ratio IS NULL) AS other_comments,
           trending_comments / (other_comments + 1) AS contrast
    FROM words LEFT JOIN trending USING (subreddit, window_start) GROUP BY subreddit, term
)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY contrast DESC, term) AS term_rank,
       term, trending_comments, other_comments, contrast
FROM terms WHERE trending_comments >= 3 QUALIFY term_rank <= 5
"""

DENSE_WINDOW_SERIES = f"""
WITH {sql.WINDOW_COUNTS_CTE}, {sql.SUPPORTED_BASELINE_CTE}, {_SERIES_CTE}
SELECT subreddit, window_start, comment_count,
       sum(comment_count) OVER (PARTITION BY subreddit ORDER BY window_start RANGE 3300 PRECEDING)::BIGINT
           AS last_hour_count,
       avg_comments_per_hour / 12 AS expected_count
FROM series
"""

SMOOTHED_BASELINE_SCORES = f"""
WITH RECURSIVE {sql.WINDOW_COUNTS_CTE}, {sql.SUPPORTED_BASELINE_CTE}, {_SERIES_CTE}, steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY window_start) AS step
    FROM series WHERE {sql.is_positive("avg_comments_per_hour")}
), levels AS (
    SELECT subreddit, step, avg_comments_per_hour AS baseline_per_hour FROM steps WHERE step = 1
    UNION ALL
    SELECT subreddit, step + 1, 0.9 * baseline_per_hour + 0.1 * 12 * comment_count
    FROM levels JOIN steps USING (subreddit, step)
)
SELECT subreddit, window_start, comment_count, baseline_per_hour,
       {sql.ratio("comment_count * 12", "baseline_per_hour")} AS ratio
FROM steps JOIN levels USING (subreddit, step) WHERE comment_count > 0
"""
