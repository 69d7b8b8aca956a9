"""Shared expressions and common table expressions (CTEs) for the reference SQL.

The statements use DuckDB's dialect and read views named after the tables. They favour readability
over speed and share no code with the Spark implementation, so each independently validates the other.
"""

# Characters with the Unicode White_Space property, for use inside a regex character class.
WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def floor_to(value: str, step: int | str) -> str:
    """Return SQL that floors an integer to a multiple of ``step``."""
    return f"({value} - (({value}) % {step} + {step}) % {step})"


def epoch(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds."""
    return f"({floor_to(f'epoch_us({timestamp})', 1_000_000)} // 1000000)"


def is_positive(rate: str) -> str:
    """Return SQL that checks whether a rate is positive (false for null and NaN)."""
    return f"coalesce({rate} > 0 AND NOT isnan({rate}), false)"


def ratio(hourly_rate: str, baseline_rate: str = "avg_comments_per_hour") -> str:
    """Return SQL for the ratio of an hourly rate to its baseline, or 0 if the baseline is not positive."""
    return f"CASE WHEN {is_positive(baseline_rate)} THEN ({hourly_rate})::DOUBLE / {baseline_rate} ELSE 0 END"


def status(ratio_expr: str = "ratio") -> str:
    """Return SQL that classifies a ratio as TRENDING or NORMAL."""
    return f"CASE WHEN {ratio_expr} >= 2 THEN 'TRENDING' ELSE 'NORMAL' END"


def normalize_subreddit(name: str) -> str:
    """Return SQL that normalizes a subreddit name the same way as the producer."""
    whitespace = rf"[{WHITE_SPACE}\x1c-\x1f]+"
    return f"regexp_replace(coalesce(nullif({name}, ''), 'unknown'), '^{whitespace}|{whitespace}$', '', 'g')"


def _parse_number(text: str) -> str:
    digits = "[0-9]+(_[0-9]+)*"
    number_pattern = (
        rf"[+-]?(({digits}(\.({digits})?)?|\.{digits})(e[+-]?{digits})?|inf|infinity)"
    )
    extracted = f"regexp_extract({text}, '^[{WHITE_SPACE}]*({number_pattern})[{WHITE_SPACE}]*$', 1, 'i')"
    return f"CASE WHEN coalesce({text}, '') = '' THEN 0 ELSE TRY_CAST(replace({extracted}, '_', '') AS DOUBLE) END"


def baseline_query(comments_table: str) -> str:
    """Return a query that computes per-subreddit baselines from a table of raw comments."""
    return f"""
    SELECT subreddit, count(*) AS total_comments,
           min({CREATED_EPOCH}) AS earliest_ts, max({CREATED_EPOCH}) AS latest_ts,
           (latest_ts::HUGEINT - earliest_ts)::DOUBLE / 3600 AS hours_covered,
           total_comments / (hours_covered + 0.0001) AS avg_comments_per_hour
    FROM {comments_table} WHERE subreddit <> '' GROUP BY subreddit"""


CREATED_EPOCH = (
    r"TRY_CAST(regexp_extract(created_utc, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1)"
    " AS BIGINT)"
)

HAS_KNOWN_AUTHOR = "author NOT IN ('', 'unknown', '[deleted]')"

RATIO_RANK = "row_number() OVER (ORDER BY ratio DESC, subreddit)"

HISTORY_SPLIT_CTE = """portions AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY row_no) <= count(*) OVER () * 3 // 4
                   THEN 'history' ELSE 'live' END AS portion
    FROM raw_comments
), history AS (SELECT * FROM portions WHERE portion = 'history')"""

SENT_EVENTS_CTE = f"""checked AS (
    SELECT *, {_parse_number("created_utc")} AS created_number, {_parse_number("score")} AS score_number,
           CASE WHEN isinf(created_number) THEN 'created_utc'
                WHEN isinf(score_number) THEN 'score' END AS bad_field
    FROM raw_comments
), sent AS (
    SELECT row_no, read_at, {normalize_subreddit("subreddit")} AS subreddit,
           left(coalesce(body, ''), 500) AS body,
           TRY_CAST(trunc(created_number) AS BIGINT) AS created_utc,
           TRY_CAST(trunc(score_number) AS BIGINT) AS score,
           coalesce(nullif(author, ''), 'unknown') AS author
    FROM checked WHERE bad_field IS NULL
)"""

SUPPORTED_BASELINE_CTE = (
    "supported AS (SELECT * FROM stored_baseline WHERE total_comments >= 1000)"
)

WINDOW_COUNTS_CTE = f"""counted AS (
    SELECT *, {floor_to("ingested_epoch", 300)} AS window_start, {epoch("arrived_at")} AS arrival
    FROM live_events WHERE subreddit <> '' AND ingested_epoch IS NOT NULL
), cells AS (
    SELECT subreddit, window_start, count(*) AS comment_count FROM counted GROUP BY ALL
), observed AS (SELECT DISTINCT window_start FROM cells)"""

SCORED_WINDOWS_CTE = f"""{WINDOW_COUNTS_CTE}, {SUPPORTED_BASELINE_CTE}, scored AS (
    SELECT cells.*, avg_comments_per_hour, {ratio("comment_count * 12")} AS ratio
    FROM cells JOIN supported USING (subreddit)
), trending AS (SELECT * FROM scored WHERE ratio >= 2)"""
