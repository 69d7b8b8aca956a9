"""Clean and parse text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from groundswell.settings import (
    MAX_BODY_LENGTH,
    DEFAULT_MESSAGE_KEY,
    MAX_MESSAGE_KEY_LENGTH,
    UNKNOWN,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# Placeholder values for missing or deleted authors.
ANONYMOUS_AUTHORS = ("", UNKNOWN, "[deleted]")

_PADDING = rf"[{WHITE_SPACE}\x1c-\x1f]"
# The lookbehind keeps matching linear for strings with long runs of internal whitespace.
_OUTER_PADDING = rf"\A{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z"


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings do not count as missing."""
    return text.isNull() | (text == "")


def is_padded(text: Column) -> Column:
    """Check whether a string has leading or trailing Unicode whitespace."""
    return concat(substring(text, 1, 1), substring(text, -1, 1)).rlike(WHITE_SPACE)


def or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(is_missing(text), default).otherwise(text)


def clean_subreddit(name: Column) -> Column:
    """Fill missing names and then trim, as the live layer does, so whitespace-only names become empty."""
    return regexp_replace(or_default(name, UNKNOWN), _OUTER_PADDING, "")


def clean_author(name: Column) -> Column:
    """Fill missing author names with ``UNKNOWN``, without trimming whitespace."""
    return or_default(name, UNKNOWN)


def clip_body(body: Column, length: int = MAX_BODY_LENGTH) -> Column:
    """Truncate a comment body to ``length`` code points for the message payload."""
    return substring(coalesce(body, lit("")), 1, length)


def message_key(subreddit: Column) -> Column:
    """Build a message's routing key, truncated or defaulted because queues reject oversized and empty keys."""
    return or_default(
        substring(subreddit, 1, MAX_MESSAGE_KEY_LENGTH), DEFAULT_MESSAGE_KEY
    )


def named_author(author: Column) -> Column:
    """Return the author, or null for placeholders in ``ANONYMOUS_AUTHORS``."""
    return when(~author.isin(*ANONYMOUS_AUTHORS), author)


def distinct_terms(body: Column) -> Column:
    """Tokenize the full text into distinct lowercase terms of three or more letters."""
    tokens = regexp_extract_all(body, lit(r"\p{L}{3,}+"), 0)
    return array_distinct(transform(tokens, lambda token: lower(token)))
