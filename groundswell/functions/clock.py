"""Epoch arithmetic, window alignment and UTC formatting, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from groundswell.settings import DAY, HOUR, RETENTION_SECONDS

MICROS_PER_SECOND = 1_000_000

# 9999-12-31 23:59:59 UTC, the last second supported by date and timestamp types.
LAST_CALENDAR_EPOCH = 253_402_300_799


def floor_to(epoch: Column, seconds: int | Column) -> Column:
    """Round ``epoch`` down to a multiple of ``seconds``, returning null on 64-bit overflow."""
    return try_subtract(epoch, pmod(epoch, lit(seconds)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    truncated_quotient = call_function("div", dividend, lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("long")


def clamp_epoch(epoch: Column) -> Column:
    """Clamp ``epoch`` to the positive range supported by date and timestamp types."""
    return least(greatest(epoch, lit(1)), lit(LAST_CALENDAR_EPOCH))


def hour_of_day(epoch: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return floor(pmod(epoch, lit(DAY)) / HOUR)


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch, DAY).cast("int"))


def expiry_time(
    updated_at: Column, retention_seconds: int = RETENTION_SECONDS
) -> Column:
    """Return the epoch second at which a counter last updated at ``updated_at`` expires."""
    return unix_seconds(updated_at) + retention_seconds


def naive_to_micros(wall_time: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, interpreting it as UTC."""
    seconds = (wall_time - _epoch_origin_ntz()).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like ``2024-05-06T01:02:03.000400+00:00``, omitting fractional seconds if zero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    iso_seconds = replace(
        _format_utc_seconds(unix_seconds(timestamp)), lit(" "), lit("T")
    )
    return concat(iso_seconds, coalesce(fraction, lit("")), lit("+00:00"))


def snapshot_time(epoch: Column) -> Column:
    """Format epoch seconds like ``2024-05-20 13:59:07 UTC``."""
    return concat(_format_utc_seconds(epoch), lit(" UTC"))


def _epoch_origin_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _format_utc_seconds(epoch: Column) -> Column:
    # Avoid date_format: it converts via the session time zone and shifts times that fall in a DST gap.
    return timestamp_add("SECOND", epoch, _epoch_origin_ntz()).cast("string")
