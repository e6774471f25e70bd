"""Parsers for free-text fields in the raw order and delivery feeds. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, regexp_extract, trim, when

from platewise.functions.id_lists import format_ids, is_valid_id_list, parse_ids

# Missing-value placeholders used by producers: an empty string, "null" or "nan" (case-insensitive).
_MISSING_PATTERN = r"(?i)^(?:|null|nan)\z"

# Accepted formats. Each pattern must match the entire trimmed string; group 1 captures the value.
_TIMESTAMP_PATTERN = (
    r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})\z"
)
_KILOMETRES_PATTERN = r"(?i)^([0-9]{1,5}(?:\.[0-9])?) *(?:km)?\z"
_MINUTES_PATTERN = r"(?i)^([0-9]{1,5}) *(?:min|mins|minute|minutes)?\z"


def feed_text(raw: Column | str) -> Column:
    """Return the trimmed text, or null if it is a missing-value placeholder."""
    trimmed = trim(raw)
    return when(~trimmed.rlike(_MISSING_PATTERN), trimmed)


def feed_time(raw: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``TIMESTAMP_NTZ``. ``T`` is also accepted as the date-time separator."""
    return _parse_field(raw, _TIMESTAMP_PATTERN, "timestamp_ntz")


def feed_kilometres(raw: Column | str) -> Column:
    """Parse a distance such as ``6.4km``, ``7 KM`` or ``12.2``."""
    return _parse_field(raw, _KILOMETRES_PATTERN, "decimal(6,1)")


def feed_minutes(raw: Column | str) -> Column:
    """Parse a duration such as ``16 minutes``, ``41min`` or ``24``."""
    return _parse_field(raw, _MINUTES_PATTERN, "int")


def feed_id_list(raw: Column | str) -> Column:
    """Normalize an id list's spacing and strip leading zeros. Returns null if any element is not a valid id."""
    trimmed = trim(raw)
    return when(is_valid_id_list(trimmed), format_ids(parse_ids(trimmed)))


def is_unparseable(raw: Column | str, parsed: Column | str) -> Column:
    """Return whether the raw field has a non-missing value that parsed to null."""
    return feed_text(raw).isNotNull() & isnull(parsed)


def _parse_field(raw: Column | str, pattern: str, data_type: str) -> Column:
    extracted = regexp_extract(trim(raw), pattern, 1)
    # A failed cast throws an exception inside Spark, which is slow, so only cast values that match the pattern.
    return when(extracted != "", extracted.try_cast(data_type))
