"""Parse, validate and format comma-separated lists of topping ids, such as ``4, 11``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

SEPARATOR = ", "

# Up to 18 digits always fit in a BIGINT. Patterns end in \z because $ also matches before a trailing newline.
_ID_PATTERN = r" *([0-9]{1,18}) *"
_ID_ELEMENT_PATTERN = rf"(?:^|,){_ID_PATTERN}(?=,|\z)"
_VALID_LIST_PATTERN = rf"^{_ID_PATTERN}(?:,{_ID_PATTERN})*+\z"
_NORMALIZED_LIST_PATTERN = rf"^[0-9]+(?:{SEPARATOR}[0-9]+)*+\z"


def parse_ids(text: Column | str) -> Column:
    """Parse a list into an id array, preserving order and duplicates. Skips invalid elements; null becomes ``[]``."""
    return coalesce(
        regexp_extract_all(text, lit(_ID_ELEMENT_PATTERN), 1).cast("array<bigint>"),
        array(),
    )


def count_ids(text: Column | str) -> Column:
    """Count the ids in a list, including duplicates."""
    return when(isnull(text), 0).otherwise(regexp_count(text, lit(_ID_ELEMENT_PATTERN)))


def format_ids(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string."""
    return array_join(
        (col(ids) if isinstance(ids, str) else ids).cast("array<string>"), SEPARATOR
    )


def normalize_id_set(text: Column | str) -> Column:
    """Deduplicate and sort a list's ids, so that lists with the same toppings compare equal."""
    return format_ids(sort_array(array_distinct(parse_ids(text))))


def is_valid_id_list(text: Column) -> Column:
    """Return whether every comma-separated element is a valid id, ignoring surrounding spaces."""
    return text.rlike(_VALID_LIST_PATTERN)


def is_tidy_list(text: Column) -> Column:
    """Return whether the text consists only of digit groups separated by a comma and a single space."""
    return text.rlike(_NORMALIZED_LIST_PATTERN)


def join_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string. An empty array yields null, not an empty string."""
    return when(size(names) > 0, array_join(names, SEPARATOR))
