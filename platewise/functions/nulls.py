"""Null checks across multiple columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return reduce(and_, map(isnotnull, columns))
