"""Column type casts applied across a whole DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, IntegerType


def cast_output_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to ``BIGINT`` and decimal columns to ``DOUBLE``, the numeric types exposed to consumers."""
    target_types = {DecimalType: "double", IntegerType: "bigint"}
    casts = {
        field.name: col(field.name).cast(target_types[type(field.dataType)])
        for field in df.schema
        if type(field.dataType) in target_types
    }
    return df.withColumns(casts) if casts else df
