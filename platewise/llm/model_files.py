"""Save and load the arrays of a trained model on any filesystem that Spark can write to."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import SparkSession

from platewise.llm.arrays import serialize_arrays, deserialize_arrays


def save_arrays(spark: SparkSession, folder: str, arrays: Iterable[np.ndarray]) -> None:
    """Write the arrays to a new directory as a single-row Parquet table."""
    spark.createDataFrame([(serialize_arrays(arrays),)], "arrays binary").write.parquet(
        folder
    )


def load_arrays(spark: SparkSession, folder: str) -> list[np.ndarray]:
    """Load the arrays that ``save_arrays`` wrote to a directory."""
    return deserialize_arrays(spark.read.parquet(folder).first()["arrays"])
