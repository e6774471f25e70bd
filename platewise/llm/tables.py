"""Read corpus tables from an input directory, where each is a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from platewise.sources.schemas import SchemaError

# Columns that the queries depend on. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a full corpus table. Raises ``SchemaError`` if a required column is missing."""
    df = spark.read.parquet(f"{input_dir}/{table}.parquet")
    missing = [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks {', '.join(missing)}")
    return df


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which is excluded from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
