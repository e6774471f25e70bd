"""Segmentation of restaurant customers by the products they buy.

A customer's taste vector holds their units per product, L2-normalized so that it is independent of purchase volume.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import sum_or_zero
from platewise.operators.columns import cast_output_types
from platewise.operators.sizes import broadcast_if_small
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_table
from platewise.sources.stored import store

# Higher than Spark's default of 2, so that initialization finds enough distinct centroids even with very few points.
_KMEANS_INIT_STEPS = 5

# Round distances to this many decimals so that floating-point error cannot split identical vectors across segments.
_DISTANCE_DECIMALS = 12


def aggregate_product_units(purchases_df: DataFrame) -> DataFrame:
    """Count the ``units`` purchased per customer and product, excluding rows with a null key."""
    valid_df = purchases_df.filter(all_not_null("customer_id", "product_id"))
    return valid_df.groupBy("customer_id", "product_id").agg(count("*").alias("units"))


def with_normalized_weights(
    product_units_df: DataFrame, raw_weight: Column
) -> DataFrame:
    """Add ``weight`` to ``aggregate_product_units`` output: the positive ``raw_weight``, L2-normalized per customer."""
    squared_weight = F.pow(raw_weight, 2)
    weight = sqrt(
        squared_weight / F.sum(squared_weight).over(Window.partitionBy("customer_id"))
    )
    return product_units_df.select(
        "customer_id", "product_id", "units", weight.alias("weight")
    )


def build_taste_vectors(purchases_df: DataFrame) -> DataFrame:
    """Build each identified customer's taste vector in long format, with one row per purchased product."""
    return with_normalized_weights(aggregate_product_units(purchases_df), col("units"))


def fit_segments(
    tastes_df: DataFrame, segments: int, scratch_dir: str, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster materialized taste vectors. Return the centroids and assignments, both materialized in ``scratch_dir``.

    K-means may leave a segment empty. Each empty segment is reseeded with the customer farthest from their centroid,
    so all segments are used whenever there are enough distinct vectors.
    """
    centroids_df = materialize(
        _compute_centroids(
            tastes_df, _run_kmeans(tastes_df, segments, scratch_dir, seed)
        ),
        scratch_dir,
    )
    while True:
        assignments_df = materialize(
            assign_segments(tastes_df, centroids_df), scratch_dir
        )
        used_segments, farthest = assignments_df.agg(
            collect_set("segment"), F.max(struct("distance", "customer_id"))
        ).first()
        if len(used_segments) == segments or farthest is None or farthest.distance <= 0:
            return centroids_df, assignments_df
        empty_segment = min(set(range(segments)) - set(used_segments))
        new_centroid_df = tastes_df.filter(
            col("customer_id") == farthest.customer_id
        ).withColumn("segment", lit(empty_segment))
        used_centroids_df = centroids_df.filter(col("segment").isin(used_segments))
        centroids_df = materialize(
            used_centroids_df.union(new_centroid_df.select(centroids_df.columns)),
            scratch_dir,
        )


def assign_segments(tastes_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Return each customer's total ``units``, nearest ``segment`` and squared ``distance`` to its centroid."""
    squared_norms = dict(
        centroids_df.groupBy("segment").agg(F.sum(F.pow("weight", 2))).collect()
    ) or {0: 0.0}
    pivoted_centroids_df = centroids_df.groupBy("product_id").agg(
        *(
            F.sum(when(col("segment") == segment, col("weight"))).alias(
                f"centre_{segment}"
            )
            for segment in squared_norms
        )
    )

    def build_candidate(segment: int) -> Column:
        dot_product = sum_or_zero(col("weight") * col(f"centre_{segment}"))
        distance = F.round(
            1 + squared_norms[segment] - 2 * dot_product, _DISTANCE_DECIMALS
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return (
        tastes_df.join(broadcast_if_small(pivoted_centroids_df), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("units"),
            array_min(array(*map(build_candidate, squared_norms))).alias("nearest"),
        )
        .select("customer_id", "units", "nearest.segment", "nearest.distance")
    )


def customer_taste_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = 8,
) -> DataFrame:
    """Write each customer's taste segment, and the centroids that ``assign_segments`` needs to assign new customers."""
    purchases_df = read_table(spark, input_dir, "purchases")
    output_dir = output_dir or make_unique_path(spark, "models")
    with scratch_folder(spark, "tastes") as scratch_dir:
        centroids_df, assignments_df = fit_segments(
            materialize(build_taste_vectors(purchases_df), scratch_dir),
            segments,
            scratch_dir,
        )
        store(centroids_df, output_dir, "taste_centres")
        return cast_output_types(
            store(
                assignments_df.drop("distance"), output_dir, "customer_taste_segments"
            )
        )


def _run_kmeans(
    tastes_df: DataFrame, segments: int, scratch_dir: str, seed: int
) -> DataFrame:
    """Return each customer's k-means cluster. Duplicate vectors become one weighted point, as Spark needs k distinct points."""
    vectors_df = materialize(
        _to_sparse_vector_json(tastes_df, scratch_dir), scratch_dir
    )
    # K-means zips its input with a second pass over it, so materialize the points to make the row order deterministic.
    points_df = materialize(vectors_df.groupBy("text").count(), scratch_dir)
    distinct_count = points_df.count()
    if min(distinct_count, segments) < 2:
        return vectors_df.select("customer_id", lit(0).alias("segment"))
    kmeans = KMeans(
        k=min(distinct_count, segments),
        seed=seed,
        tol=1e-2,
        weightCol="count",
        predictionCol="segment",
    )
    features = from_json("text", StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ].alias("features")
    model = kmeans.setInitSteps(_KMEANS_INIT_STEPS).fit(
        points_df.select(features, "count")
    )
    return model.transform(vectors_df.select("customer_id", features)).select(
        "customer_id", "segment"
    )


def _to_sparse_vector_json(tastes_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Serialize each taste as sparse vector JSON, Spark's only way to build a sparse vector without leaving the JVM.

    Each purchased product gets its own index. The unpartitioned window that assigns them sees only one row per product.
    """
    product_index = row_number().over(Window.orderBy("product_id")) - 1
    products_df = materialize(
        tastes_df.select("product_id")
        .distinct()
        .withColumn("coordinate", product_index),
        scratch_dir,
    )
    entries = sort_array(collect_list(struct("coordinate", "weight")))
    vector = struct(
        lit(0).alias("type"),
        lit(products_df.count()).alias("size"),
        entries["coordinate"].alias("indices"),
        entries["weight"].alias("values"),
    )
    return (
        tastes_df.join(broadcast_if_small(products_df), "product_id")
        .groupBy("customer_id")
        .agg(to_json(struct(vector.alias("vector"))).alias("text"))
    )


def _compute_centroids(tastes_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Compute each segment's mean taste vector, as one ``weight`` per product."""
    weight_sums_df = (
        tastes_df.join(clusters_df, "customer_id")
        .groupBy("segment", "product_id")
        .agg(F.sum("weight").alias("total"), F.sum(F.pow("weight", 2)).alias("squares"))
    )
    # Taste vectors have unit norm, so a segment's squared weights sum to its customer count.
    customer_count = F.round(F.sum("squares").over(Window.partitionBy("segment")))
    return weight_sums_df.select(
        "segment", "product_id", (col("total") / customer_count).alias("weight")
    )
