"""Data quality jobs that quarantine invalid input rows ahead of reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.jobs.steps import write_tables_concurrently
from platewise.operators.columns import cast_output_types
from platewise.reports import quality
from platewise.reports.ratings import ACCEPTED, validate_ratings
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables


def input_quality_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that fail a data quality check, tagged with the check name, and count failures per check."""
    purchases, menu, order_lines, deliveries, runners, pizza_names, recipes = (
        read_tables(
            spark,
            input_dir,
            "purchases",
            "menu",
            "order_lines",
            "deliveries",
            "runners",
            "pizza_names",
            "pizza_recipes",
        )
    )
    violations = {
        "offending_purchases": quality.offending_purchases(purchases, menu),
        "offending_lines": quality.offending_lines(
            order_lines, deliveries, pizza_names, recipes
        ),
        "offending_orders": quality.find_conflicting_orders(order_lines),
        "offending_deliveries": quality.offending_deliveries(
            deliveries, order_lines, runners
        ),
    }
    outputs = write_tables_concurrently(
        spark, output_dir or make_unique_path(spark, "audit"), violations
    )
    return quality.count_check_failures(list(outputs.values()))


def ratings_screening(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one accepted rating per delivered order and quarantine the rest with a rejection reason."""
    ratings, deliveries = read_tables(spark, input_dir, "runner_ratings", "deliveries")
    is_accepted = col("status") == ACCEPTED
    with scratch_folder(spark, "screened") as scratch_dir:
        validated_df = materialize(validate_ratings(ratings, deliveries), scratch_dir)
        tables = {
            "accepted_ratings": validated_df.filter(is_accepted),
            "quarantined_ratings": validated_df.filter(~is_accepted),
        }
        outputs = write_tables_concurrently(
            spark, output_dir or make_unique_path(spark, "screening"), tables
        )
    return cast_output_types(
        outputs["accepted_ratings"].unionByName(outputs["quarantined_ratings"])
    )
