"""Jobs that maintain catalog tables: the source tables, ratings, and pizza names and recipes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, sort_array

from platewise.functions.id_lists import format_ids
from platewise.functions.numbers import coalesce_zero
from platewise.jobs.steps import count_rows_by_table, run_concurrently
from platewise.operators.columns import cast_output_types
from platewise.operators.joins import join_null_safe
from platewise.reports import pricing
from platewise.reports.quality import profile_columns
from platewise.reports.ratings import rated_delivery_report
from platewise.rules import STANDARD_TARIFF, Tariff
from platewise.sources.catalog import Namespace
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_table, read_tables
from platewise.sources.schemas import PIZZA_TABLES, RESTAURANT_TABLES, SCHEMAS
from platewise.sources.stored import store

RATINGS_TABLE = "runner_ratings"
NAMES_TABLE = "pizza_names"
RECIPES_TABLE = "pizza_recipes"


def rebuild_ratings(namespace: Namespace, ratings: DataFrame) -> DataFrame:
    """Drop and recreate the ratings table, then append ``ratings`` unchanged. Returns the stored table."""
    namespace.drop(RATINGS_TABLE)
    namespace.create(RATINGS_TABLE, SCHEMAS[RATINGS_TABLE])
    namespace.append(RATINGS_TABLE, ratings)
    return namespace.table(RATINGS_TABLE)


def append_ratings(namespace: Namespace, batch_df: DataFrame) -> DataFrame:
    """Append a batch to the existing ratings table by column name, without validation or rewriting existing rows.

    Returns each distinct (order, rating) pair in the table with its row counts, ``copies_before`` and ``copies_after``.
    """
    key_columns = SCHEMAS[RATINGS_TABLE].names

    def count_by_key(alias: str) -> DataFrame:
        return (
            namespace.table(RATINGS_TABLE)
            .groupBy(*key_columns)
            .agg(count("*").alias(alias))
        )

    with scratch_folder(namespace.spark, "ratings") as scratch_dir:
        before_df = materialize(count_by_key("copies_before"), scratch_dir)
        namespace.append(RATINGS_TABLE, batch_df)
        joined_df = join_null_safe(
            count_by_key("copies_after"), before_df, key_columns, "left"
        )
        return materialize(
            joined_df.select(
                *key_columns,
                coalesce_zero("copies_before").alias("copies_before"),
                "copies_after",
            )
        )


def add_pizza_with_all_toppings(
    namespace: Namespace,
    pizza_names: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    pizza_id: int = 3,
    pizza_name: str = "Supreme",
) -> dict[str, DataFrame]:
    """Write fresh copies of the name and recipe tables and append one pizza to both. Returns the stored tables.

    This is an append, not an upsert: an existing row with the same id is kept alongside the new one.
    """
    pizza_id_col = lit(pizza_id).alias("pizza_id")
    name_df = namespace.spark.range(1, numPartitions=1).select(
        pizza_id_col, lit(pizza_name).alias("pizza_name")
    )
    recipe_df = toppings.agg(
        pizza_id_col,
        format_ids(sort_array(collect_set("topping_id"))).alias("toppings"),
    )

    def copy_and_append(
        table: str, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        namespace.replace(table, existing_df)
        namespace.append(table, new_df)
        return namespace.table(table)

    steps = {
        NAMES_TABLE: partial(copy_and_append, NAMES_TABLE, pizza_names, name_df),
        RECIPES_TABLE: partial(copy_and_append, RECIPES_TABLE, recipes, recipe_df),
    }
    return run_concurrently(namespace.spark, steps)


def ratings_table_rebuild(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "pizza_ratings",
) -> DataFrame:
    """Rebuild the ratings table from the submitted ratings, without validation, and read it back."""
    ratings = read_table(spark, input_dir, RATINGS_TABLE)
    output_dir = output_dir or make_unique_path(spark, "ratings")
    return cast_output_types(
        rebuild_ratings(
            Namespace(spark, namespace, f"{output_dir}/{namespace}"), ratings
        )
    )


def launch_pizza(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "pizza_launch",
    pizza_id: int = 3,
    pizza_name: str = "Supreme",
) -> DataFrame:
    """Add a pizza with every topping to copies of the name and recipe tables, and return the rows of both."""
    source_dfs = read_tables(
        spark, input_dir, NAMES_TABLE, RECIPES_TABLE, "pizza_toppings"
    )
    output_dir = output_dir or make_unique_path(spark, "launch")
    target_namespace = Namespace(spark, namespace, f"{output_dir}/{namespace}")
    outputs = add_pizza_with_all_toppings(
        target_namespace, *source_dfs, pizza_id, pizza_name
    )
    entry_dfs = (
        df.select(lit(table), "*").toDF("table_name", "pizza_id", "entry")
        for table, df in outputs.items()
    )
    return reduce(DataFrame.union, entry_dfs)


def pricing_and_ratings_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "pizza_pricing",
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Write the revenue, rating and profit reports, then add the new pizza, which must not affect those reports."""
    order_lines, deliveries, ratings, pizza_names, recipes, toppings = read_tables(
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        RATINGS_TABLE,
        NAMES_TABLE,
        RECIPES_TABLE,
        "pizza_toppings",
    )
    output_dir = output_dir or make_unique_path(spark, "pricing")
    target_namespace = Namespace(spark, namespace, f"{output_dir}/{namespace}")
    outputs = {}

    def write_report(name: str, df: DataFrame) -> None:
        outputs[name] = store(cast_output_types(df), output_dir, name)

    with scratch_folder(spark, "money") as scratch_dir:
        totals_df = materialize(
            pricing.compute_financial_totals(
                order_lines, deliveries, pizza_names, tariff
            ),
            scratch_dir,
        )
        for report in ("delivered_revenue", "revenue_with_extras"):
            write_report(report, totals_df.select(col(report).alias("total_revenue")))
        outputs[RATINGS_TABLE] = rebuild_ratings(target_namespace, ratings)
        write_report(
            "rated_delivery_report",
            rated_delivery_report(outputs[RATINGS_TABLE], order_lines, deliveries),
        )
        write_report("net_profit", totals_df.select("net_profit"))
    outputs.update(
        add_pizza_with_all_toppings(target_namespace, pizza_names, recipes, toppings)
    )
    return count_rows_by_table(outputs, "output_name")


def catalog_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restaurant_namespace: str = "restaurant",
    pizza_namespace: str = "pizza_delivery",
) -> DataFrame:
    """Load the ten source tables unchanged into one namespace per business, and profile every stored column."""
    tables_by_namespace = {
        restaurant_namespace: RESTAURANT_TABLES,
        pizza_namespace: PIZZA_TABLES,
    }
    source_dfs = {
        table: read_table(spark, input_dir, table)
        for tables in tables_by_namespace.values()
        for table in tables
    }
    output_dir = output_dir or make_unique_path(spark, "catalog")

    def load_and_profile(namespace: Namespace, table: str) -> DataFrame:
        namespace.replace(table, source_dfs[table])
        return profile_columns(namespace.table(table), table)

    steps = {}
    for name, tables in tables_by_namespace.items():
        namespace = Namespace(spark, name, f"{output_dir}/{name}")
        steps.update(
            {table: partial(load_and_profile, namespace, table) for table in tables}
        )
    return reduce(DataFrame.union, run_concurrently(spark, steps).values())
