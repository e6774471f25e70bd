"""Queries on recipes and ingredients."""

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.binding import run_report
from platewise.reports import ingredients, tickets


def standard_ingredients(spark: SparkSession, input_dir: str) -> DataFrame:
    """The standard ingredients of each pizza, in recipe order."""
    return run_report(
        ingredients.standard_ingredients,
        spark,
        input_dir,
        "pizza_recipes",
        "pizza_names",
        "pizza_toppings",
    )


def most_common_extra(spark: SparkSession, input_dir: str) -> DataFrame:
    """The topping most often added."""
    return run_report(
        ingredients.most_common_extra, spark, input_dir, "order_lines", "pizza_toppings"
    )


def most_common_exclusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """The topping most often excluded."""
    return run_report(
        ingredients.most_common_exclusion,
        spark,
        input_dir,
        "order_lines",
        "pizza_toppings",
    )


def order_item_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """A readable label for every ordered pizza, listing its exclusions and extras."""
    return run_report(
        tickets.order_item_labels,
        spark,
        input_dir,
        "order_lines",
        "pizza_names",
        "pizza_toppings",
    )


def order_ingredient_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """The kitchen's alphabetical ingredient list for every ordered pizza."""
    tables = ("order_lines", "pizza_recipes", "pizza_names", "pizza_toppings")
    return run_report(tickets.order_ingredient_lists, spark, input_dir, *tables)


def ingredient_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total quantity of each ingredient in delivered pizzas, most used first."""
    tables = ("order_lines", "deliveries", "pizza_recipes", "pizza_toppings")
    return run_report(ingredients.ingredient_usage, spark, input_dir, *tables)


def daily_ingredient_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily usage of each ingredient with a trailing seven-day total."""
    tables = ("order_lines", "deliveries", "pizza_recipes", "pizza_toppings")
    return run_report(ingredients.daily_ingredient_demand, spark, input_dir, *tables)


def recipe_change_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often each topping is excluded from or added to each pizza."""
    return run_report(
        ingredients.recipe_change_rates,
        spark,
        input_dir,
        "order_lines",
        "pizza_recipes",
        "pizza_toppings",
    )


def impossible_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often each pizza is ordered with an invalid topping change."""
    return run_report(
        ingredients.impossible_changes,
        spark,
        input_dir,
        "order_lines",
        "pizza_recipes",
        "pizza_toppings",
    )


def change_list_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct list of exclusions or extras, decoded to topping names."""
    return run_report(
        ingredients.change_list_dictionary,
        spark,
        input_dir,
        "order_lines",
        "pizza_toppings",
    )
