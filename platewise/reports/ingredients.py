"""Reports on recipes, customer topping changes and ingredient usage.

Totals pre-aggregate order lines by distinct id list string, so each string is parsed once rather than once per
pizza. Ids that are missing from the toppings table are ignored unless a report says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from platewise.functions.clock import DAYS_PER_WEEK, date_spine
from platewise.functions.id_lists import SEPARATOR, join_names, parse_ids
from platewise.functions.numbers import coalesce_zero, sum_or_zero
from platewise.operators.lookups import with_toppings
from platewise.operators.sizes import broadcast_if_small
from platewise.reports.orders import filter_delivered_lines
from platewise.rules import has_changes
from platewise.sources.folders import materialize

VARIANT_COLUMNS = ("pizza_id", "exclusions", "extras")


def standard_ingredients(
    recipes: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """List the ingredients for each pizza name in recipe order. Pizzas sharing a name are concatenated in id order."""
    sorted_toppings = sort_array(
        collect_list(struct("pizza_id", "place", "topping_name"))
    )
    return (
        recipes.select(
            "pizza_id", posexplode(parse_ids("toppings")).alias("place", "topping_id")
        )
        .join(broadcast_if_small(toppings), "topping_id")
        .join(broadcast_if_small(names), "pizza_id")
        .groupBy("pizza_name")
        .agg(
            array_join(sorted_toppings["topping_name"], SEPARATOR).alias(
                "name_list_of_ingredient"
            )
        )
    )


def most_common_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return the most frequently added topping name, or null if there is none. Ties go to the name that sorts first."""
    return _find_most_common_topping(lines, toppings, "extras", "most_common_extra")


def most_common_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return the most often excluded topping name, or null if there is none. Ties go to the name that sorts first."""
    return _find_most_common_topping(
        lines, toppings, "exclusions", "most_common_exclusion"
    )


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return the portions of each topping in delivered pizzas, most used first. See ``compute_topping_quantities``."""
    variants = (
        filter_delivered_lines(lines, deliveries)
        .groupBy(*VARIANT_COLUMNS)
        .agg(count("*").alias("pizzas"))
    )
    return (
        compute_topping_quantities(variants, recipes)
        .join(broadcast_if_small(toppings), "topping_id")
        .select("topping_name", col("quantity").alias("total_qty"))
        .orderBy(desc("total_qty"), "topping_name")
    )


def daily_ingredient_demand(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return the portions delivered per topping and day, with gaps zero-filled and a rolling seven-day total."""
    dated_lines = lines.filter(isnotnull("order_time")).withColumn(
        "order_date", to_date("order_time")
    )
    daily_variants = filter_delivered_lines(dated_lines, deliveries).groupBy(
        "order_date", *VARIANT_COLUMNS
    )
    quantities = materialize(
        compute_topping_quantities(
            daily_variants.agg(count("*").alias("pizzas")), recipes, by=["order_date"]
        )
    )
    date_range = quantities.agg(
        struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    calendar = toppings.withColumn("span", date_range.scalar()).select(
        date_spine(col("span.first"), col("span.last")).alias("order_date"),
        "topping_id",
    )
    rolling_window = (
        Window.partitionBy("topping_id")
        .orderBy("order_date")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        calendar.join(quantities, ["order_date", "topping_id"], "left")
        .withColumn("quantity", coalesce_zero("quantity"))
        .withColumn("quantity_7d", F.sum("quantity").over(rolling_window))
    )


def compute_topping_quantities(
    variants: DataFrame, recipes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the net ``quantity`` of each topping id from order lines with a ``pizzas`` count. Supports streaming.

    Each occurrence in the recipe or the extras adds a portion. Each occurrence in the exclusions subtracts one, even
    if the topping is not in the recipe, so a total can be negative. Pizzas without a recipe are dropped, and those
    with no topping ids at all are grouped under a null id.
    """
    # Concatenate additions before exclusions so that a single explode handles both, with position giving the sign.
    exploded_toppings = (
        variants.join(broadcast_if_small(recipes), "pizza_id")
        .withColumn("added", concat(parse_ids("toppings"), parse_ids("extras")))
        .withColumns(
            {
                "additions": size("added"),
                "ids": concat("added", parse_ids("exclusions")),
            }
        )
        .select(
            *by,
            "pizzas",
            "additions",
            posexplode_outer("ids").alias("place", "topping_id")
        )
    )
    signed_portions = when(col("place") < col("additions"), col("pizzas")).otherwise(
        -col("pizzas")
    )
    return exploded_toppings.groupBy(*by, "topping_id").agg(
        F.sum(signed_portions).alias("quantity")
    )


def recipe_change_rates(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return the share of each pizza's lines that exclude or add each topping found in its recipe or change lists."""
    pizza_counts = lines.groupBy("pizza_id").agg(count("*").alias("pizzas"))
    return (
        _explode_topping_roles(lines, recipes)
        .groupBy("pizza_id", "topping_id", "in_recipe")
        .agg(
            _count_flagged_lines("left_off").alias("excluded_count"),
            _count_flagged_lines("added").alias("added_count"),
        )
        .join(broadcast_if_small(toppings), "topping_id", "left_semi")
        .join(pizza_counts, "pizza_id")
        .select(
            "pizza_id",
            "topping_id",
            "in_recipe",
            "pizzas",
            "excluded_count",
            "added_count",
            (col("excluded_count") / col("pizzas")).alias("excluded_share"),
            (col("added_count") / col("pizzas")).alias("added_share"),
        )
    )


def impossible_changes(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count the lines with topping changes, and those with invalid changes, for each pizza that has a recipe.

    A change is invalid if it excludes a topping that is not in the recipe, both adds and excludes a topping, or
    references an unknown topping. The first case causes ``ingredient_usage`` to undercount.
    """
    violations = {
        "not_in_recipe": col("left_off") & ~col("in_recipe"),
        "contradictory": col("left_off") & col("added"),
        "unknown_topping": isnull("topping_name"),
    }
    variants = (
        _explode_topping_roles(lines.filter(has_changes()), recipes)
        .filter(col("left_off") | col("added"))
        .join(broadcast_if_small(toppings), "topping_id", "left")
        .groupBy(*VARIANT_COLUMNS, "count")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in violations.items())
        )
    )
    return variants.groupBy("pizza_id").agg(
        F.sum("count").alias("changed_pizzas"),
        *(_count_flagged_lines(name).alias(name) for name in violations)
    )


def order_topping_changes(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return one row per id in each line's exclusions or extras. Unknown ids are kept with a null name."""
    return (
        _unpivot_change_lists(lines)
        .select("*", posexplode(parse_ids("id_list")).alias("place", "topping_id"))
        .join(broadcast_if_small(toppings), "topping_id", "left")
        .withColumn("list_position", col("place") + 1)
        .select(
            "order_id",
            "pizza_id",
            "change_type",
            "list_position",
            "topping_id",
            "topping_name",
        )
    )


def change_list_dictionary(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return each distinct id list string with its topping names and its usage counts as exclusions and as extras."""
    usage_counts = (
        _unpivot_change_lists(lines)
        .groupBy("id_list")
        .agg(
            count_if(col("change_type") == "exclusion").alias("as_exclusions"),
            count_if(col("change_type") == "extra").alias("as_extras"),
        )
    )
    return with_toppings(usage_counts, toppings, {"decoded": "id_list"}).select(
        "id_list",
        join_names(col("decoded.name")).alias("topping_names"),
        "as_exclusions",
        "as_extras",
    )


def _explode_topping_roles(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return one row per variant and topping id in its recipe or change lists, with role flags and a line ``count``."""
    ids_by_role = {
        "in_recipe": parse_ids("toppings"),
        "left_off": parse_ids("exclusions"),
        "added": parse_ids("extras"),
    }
    return (
        lines.groupBy(*VARIANT_COLUMNS)
        .count()
        .join(broadcast_if_small(recipes), "pizza_id")
        .withColumns(ids_by_role)
        .withColumn("topping_id", explode(array_distinct(concat(*ids_by_role))))
        .withColumns(
            {role: array_contains(role, col("topping_id")) for role in ids_by_role}
        )
    )


def _count_flagged_lines(flag_col: str) -> Column:
    return sum_or_zero(when(col(flag_col), col("count")))


def _unpivot_change_lists(lines: DataFrame) -> DataFrame:
    """Unpivot exclusions and extras into one row per line and non-null id list, labelled by ``change_type``."""
    list_cols = [col("exclusions").alias("exclusion"), col("extras").alias("extra")]
    unpivoted = lines.filter(has_changes()).unpivot(
        ["order_id", "pizza_id"], list_cols, "change_type", "id_list"
    )
    return unpivoted.filter(isnotnull("id_list"))


def _find_most_common_topping(
    lines: DataFrame, toppings: DataFrame, id_list_col: str, output_col: str
) -> DataFrame:
    topping_counts = (
        lines.filter(isnotnull(id_list_col))
        .groupBy(id_list_col)
        .count()
        .select(explode(parse_ids(id_list_col)).alias("topping_id"), "count")
        .join(broadcast_if_small(toppings), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("count").alias("mentions"))
    )
    return topping_counts.agg(
        F.min(struct(-col("mentions"), "topping_name"))["topping_name"].alias(
            output_col
        )
    )
