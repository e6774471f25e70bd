"""Ticket text for each ordered pizza: the customer label and the kitchen ingredient list.

Both are computed with row-level expressions, so the order lines are not shuffled. Unknown topping ids are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from platewise.functions.id_lists import join_names
from platewise.operators.lookups import with_precomputed_results, with_toppings
from platewise.operators.sizes import broadcast_if_small, inline_if_small
from platewise.reports.ingredients import VARIANT_COLUMNS
from platewise.rules import has_changes

LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "pizza_id",
    "order_time",
    "exclusions",
    "extras",
)

# Only precompute variants whose exclusions and extras total at most this many characters, to bound the result size.
_MAX_COMMON_CHANGES_LENGTH = 100


def order_item_labels(
    lines: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """A label for every ordered pizza that has a name: ``Garden - Exclude Olive, Basil - Extra Corn``."""

    def format_section(heading: str, toppings_col: str) -> Column:
        return concat(lit(f"{heading} "), join_names(col(toppings_col)["name"]))

    label = concat_ws(
        " - ",
        "pizza_name",
        format_section("Exclude", "left_off"),
        format_section("Extra", "added"),
    )
    decoded = with_toppings(
        lines, toppings, {"left_off": "exclusions", "added": "extras"}
    )
    return decoded.join(broadcast_if_small(names), "pizza_id").select(
        *LINE_COLUMNS, label.alias("order_item")
    )


def order_ingredient_lists(
    lines: DataFrame, recipes: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """The kitchen's alphabetical list for every ordered pizza with a name and a recipe: ``Garden: Basil, 2xOlive``.

    An extra adds one portion and an exclusion removes one, however often it is listed. A line without changes,
    or one that leaves nothing on the pizza, gets the plain recipe, in which a doubled topping is written twice.
    """
    pizzas = inline_if_small(
        with_toppings(recipes, toppings, {"recipe": "toppings"})
        .filter(size("recipe") > 0)
        .join(broadcast_if_small(names), "pizza_id")
        .withColumns(
            {
                "recipe_ids": col("recipe.id"),
                "plain": join_names(sort_array("recipe")["name"]),
            }
        )
        .select(
            "pizza_id",
            "pizza_name",
            "recipe_ids",
            "plain",
            _format_toppings("recipe", _count_recipe_portions).alias("standard"),
        )
    )

    def compute_ingredient_lists(variants: DataFrame) -> DataFrame:
        pending = variants.withColumn("ingredient_list", lit(None).cast("string"))
        return _with_ingredient_list(pizzas, toppings, pending)

    is_short = (
        length(concat_ws("", "exclusions", "extras")) <= _MAX_COMMON_CHANGES_LENGTH
    )
    prefilled = with_precomputed_results(
        lines,
        lines.filter(has_changes() & is_short).select(*VARIANT_COLUMNS),
        compute_ingredient_lists,
    )
    return _with_ingredient_list(pizzas, toppings, prefilled).select(
        *LINE_COLUMNS, "ingredient_list"
    )


def _with_ingredient_list(
    pizzas: DataFrame, toppings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Fill in ``ingredient_list`` where it is null."""
    is_pending = isnull("ingredient_list")
    pending_cols = {
        f"open_{name}": when(is_pending, col(name)) for name in ("extras", "exclusions")
    }
    # Higher-order functions are interpreted (no codegen), so only format changed toppings; the rest are preformatted.
    unchanged = F.filter(
        "standard", lambda topping: ~array_contains("touched.id", topping["id"])
    )
    items = sort_array(
        concat(unchanged, _format_toppings("touched", _count_net_portions))
    )["text"]
    text = concat("pizza_name", lit(": "), coalesce(join_names(col("items")), "plain"))
    return (
        with_toppings(
            lines.withColumns(pending_cols),
            toppings,
            {"added": "open_extras", "left_off": "open_exclusions"},
        )
        .join(pizzas, "pizza_id")
        .withColumn("touched", concat("added", "left_off"))
        .withColumn("items", when(is_pending & has_changes(), items))
        .withColumn("ingredient_list", coalesce("ingredient_list", text))
        .select(lines.columns)
    )


def _count_recipe_portions(topping: Column) -> Column:
    return size("recipe_ids") - size(array_remove("recipe_ids", topping["id"]))


def _count_net_portions(topping: Column) -> Column:
    added, excluded = (
        array_contains(ids, topping["id"]).cast("int")
        for ids in ("added.id", "left_off.id")
    )
    return _count_recipe_portions(topping) + added - excluded


def _format_toppings(
    toppings: str, count_portions: Callable[[Column], Column]
) -> Column:
    """Return the distinct toppings with at least one portion, each with a ``text`` such as ``Basil`` or ``2xOlive``."""

    def format_topping(topping: Column) -> Column:
        name, count = topping["name"], topping["count"]
        text = when(count > 1, concat(count.cast("string"), lit("x"), name)).otherwise(
            name
        )
        return struct(name.alias("name"), topping["id"].alias("id"), text.alias("text"))

    counted = transform(
        array_distinct(toppings),
        lambda topping: topping.withField("count", count_portions(topping)),
    )
    return transform(
        F.filter(counted, lambda topping: topping["count"] > 0), format_topping
    )
