"""Restaurant sales and loyalty scheme reports.

Each ``purchases`` row is one unit sold, so duplicate rows all count. The table can be heavily skewed by customer.
Reports therefore pre-aggregate purchases to one row per customer and day, or per customer and product, before any
step that partitions by customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_first,
    isnotnull,
    isnull,
    month,
    struct,
    when,
)

from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import from_hundredths, coalesce_zero, to_hundredths
from platewise.operators.joins import asof_join, join_null_safe, salted_join
from platewise.operators.ranking import top_with_ties
from platewise.operators.sizes import broadcast_if_small
from platewise.rules import STANDARD_POINTS, PointsScheme, is_member_sale


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's total spend on menu products. Anonymous purchases form one group."""
    sales = join_menu_prices(purchases, menu, "inner")
    return sales.groupBy("customer_id").agg(
        from_hundredths(F.sum("cents")).alias("total_amount")
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Count the distinct days on which each customer made a purchase."""
    return purchases.groupBy("customer_id").agg(
        count_distinct("order_date").alias("number_of_day")
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the menu product each customer bought on their first day, breaking ties by lowest product id.

    Purchases with a null date are treated as a single day that sorts last. Customers who bought no menu product on
    their first day are omitted.
    """
    sort_key = struct(
        isnull("order_date").alias("undated"),
        "order_date",
        isnull("product_name").alias("off_menu"),
        "product_id",
        "product_name",
    )
    return (
        purchases.join(broadcast_if_small(menu), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.min(sort_key)["product_name"].alias("first_ordered_product"))
        .filter(isnotnull("first_ordered_product"))
    )


def best_selling_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the best-selling products, including ties. Off-menu products are ranked but dropped from the result."""
    counts = purchases.groupBy("product_id").agg(count("*").alias("sales_count"))
    # A regular join would push a not-null filter into the counts, making Spark recompute them to find the maximum.
    top_products = join_null_safe(
        top_with_ties(counts, "sales_count"), menu, ["product_id"]
    )
    return top_products.select("product_name", "sales_count")


def customer_favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased products per non-null customer, ranked as in ``best_selling_product``."""
    counts = (
        purchases.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "product_id")
        .count()
    )
    favourites = top_with_ties(counts, "count", per=["customer_id"])
    return _join_product_names(favourites, menu).orderBy("customer_id")


def first_purchase_after_joining(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    include_join_day: bool = False,
) -> DataFrame:
    """Return every menu purchase from each member's first visit after joining."""
    first_visit = asof_join(
        purchases,
        members,
        "customer_id",
        "order_date",
        "join_date",
        "forward",
        include_join_day,
    )
    return _join_product_names(first_visit, menu)


def last_purchase_before_joining(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    include_join_day: bool = True,
) -> DataFrame:
    """Return every menu purchase from each member's last visit before joining, including the join day by default."""
    last_visit = asof_join(
        purchases,
        members,
        "customer_id",
        "order_date",
        "join_date",
        "backward",
        include_join_day,
    )
    return _join_product_names(last_visit, menu)


def pre_membership_spend(
    purchases: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each member's menu item count and spend before their join date, sorted by spend descending."""
    return (
        aggregate_daily_spend(join_menu_prices(purchases, menu, "inner"))
        .join(members, "customer_id")
        .filter(col("order_date") < col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("item_count"),
            from_hundredths(F.sum("cents")).alias("amount_spent"),
        )
        .orderBy(desc_nulls_first("amount_spent"), "customer_id")
    )


def loyalty_points(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_POINTS
) -> DataFrame:
    """Return total points per customer, including non-members. The total is null if no purchase has a price."""
    points = F.sum(col("cents") * scheme.rate(scheme.is_bonus_product()))
    return (
        join_menu_prices(purchases, menu)
        .groupBy("customer_id")
        .agg(from_hundredths(points).alias("total_point"))
    )


def promotion_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    scheme: PointsScheme = STANDARD_POINTS,
    bonus_product_id: int = 2,
    before_month: int = 2,
) -> DataFrame:
    """Return each member's points for the months before ``before_month`` in any year (January only by default).

    The bonus rate applies to the promoted product and to all purchases in a member's welcome period. Purchases made
    before joining also earn points.
    """
    sales = join_menu_prices(purchases.filter(month("order_date") < before_month), menu)
    return (
        aggregate_daily_spend(sales, scheme.rate(col("product_id") == bonus_product_id))
        .join(members, "customer_id")
        .groupBy("customer_id")
        .agg(from_hundredths(F.sum(_compute_day_points(scheme))).alias("jan_point"))
    )


def points_ledger(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Return the points earned per customer and visit day, including the welcome bonus, with a running balance."""
    daily = compute_daily_points(
        purchases.filter(all_not_null("customer_id", "order_date")),
        menu,
        members,
        scheme,
    )
    balance = F.sum("point_hundredths").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return daily.select(
        "customer_id",
        "order_date",
        from_hundredths(col("point_hundredths")).alias("points_earned"),
        from_hundredths(balance).alias("balance"),
    )


def compute_daily_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Compute ``units`` and ``point_hundredths`` per customer and day, including the welcome bonus."""
    return (
        aggregate_daily_spend(
            join_menu_prices(purchases, menu), scheme.rate(scheme.is_bonus_product())
        )
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            "order_date",
            "units",
            coalesce_zero(_compute_day_points(scheme)).alias("point_hundredths"),
        )
    )


def sales_with_membership(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every sale of a menu product, flagged ``Y`` if the customer was a member that day and ``N`` otherwise."""
    sales = salted_join(purchases, members, ["customer_id"], "left").join(
        broadcast_if_small(menu), "product_id"
    )
    return sales.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        _member_flag(is_member_sale()),
    )


def member_purchase_ranking(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every sale with its member flag and, for members, its rank by date. Same-day sales tie (1, 1, 3)."""
    running_count = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    daily_ranks = (
        purchases.groupBy("customer_id", "order_date")
        .count()
        .join(members, "customer_id")
        .filter(is_member_sale())
        .select(
            "customer_id",
            "order_date",
            (running_count - col("count") + 1).alias("ranking"),
        )
    )
    ranked = salted_join(purchases, daily_ranks, ["customer_id", "order_date"], "left")
    sales = ranked.join(broadcast_if_small(menu), "product_id", "left")
    member_flag = _member_flag(isnotnull("ranking"))
    return sales.select(
        "customer_id", "order_date", "product_name", "price", member_flag, "ranking"
    )


def join_menu_prices(
    purchases: DataFrame, menu: DataFrame, how: str = "left"
) -> DataFrame:
    """Join purchases to the menu, adding ``product_name`` and the price in integer ``cents``."""
    prices = menu.select(
        "product_id", "product_name", to_hundredths(col("price")).alias("cents")
    )
    return purchases.join(broadcast_if_small(prices), "product_id", how)


def aggregate_daily_spend(
    sales: DataFrame, product_rate: Column | None = None
) -> DataFrame:
    """Aggregate the output of ``join_menu_prices`` to ``units`` and ``cents`` per customer and day.

    If ``product_rate`` is given, also sum ``point_hundredths``, the points earned without the welcome bonus.
    """
    agg_exprs = [count("*").alias("units"), F.sum("cents").alias("cents")]
    if product_rate is not None:
        agg_exprs.append(F.sum(col("cents") * product_rate).alias("point_hundredths"))
    return sales.groupBy("customer_id", "order_date").agg(*agg_exprs)


def _compute_day_points(scheme: PointsScheme) -> Column:
    return when(scheme.in_welcome_period(), col("cents") * scheme.bonus_rate).otherwise(
        col("point_hundredths")
    )


def _member_flag(is_member: Column) -> Column:
    return when(is_member, "Y").otherwise("N").alias("member")


def _join_product_names(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return sales.join(broadcast_if_small(menu), "product_id").select(
        "customer_id", "product_name"
    )
