"""Business rules shared across reports. Pass a custom ``PointsScheme`` or ``Tariff`` to override the defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, when

# Spark sums decimals with a precision of up to 8 using 64-bit integer arithmetic.
PIZZA_PRICE_TYPE = "decimal(8,2)"

# Anchor date for business weeks, which run from Friday to Thursday.
FIRST_WEEK_START = date(2021, 1, 1)

MIN_RATING = 1
MAX_RATING = 5


@dataclass(frozen=True)
class PointsScheme:
    """Loyalty points per currency unit spent. Bonuses do not stack: either the base or the bonus rate applies."""

    base_rate: int = 10
    bonus_rate: int = 20
    bonus_product_name: str = "sushi"
    welcome_days: int = 7
    lifetime_days: int = 365

    def rate(self, earns_bonus: Column) -> Column:
        """Return the bonus rate where ``earns_bonus`` is true, and the base rate where it is false or null."""
        return when(earns_bonus, self.bonus_rate).otherwise(self.base_rate)

    def is_bonus_product(self) -> Column:
        """Return whether ``product_name`` exactly matches ``bonus_product_name``."""
        return col("product_name") == self.bonus_product_name

    def in_welcome_period(self) -> Column:
        """Return whether ``order_date`` is in the first ``welcome_days`` of membership, including ``join_date``."""
        return datediff("order_date", "join_date").between(0, self.welcome_days - 1)


@dataclass(frozen=True)
class Tariff:
    """Pizza prices, the fee per extra and the runner pay rate."""

    pizza_prices: Mapping[str, Decimal] = field(
        default_factory=lambda: {"Meatlovers": Decimal(12), "Vegetarian": Decimal(10)}
    )
    extra_fee: Decimal = Decimal(1)
    pay_per_km: Decimal = Decimal("0.30")

    def pizza_price(self) -> Column:
        """Look up the price by exact match on ``pizza_name``, returning null for an unpriced pizza."""
        price = lit(None)
        for name, amount in self.pizza_prices.items():
            price = when(col("pizza_name") == name, lit(amount)).otherwise(price)
        return price.cast(PIZZA_PRICE_TYPE)

    def runner_pay(self, distance_km: Column) -> Column:
        """Return the runner pay for the given distance."""
        return distance_km * lit(self.pay_per_km)


STANDARD_POINTS = PointsScheme()
STANDARD_TARIFF = Tariff()


def is_delivered() -> Column:
    """Return whether the order was delivered. Any non-null ``cancellation``, even an empty string, means it was not."""
    return col("cancellation").isNull()


def has_changes() -> Column:
    """Return whether an order line has exclusions or extras. Any non-null value counts, even if it is malformed."""
    return col("exclusions").isNotNull() | col("extras").isNotNull()


def is_member_sale() -> Column:
    """Return whether the customer was a member on ``order_date``. Membership starts on ``join_date``, inclusive."""
    return col("order_date") >= col("join_date")


def is_valid_rating() -> Column:
    """Return whether ``ratings`` is between ``MIN_RATING`` and ``MAX_RATING``, inclusive."""
    return col("ratings").between(MIN_RATING, MAX_RATING)
