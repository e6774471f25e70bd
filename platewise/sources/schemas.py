"""The declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()

RESTAURANT_TABLES = {
    "purchases": _schema(customer_id=_ID, order_date=_DATE, product_id=_ID),
    "menu": _schema(product_id=_ID, product_name=_TEXT, price=DecimalType(12, 2)),
    "members": _schema(customer_id=_ID, join_date=_DATE),
}

PIZZA_TABLES = {
    "order_lines": _schema(
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        order_time=_TIME,
        exclusions=_TEXT,
        extras=_TEXT,
    ),
    "deliveries": _schema(
        order_id=_ID,
        runner_id=_ID,
        pickup_time=_TIME,
        distance=DecimalType(6, 1),
        duration=IntegerType(),
        cancellation=_TEXT,
    ),
    "runners": _schema(runner_id=_ID, registration_date=_DATE),
    "runner_ratings": _schema(order_id=_ID, ratings=IntegerType()),
    "pizza_names": _schema(pizza_id=_ID, pizza_name=_TEXT),
    "pizza_recipes": _schema(pizza_id=_ID, toppings=_TEXT),
    "pizza_toppings": _schema(topping_id=_ID, topping_name=_TEXT),
}

FEED_TABLES = {
    "order_feed": _schema(
        message_id=_ID,
        sent_at=_TIME,
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        order_time=_TEXT,
        exclusions=_TEXT,
        extras=_TEXT,
    ),
    "delivery_feed": _schema(
        message_id=_ID,
        sent_at=_TIME,
        order_id=_ID,
        runner_id=_ID,
        pickup_time=_TEXT,
        distance=_TEXT,
        duration=_TEXT,
        cancellation=_TEXT,
    ),
}

SUPPLEMENTARY_TABLES = {
    "order_backfill": FEED_TABLES["order_feed"],
    "pizza_prices": _schema(
        pizza_id=_ID, valid_from=_DATE, valid_to=_DATE, price=DecimalType(12, 2)
    ),
    "point_redemptions": _schema(customer_id=_ID, redeemed_on=_DATE, points=LongType()),
}

SCHEMAS = RESTAURANT_TABLES | PIZZA_TABLES | FEED_TABLES | SUPPLEMENTARY_TABLES


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped declared column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"Table {table} does not match its declared schema: {'; '.join(errors)}"
        )
