"""Generate small random input tables full of edge cases, satisfying only the declared key constraints.

Values come from narrow ranges, so ties, duplicates and boundary cases are common. Large tables are skewed, with
a third of their rows on one key. All names and malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta

PRODUCT_NAMES = [
    "sushi",
    "Sushi",
    "sushi ",
    "ramen",
    "ramen",
    "Äpfel",
    "",
    "🌶 soup",
    "ｘo",
    "a, b",
    "zest",
    "Basil",
]
PIZZA_NAMES = [
    "Meatlovers",
    "Vegetarian",
    "Vegetarian",
    "vegetarian",
    "Meatlovers ",
    "月の庭",
    "A - B",
]
RECIPES = ["1, 2, 3", "4,4,5,9,8", "77, 404", "2, 12, x, 007", "6", "", "11, 10, 1"]
ID_LISTS = [
    *[
        "1",
        "2, 1",
        "1, 2, 3",
        "4, 4",
        "5,4",
        "6",
        "8, 9",
        " 3 ,  12 ",
        "007",
        "7",
        "99",
        "1, 99",
        "0",
    ],
    *[
        "",
        " ",
        ",",
        "1,",
        ",2",
        "1,,2",
        "1 2",
        "-1",
        "+1",
        "1.0",
        "none",
        "null",
        "NaN",
        "٣",
        "1\n",
        "1,\t2",
    ],
    *["9" * 18, "9" * 19, "0" * 18 + "1", ", ".join(["2", "5"] * 60)],
]
CANCELLATION_REASONS = [
    "Customer",
    "",
    " ",
    'said "no"\nand left',
    " null ",
    "NaN",
    "雨",
]
BAD_TIMES = [
    *[
        "",
        " ",
        "NULL",
        "nan",
        "soon",
        "2021-03-14",
        "14/03/2021 02:30",
        "1615689000",
        "2021-3-14 02:30:00",
    ],
    *[
        "2021-02-29 10:00:00",
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "2021-13-01 00:00:00",
    ],
    *[
        "2021-03-14t02:30:00",
        "2021-03-14 02:30:00.5",
        "2021-03-14 02:30:00Z",
        "2021-03-14 02:30:00\n",
    ],
]
DISTANCES = [
    *["6.4km", "7 KM", " 12.2 ", "0", "99999.9  km", "007"],
    *["7,5 km", "1.25", "1.", "-3", "km", "123456", "", "Null"],
]
DURATIONS = [
    *["16 minutes", "41min", "24", "1 Minute", " 0 MINS ", "99999"],
    *["0:35", "3 m", "2.5", "5 minutess", "nan", ""],
]

# Cover New York's spring DST gap and autumn DST overlap, a month boundary and a year boundary.
BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 1),
    datetime(2021, 11, 7),
    datetime(2021, 1, 31, 22),
    datetime(2021, 12, 31, 22),
]
BASE_DATES = [
    date(2020, 12, 26),
    date(2021, 1, 24),
    date(2021, 9, 28),
    date(2021, 12, 27),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_restaurant_tables(rng)
        | _generate_pizza_tables(rng)
        | _generate_feed_tables(rng)
        | _generate_supplementary_tables(rng)
    )


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.1) -> object:
        return None if self.random() < null_probability else value

    def key(self, max_key: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(-1, max_key)

    def order(self, max_key: int = 110) -> int:
        return 3_000_000_000 + self.key(max_key)

    def day(self) -> date:
        return self.choice(BASE_DATES) + timedelta(self.randrange(12))

    def moment(self, order_id: int, fractions: bool = True) -> datetime:
        seconds = self.choice([0, 0, 0, 1, 50, 59.999999 if fractions else 59])
        return BASE_TIMESTAMPS[order_id % len(BASE_TIMESTAMPS)] + timedelta(
            minutes=30 * self.randrange(10), seconds=seconds
        )

    def time_text(self, order_id: int) -> str | None:
        valid_time = self.moment(order_id, fractions=False).isoformat(
            self.choice(" T")
        ) + self.choice(["", "  "])
        return self.maybe(
            self.choice(BAD_TIMES) if self.random() < 0.25 else valid_time, 0.05
        )

    def id_list(self) -> str | None:
        return self.maybe(self.choice(ID_LISTS), 0.45)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 8) + [self.choice(rows)] * 20
        self.shuffle(rows)
        return rows


def _generate_restaurant_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    prices = ["0.00", "0.01", "4.35", "10.00", "12.99", "-2.50"]
    purchases = [
        (rng.maybe(rng.key(40)), rng.maybe(rng.day()), rng.maybe(rng.key(14)))
        for _ in range(500)
    ]
    return {
        "purchases": rng.with_copies(purchases),
        "menu": [
            (id_, name, rng.maybe(rng.choice(prices), 0.2))
            for id_, name in enumerate(PRODUCT_NAMES, 1)
        ],
        "members": [(id_, rng.maybe(rng.day())) for id_ in range(1, 50, 2)],
    }


def _generate_pizza_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_order_line(order_id: int) -> tuple:
        ids = (order_id, rng.maybe(rng.key(12)), rng.maybe(rng.key(9)))
        return (*ids, rng.maybe(rng.moment(order_id)), rng.id_list(), rng.id_list())

    def make_delivery(order_id: int) -> tuple:
        distance = rng.choice(["0.0", "0.1", "0.5", "6.7", "13.4", "-1.1", "99999.9"])
        duration = rng.choice([0, 7, 16, 30, 30, 48, 60, 120, 400, 4000, -16])
        values = map(rng.maybe, (rng.key(8), rng.moment(order_id), distance, duration))
        return (order_id, *values, rng.maybe(rng.choice(CANCELLATION_REASONS), 0.75))

    ratings = [
        (rng.maybe(rng.order(130)), rng.maybe(rng.randint(0, 6))) for _ in range(200)
    ]
    return {
        "order_lines": rng.with_copies(
            [make_order_line(rng.order()) for _ in range(450)]
        ),
        "deliveries": [
            make_delivery(3_000_000_000 + number)
            for number in range(1, 125)
            if number % 13
        ],
        "runners": [(id_, rng.maybe(rng.day())) for id_ in range(1, 40) if id_ != 4],
        "runner_ratings": rng.with_copies(ratings),
        "pizza_names": list(zip([1, 2, 3, 4, 5, 6, 8], PIZZA_NAMES)),
        "pizza_recipes": list(enumerate(RECIPES, 1)),
        "pizza_toppings": list(enumerate(PRODUCT_NAMES, 1)),
    }


def _generate_feed_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_order_message(message_id: int, order_id: int) -> tuple:
        ids = map(rng.maybe, (order_id, rng.key(15), rng.key(9)))
        return (
            message_id,
            rng.moment(0),
            *ids,
            rng.time_text(order_id),
            rng.id_list(),
            rng.id_list(),
        )

    def make_delivery_message(message_id: int, order_id: int) -> tuple:
        values = (
            order_id,
            rng.key(25),
            rng.time_text(order_id),
            rng.choice(DISTANCES),
            rng.choice(DURATIONS),
        )
        return (
            message_id,
            rng.moment(0),
            *map(rng.maybe, values),
            rng.maybe(rng.choice(CANCELLATION_REASONS), 0.3),
        )

    message_ids = rng.sample(range(1_000), 300)
    return {
        "order_feed": rng.with_copies(
            [make_order_message(id_, rng.order(140)) for id_ in message_ids]
        ),
        "delivery_feed": rng.with_copies(
            [make_delivery_message(id_, rng.order(140)) for id_ in message_ids]
        ),
    }


def _generate_supplementary_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_order_date() -> date:
        return rng.choice(BASE_TIMESTAMPS).date() + timedelta(rng.randint(-1, 2))

    def make_redemption() -> tuple:
        redemption_date = rng.day() + timedelta(rng.choice([0, 0, 364, 365]))
        points = rng.choice([-5, 0, 1, 30, 150, 2**63 - 1])
        return tuple(map(rng.maybe, (rng.key(45), redemption_date, points)))

    amounts = ["0.00", "8.50", "9.99", "12.00", None]
    prices = [
        (
            rng.key(9),
            make_order_date(),
            rng.maybe(make_order_date(), 0.3),
            rng.choice(amounts),
        )
        for _ in range(60)
    ]
    return {
        "order_backfill": _generate_feed_tables(rng)["order_feed"],
        "pizza_prices": rng.with_copies(prices),
        "point_redemptions": rng.with_copies([make_redemption() for _ in range(250)]),
    }
