"""Independent evaluation metrics, computed in DuckDB and NumPy, for results that have no SQL definition."""

import numpy as np
import pandas as pd

from tests.comparison import connect_duckdb


def run_sql(input_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(input_dir).sql(sql).df()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def build_purchase_matrix(input_dir: str, condition: str = "true") -> pd.DataFrame:
    """Return units purchased, with one row per customer and one column per product."""
    counts = run_sql(
        input_dir,
        f"""SELECT customer_id, product_id, count(*) AS units FROM purchases
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {condition} GROUP BY ALL""",
    )
    return counts.pivot(
        index="customer_id", columns="product_id", values="units"
    ).fillna(0)


def delivery_time_error_ratio(result: pd.DataFrame, input_dir: str) -> float:
    """Return the mean absolute error relative to a baseline that always predicts the training median."""
    median = run_sql(
        input_dir,
        """SELECT median(date_diff('second', placed, pickup_time) / 60 + duration)
           FROM deliveries
           JOIN (SELECT order_id, min(order_time) AS placed FROM order_lines GROUP BY ALL) USING (order_id)
           WHERE cancellation IS NULL AND distance IS NOT NULL AND placed < '2022-01-01'""",
    ).iat[0, 0]
    return (result.actual_minutes - result.predicted_minutes).abs().sum() / (
        result.actual_minutes - median
    ).abs().sum()


def rating_error_ratio(result: pd.DataFrame, input_dir: str) -> float:
    """Return the root mean squared error relative to a baseline that always predicts the training mean."""
    mean = run_sql(
        input_dir,
        """SELECT avg(ratings) AS score FROM deliveries JOIN runner_ratings USING (order_id)
           WHERE cancellation IS NULL AND pickup_time < '2022-01-01' AND ratings BETWEEN 1 AND 5 GROUP BY order_id""",
    ).score.mean()
    rated = result.dropna()
    return np.linalg.norm(
        rated.actual_rating - rated.predicted_rating
    ) / np.linalg.norm(rated.actual_rating - mean)


def forecast_error_ratio(result: pd.DataFrame, input_dir: str) -> float:
    """Return the total absolute error relative to a baseline that forecasts each pizza's February daily mean."""
    february_means = run_sql(
        input_dir,
        """SELECT pizza_id, count(*) / 28 AS mean FROM order_lines
           WHERE strftime(order_time, '%Y-%m') = '2022-02' GROUP BY ALL""",
    )
    baseline = result.pizza_id.map(february_means.set_index("pizza_id")["mean"]).fillna(
        0
    )
    return (result.actual_pizzas - result.forecast_pizzas).abs().sum() / (
        result.actual_pizzas - baseline
    ).abs().sum()


def segment_spread_ratio(result: pd.DataFrame, input_dir: str) -> float:
    """Return the within-segment sum of squares divided by the total sum of squares."""
    units = build_purchase_matrix(input_dir)
    normalized = units.div(np.linalg.norm(units, axis=1), axis=0)
    centroids = normalized.groupby(result.set_index("customer_id").segment).transform(
        "mean"
    )
    return ((normalized - centroids) ** 2).sum().sum() / (
        (normalized - normalized.mean()) ** 2
    ).sum().sum()


def recommendation_hit_ratio(result: pd.DataFrame, input_dir: str) -> float:
    """Return the hit rate relative to recommending the five most popular items each customer has not yet purchased."""
    menu_filter = "product_id IN (SELECT product_id FROM menu)"
    purchased = (
        build_purchase_matrix(input_dir, f"{menu_filter} AND order_date < '2022-01-01'")
        > 0
    )
    held_out = run_sql(
        input_dir,
        "SELECT DISTINCT customer_id, product_id FROM purchases WHERE order_date >= '2022-01-01'",
    )
    not_purchased = ~purchased[
        purchased.sum().sort_values(ascending=False, kind="stable").index
    ]
    is_top_five = (not_purchased & (not_purchased.cumsum(axis=1) <= 5)).stack()
    baseline = is_top_five[is_top_five].index.to_frame(index=False)
    return (
        result.merge(held_out).customer_id.nunique()
        / baseline.merge(held_out).customer_id.nunique()
    )


def compute_jaccard_matrix(input_dir: str) -> pd.DataFrame:
    """Return Jaccard similarities of non-members (rows) to members (columns), each with at least five products."""
    purchased = (build_purchase_matrix(input_dir) > 0).astype(float)
    purchased = purchased[purchased.sum(axis=1) >= 5]
    is_member = purchased.index.isin(
        run_sql(input_dir, "SELECT customer_id FROM members").customer_id
    )
    non_members = purchased[~is_member]
    members = purchased[is_member]
    intersection = non_members @ members.T
    return intersection / (
        np.add.outer(non_members.sum(axis=1).to_numpy(), members.sum(axis=1).to_numpy())
        - intersection
    )


def exact_adjusted_ratings(input_dir: str) -> pd.DataFrame:
    """Return adjusted runner ratings by solving the ridge normal equations for runner and customer offsets."""
    orders = run_sql(
        input_dir,
        """SELECT runner_id, customer_id, score FROM deliveries
           JOIN (SELECT order_id, min(customer_id) AS customer_id FROM order_lines GROUP BY ALL) USING (order_id)
           JOIN (SELECT order_id, avg(ratings) AS score FROM runner_ratings WHERE ratings BETWEEN 1 AND 5 GROUP BY ALL)
               USING (order_id)
           WHERE cancellation IS NULL AND runner_id IS NOT NULL AND customer_id IS NOT NULL""",
    )
    runners = orders.groupby("runner_id").score.agg(
        rated_orders="count", raw_rating="mean"
    )
    design = np.hstack(
        [
            pd.get_dummies(orders[key], dtype=float)
            for key in ("runner_id", "customer_id")
        ]
    )
    mean = orders.score.mean()
    offsets = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (orders.score - mean),
    )
    return runners.assign(adjusted_rating=mean + offsets[: len(runners)])
