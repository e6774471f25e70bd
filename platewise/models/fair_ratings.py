"""Runner ratings adjusted for customer rating bias.

An order's score is modelled as the global mean plus a runner offset plus a customer offset, fitted by ridge
regression. Customer offsets have a closed form given the runner offsets, which leaves one linear equation per
runner. That system is solved with the conjugate gradient method, with every vector held in a DataFrame.
"""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from platewise.operators.joins import salted_join
from platewise.operators.skew import hot_keys
from platewise.reports.ratings import aggregate_ratings
from platewise.rules import is_delivered
from platewise.sources.folders import materialize, scratch_folder
from platewise.sources.inputs import read_tables

MAX_ITERATIONS = 500


def build_order_scores(
    ratings_df: DataFrame, deliveries_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return the runner, customer and mean valid rating (``score``) of each delivered order that has all three."""
    valid_lines_df = order_lines_df.filter(isnotnull("customer_id"))
    order_customers_df = valid_lines_df.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    return (
        deliveries_df.filter(is_delivered() & isnotnull("runner_id"))
        .join(aggregate_ratings(ratings_df), "order_id")
        .join(order_customers_df, "order_id")
        .select("runner_id", "customer_id", col("mean_rating").alias("score"))
    )


def adjust_ratings(
    scores_df: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return each runner's raw and adjusted rating. The adjusted rating is within ``tolerance`` of the exact fit."""
    pair_totals_df = scores_df.groupBy("runner_id", "customer_id").agg(
        count("*").alias("orders"), F.sum("score").alias("total")
    )
    with scratch_folder(scores_df.sparkSession, "fair-ratings") as scratch_dir:
        pairs_df = materialize(pair_totals_df, scratch_dir)
        global_mean = pairs_df.agg(F.sum("total") / F.sum("orders")).first()[0] or 0.0
        solution_df = _solve_conjugate_gradient(
            _RunnerEquations(pairs_df, global_mean, penalty), tolerance, scratch_dir
        )
        adjusted_rating = (col("offset") + global_mean).alias("adjusted_rating")
        return materialize(
            solution_df.select(
                "runner_id", "rated_orders", "raw_rating", adjusted_rating
            )
        )


def adjusted_runner_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each rated runner's mean rating, both raw and adjusted for customer bias."""
    return adjust_ratings(
        build_order_scores(
            *read_tables(
                spark, input_dir, "runner_ratings", "deliveries", "order_lines"
            )
        )
    )


class _RunnerEquations:
    """Linear system for the runner offsets, defined by the order count and score total of each runner-customer pair."""

    def __init__(self, pairs_df: DataFrame, global_mean: float, penalty: float):
        self.pairs = pairs_df
        self.mean = global_mean
        self.penalty = penalty
        self.find_hot = {
            key: cache(partial(hot_keys, pairs_df, key))
            for key in ("runner_id", "customer_id")
        }

    def start(self) -> DataFrame:
        """Return the initial solver state: a zero ``offset``, the ``residual`` and the ``diagonal`` entry per runner.

        ``margin`` is the row's diagonal dominance margin. The error in any offset is bounded by the largest ratio
        of absolute residual to margin.
        """
        order_count = col("orders")
        centered_total = col("total") - col("orders") * self.mean
        customer_stats_df = self.pairs.groupBy("customer_id").agg(
            (F.sum(order_count) + self.penalty).alias("weight"),
            F.sum(centered_total).alias("customer_surplus"),
        )
        order_share = order_count / col("weight")
        return (
            self._attach(customer_stats_df, "customer_id")
            .groupBy("runner_id")
            .agg(
                F.sum(order_count).alias("rated_orders"),
                (F.sum("total") / F.sum(order_count)).alias("raw_rating"),
                F.sum(centered_total - order_share * col("customer_surplus")).alias(
                    "residual"
                ),
                (F.sum(order_count * (1 - order_share)) + self.penalty).alias(
                    "diagonal"
                ),
                ((F.sum(order_share) + 1) * self.penalty).alias("margin"),
            )
            .withColumn("offset", lit(0.0))
        )

    def multiply(self, state_df: DataFrame) -> DataFrame:
        """Add an ``image`` column holding the product of the system matrix and the ``direction`` vector."""
        order_count = col("orders")
        customer_terms_df = (
            self._attach(state_df.select("runner_id", "direction"), "runner_id")
            .groupBy("customer_id")
            .agg(
                (
                    F.sum(order_count * col("direction"))
                    / (F.sum(order_count) + self.penalty)
                ).alias("reaction")
            )
        )
        corrections_df = (
            self._attach(customer_terms_df, "customer_id")
            .groupBy("runner_id")
            .agg(F.sum(order_count * col("reaction")).alias("absorbed"))
        )
        matvec = (col("rated_orders") + self.penalty) * col("direction") - col(
            "absorbed"
        )
        return (
            state_df.join(corrections_df, "runner_id")
            .withColumn("image", matvec)
            .drop("absorbed")
        )

    def _attach(self, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return salted_join(
            self.pairs, lookup_df, [join_key], find_hot=self.find_hot[join_key]
        )


def _solve_conjugate_gradient(
    equations: _RunnerEquations, tolerance: float, scratch_dir: str
) -> DataFrame:
    """Run preconditioned conjugate gradient. Each iteration is materialized to truncate lineage and survive executor loss."""
    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "diagonal")
    )
    agg_exprs = [
        F.max(F.abs(residual) / col("margin")),
        F.sum(residual * residual / diagonal),
        F.sum(direction * matvec),
        F.sum(residual * matvec / diagonal),
        F.sum(matvec * matvec / diagonal),
    ]
    state_df = materialize(
        equations.start().withColumn("direction", residual / diagonal), scratch_dir
    )
    for _ in range(MAX_ITERATIONS):
        state_df = materialize(equations.multiply(state_df), scratch_dir)
        error_bound, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state_df.agg(*agg_exprs).first()
        )
        if error_bound is None or error_bound <= tolerance:
            return state_df
        step_size = residual_norm_sq / curvature
        # Derive the next squared preconditioned residual norm from these aggregates to avoid a second pass per iteration.
        next_norm_sq = max(
            residual_norm_sq
            - 2 * step_size * cross_term
            + step_size * step_size * matvec_norm_sq,
            0.0,
        )
        state_df = state_df.withColumn("offset", col("offset") + step_size * direction)
        state_df = state_df.withColumn("residual", residual - step_size * matvec)
        state_df = state_df.withColumn(
            "direction",
            residual / diagonal + next_norm_sq / residual_norm_sq * direction,
        )
    raise RuntimeError(f"Adjusted ratings did not settle within {MAX_ITERATIONS} steps")
