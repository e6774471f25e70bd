"""Linear and logistic models with a learned offset per runner or customer.

The small set of global weights is fitted with Spark ML. The offsets scale with the number of runners or customers,
so they are fitted by aggregation, stored as tables and joined in at scoring time.
"""

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    exp,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from platewise.functions.numbers import coalesce_zero, has_multiple_values
from platewise.operators.joins import salted_join
from platewise.operators.skew import hot_keys
from platewise.sources.folders import materialize, scratch_folder
from platewise.sources.stored import StoredTable

INTERCEPT = "intercept"

# A small ridge penalty keeps the solution unique when features are collinear or constant.
_RIDGE_PENALTY = 1e-3

# A column's valid range is its 5th to 95th percentile interval, extended below and above by multiples of its width.
_CLIP_QUANTILES = [0.05, 0.95]
_WIDTHS_BELOW, _WIDTHS_ABOVE = 1, 3
_BOUND_NAMES = ("lowest", "highest")


@dataclass(frozen=True)
class OneHotFeature:
    """One-hot encoding of a ``column`` with values in ``[0, count)``, such as the hour, scaled by ``exposure``."""

    column: str
    count: int
    exposure: str = "1"

    def features(self) -> list[str]:
        """Return one SQL feature expression per level."""
        return [
            f"if({self.column} = {level}, {self.exposure}, 0)"
            for level in range(self.count)
        ]


@dataclass(frozen=True)
class Offset:
    """A learned offset per value of ``key``, multiplied by ``exposure`` and added to the score.

    ``prior`` is the shrinkage strength: the evidence needed to move an offset halfway from zero to its group mean.
    """

    name: str
    key: str
    prior: float
    exposure: str = "1"


@dataclass(frozen=True)
class ModelSpec:
    """Model definition. The label, features and exposures are SQL expressions; null features are treated as zero.

    ``inputs`` selects the columns that the features use, rounding high-cardinality ones. Examples with identical
    inputs are aggregated, so the solver's input does not grow with the history. ``known`` is a fixed component of
    the label that is not learned; ``bounds`` apply to the remainder and are fitted if omitted.

    A valid range is fitted for each ``clipped`` and ``screened`` column so that outliers cannot distort the fit.
    Out-of-range values are clipped to the nearest bound in ``clipped`` columns and set to null in ``screened`` ones.
    """

    label: str
    inputs: Sequence[str]
    features: Sequence[str]
    bounds: tuple[float, float] | None = None
    clipped: Sequence[str] = ()
    screened: Sequence[str] = ()
    levels: Sequence[OneHotFeature] = ()
    offsets: Sequence[Offset] = ()
    logistic: bool = False
    known: str = "0"

    def ranged(self) -> list[str]:
        """Return the label followed by the clipped and screened columns."""
        return [self.label, *self.clipped, *self.screened]

    def weighted(self) -> list[str]:
        """Return all feature expressions, including the expanded one-hot features."""
        return [
            *self.features,
            *(feature for one_hot in self.levels for feature in one_hot.features()),
        ]


@dataclass
class AdditiveModel:
    """A model fitted from a ``ModelSpec``."""

    spec: ModelSpec
    weights: dict[str, float]
    ranges: dict[str, tuple[float, float]]
    offsets: dict[Offset, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, spec: ModelSpec, train_df: DataFrame, model_dir: str
    ) -> "AdditiveModel":
        """Fit the weights, then each offset on the remaining residuals, and save the model to ``model_dir``.

        ``train_df`` is scanned several times, so it should be materialized.
        """
        spark = train_df.sparkSession
        weight_table = StoredTable(spark, f"{model_dir}/weights")
        version = weight_table.version() + 1
        ranges = _fit_ranges(spec, train_df)
        model = cls(
            spec,
            _fit_weights(
                spec, _handle_outliers(train_df, spec, ranges), ranges[spec.label]
            ),
            ranges,
        )
        for offset in spec.offsets:
            offset_table = StoredTable(spark, f"{model_dir}/{offset.name}")
            model.offsets[offset] = offset_table.replace(
                model._fit_offset(offset, train_df), version=version
            )
        if spec.logistic and spec.offsets:
            # Recalibrate the intercept: offsets that cancel out in log-odds still shift the mean probability.
            shift = model._newton_step("1", prior=1.0)
            model.weights[INTERCEPT] += (
                model.predict(train_df, "fitted").agg(shift).first()[0]
            )
        # Write the weights last, because ``load`` treats their version as the latest complete model.
        params = model.weights | {
            f"{bound} {name}": value
            for name in ranges
            for bound, value in zip(_BOUND_NAMES, ranges[name])
        }
        entries = arrays_zip(lit(list(params)), lit(list(params.values())))
        weight_table.replace(
            spark.range(1, numPartitions=1).select(
                inline(entries).alias("feature", "weight")
            )
        )
        return model

    @classmethod
    def load(
        cls, spark: SparkSession, spec: ModelSpec, model_dir: str
    ) -> "AdditiveModel":
        """Load the latest complete model saved by ``fit``."""
        weight_table = StoredTable(spark, f"{model_dir}/weights")
        version = weight_table.version()
        weights = dict(weight_table.read(version).collect())
        ranges = {
            name: tuple(weights.pop(f"{bound} {name}", None) for bound in _BOUND_NAMES)
            for name in spec.ranged()
        }
        if (
            set(weights) != {INTERCEPT, *spec.weighted()}
            or (None, None) in ranges.values()
        ):
            raise ValueError(f"The model in {model_dir} was fitted with other features")
        offsets = {
            offset: StoredTable(spark, f"{model_dir}/{offset.name}").read(version)
            for offset in spec.offsets
        }
        return cls(spec, weights, ranges, offsets)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add a non-null prediction as ``prediction_col``. Unseen and null keys get a zero offset."""
        score = expr(self._weighted_sum())
        joined_df = _handle_outliers(
            df.withColumn("_given", struct("*")), self.spec, self.ranges
        )
        for key in dict.fromkeys(offset.key for offset in self.offsets):
            joined_df = salted_join(
                joined_df,
                self._offsets_by(key),
                [key],
                "left",
                partial(hot_keys, df, key),
            )
        for offset in self.offsets:
            score += coalesce_zero(offset.name) * expr(_to_double_sql(offset.exposure))
        estimate = 1 / (1 + exp(-score)) if self.spec.logistic else score
        prediction = _clip(estimate, self.ranges[self.spec.label]) + _known(self.spec)
        return joined_df.select("_given.*", prediction.alias(prediction_col))

    def _offsets_by(self, key: str) -> DataFrame:
        """Combine all offsets for ``key`` into one wide table, so that scoring needs only one join per key."""
        offset_dfs = [
            offset_df for offset, offset_df in self.offsets.items() if offset.key == key
        ]
        if len(offset_dfs) == 1:
            return offset_dfs[0]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), offset_dfs
        )
        return union_df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in union_df.drop(key).columns)
        )

    def _weighted_sum(self) -> str:
        """Build the SQL for the score without offsets. One-hot weights are looked up; a null level gets their mean."""
        terms = [f"{self.weights[INTERCEPT]!r}D"]
        terms += [
            f"{self.weights[feature]!r}D * {_to_double_sql(feature)}"
            for feature in self.spec.features
        ]
        for one_hot in self.spec.levels:
            weights = [self.weights[feature] for feature in one_hot.features()]
            weights_sql = ", ".join(f"{weight!r}D" for weight in weights)
            lookup_sql = f"coalesce(get(array({weights_sql}), {one_hot.column}), {statistics.fmean(weights)!r}D)"
            terms.append(f"{lookup_sql} * {_to_double_sql(one_hot.exposure)}")
        return " + ".join(terms)

    def _fit_offset(self, offset: Offset, train_df: DataFrame) -> DataFrame:
        scored_df = self.predict(train_df.filter(isnotnull(offset.key)), "fitted")
        return scored_df.groupBy(offset.key).agg(
            self._newton_step(offset.exposure, offset.prior).alias(offset.name)
        )

    def _newton_step(self, exposure_sql: str, prior: float) -> Column:
        """Return an aggregate over ``fitted`` that computes one Newton update of the score. Exact for linear models."""
        fitted = col("fitted") - _known(self.spec)
        exposure = expr(_to_double_sql(exposure_sql))
        curvature = fitted * (1 - fitted) if self.spec.logistic else lit(1)
        gradient = F.sum(
            exposure
            * (_clip(_target_column(self.spec), self.ranges[self.spec.label]) - fitted)
        )
        return coalesce_zero(
            gradient / (F.sum(exposure * exposure * curvature) + prior)
        )


def _fit_ranges(spec: ModelSpec, train_df: DataFrame) -> dict[str, tuple[float, float]]:
    def estimate_range(column: Column) -> Column:
        quantiles = percentile_approx(column, _CLIP_QUANTILES, 1_000)
        width = quantiles[1] - quantiles[0]
        lower_bound = greatest(quantiles[0] - _WIDTHS_BELOW * width, F.min(column))
        return array(
            coalesce_zero(lower_bound),
            coalesce_zero(quantiles[1] + _WIDTHS_ABOVE * width),
        )

    columns = [
        _target_column(spec),
        *(col(name).cast("double") for name in spec.ranged()[1:]),
    ]
    ranges = dict(
        zip(
            spec.ranged(),
            map(tuple, train_df.agg(*map(estimate_range, columns)).first()),
        )
    )
    return ranges | ({spec.label: spec.bounds} if spec.bounds else {})


def _handle_outliers(
    df: DataFrame, spec: ModelSpec, ranges: dict[str, tuple[float, float]]
) -> DataFrame:
    clipped_cols = {
        name: when(isnotnull(name), _clip(col(name), ranges[name]))
        for name in spec.clipped
    }
    screened_cols = {
        name: when(col(name).between(*ranges[name]), col(name))
        for name in spec.screened
    }
    return df.withColumns(clipped_cols | screened_cols)


def _fit_weights(
    spec: ModelSpec, train_df: DataFrame, bounds: tuple[float, float]
) -> dict[str, float]:
    labelled_df = train_df.select(
        *map(expr, spec.inputs), _clip(_target_column(spec), bounds).alias("outcome")
    )
    group_cols = labelled_df.columns if spec.logistic else labelled_df.columns[:-1]
    features = spec.weighted()
    vector = array_to_vector(expr(f"array({', '.join(map(_to_double_sql, features))})"))
    with scratch_folder(train_df.sparkSession, "pools") as scratch_dir:
        grouped_df = labelled_df.groupBy(*group_cols).agg(
            avg("outcome").alias("label"), F.count("*").alias("examples")
        )
        materialized_df = materialize(grouped_df, scratch_dir)
        mean_label, label_varies = materialized_df.agg(
            avg("label"), has_multiple_values("label")
        ).first()
        if not label_varies:
            constant_label = sum(bounds) / 2 if mean_label is None else mean_label
            return {INTERCEPT: _constant_score(spec, constant_label)} | dict.fromkeys(
                features, 0.0
            )
        estimator = (
            LogisticRegression(tol=1e-5)
            if spec.logistic
            else LinearRegression(solver="normal")
        )
        model = (
            estimator.setRegParam(_RIDGE_PENALTY)
            .setWeightCol("examples")
            .fit(materialized_df.withColumn("features", vector))
        )
    return {INTERCEPT: model.intercept} | dict(
        zip(features, model.coefficients.toArray().tolist())
    )


def _constant_score(spec: ModelSpec, label: float) -> float:
    """Return the score that predicts a constant ``label``, as smoothed log-odds for logistic models."""
    return (
        math.log((label + _RIDGE_PENALTY) / (1 - label + _RIDGE_PENALTY))
        if spec.logistic
        else label
    )


def _target_column(spec: ModelSpec) -> Column:
    """Return the training target: the label minus its known component."""
    return expr(spec.label).cast("double") - _known(spec)


def _known(spec: ModelSpec) -> Column:
    return expr(_to_double_sql(spec.known))


def _clip(value: Column, bounds: tuple[float, float]) -> Column:
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))


def _to_double_sql(expression: str) -> str:
    return f"coalesce(cast({expression} as double), 0D)"
