"""Imputation and standardization, fitted on training data and applied to any DataFrame.

Null, NaN and infinite values count as missing.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import to_double_array, finite_or_null
from gradewatch.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_finite_values,
)
from gradewatch.operators.validation import require_numeric
from gradewatch.session import run_concurrently, create_small_df
from gradewatch.settings import PreprocessingSettings

STATISTICS_SCHEMA = """feature_name string, strategy string, observed_count bigint,
    missing_count bigint, fill_value double, scaler_mean double, scaler_scale double"""


@dataclass(frozen=True)
class FeatureStatistics:
    """Imputation and scaling parameters for one feature, with optional metadata about the fit."""

    feature_name: str
    fill_value: float
    scaler_mean: float
    scaler_scale: float
    strategy: str | None = None
    observed_count: int | None = None
    missing_count: int | None = None


@dataclass(frozen=True)
class Preprocessor:
    """A fitted imputer and scaler. The transform is a projection, so rows are independent."""

    statistics: tuple[FeatureStatistics, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        settings: PreprocessingSettings,
        row_count: int | None = None,
    ) -> "Preprocessor":
        return fit_preprocessors(
            train, features, [settings.strategy], settings.scale, row_count
        )[0]

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> "Preprocessor":
        """Load from the output of ``to_table``, which must have exactly one row per feature."""
        rows = df.take(len(features) + 1)
        if sorted(row.feature_name for row in rows) != sorted(features):
            raise ValueError(
                f"the preprocessor was not fitted on exactly {list(features)}"
            )
        stats_by_name = {
            row.feature_name: FeatureStatistics(**row.asDict()) for row in rows
        }
        return cls(tuple(stats_by_name[name] for name in features))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature, ready to be saved."""
        return create_small_df(
            spark, list(map(asdict, self.statistics)), STATISTICS_SCHEMA
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its imputed and scaled value, which is always finite."""
        require_numeric(df, [feature.feature_name for feature in self.statistics])
        max_double = sql.double(sys.float_info.max)
        columns = {}
        for feature in self.statistics:
            value = f"double({sql.quoted(feature.feature_name)})"
            imputed = f"if(abs({value}) <= {max_double}, {value}, {sql.double(feature.fill_value)})"
            centred = f"{imputed} - {sql.double(feature.scaler_mean)}"
            scaled = f"({centred}) / {sql.double(feature.scaler_scale)}"
            columns[feature.feature_name] = F.expr(
                f"greatest(-{max_double}, least({max_double}, {scaled}))"
            )
        return df.withColumns(columns)


def fit_preprocessors(
    train: DataFrame,
    features: Sequence[str],
    strategies: Sequence[str],
    scale: bool = True,
    row_count: int | None = None,
) -> list[Preprocessor]:
    """Fit one preprocessor per imputation strategy.

    The mean and standard deviation after imputation are derived from the observed moments, so all
    strategies share one pass to compute them. Passing a known ``row_count`` saves another pass.
    """
    require_numeric(train, features)
    fill_fns = {
        "median": partial(_compute_medians, row_count=row_count),
        "most_frequent": _compute_modes,
    }
    extra_pass_strategies = [
        strategy for strategy in strategies if strategy in fill_fns
    ]
    moments, *fill_results = run_concurrently(
        train.sparkSession,
        [
            partial(
                _compute_moments, train, features, "approximate_median" in strategies
            ),
            *[
                partial(fill_fns[strategy], train, features)
                for strategy in extra_pass_strategies
            ],
        ],
    )
    if empty_features := [
        name for index, name in enumerate(features) if index not in moments
    ]:
        raise ValueError(f"no training value to fit on for {empty_features}")
    fill_values = dict(zip(extra_pass_strategies, fill_results))

    def build_statistics(strategy: str, index: int) -> FeatureStatistics:
        observed = moments[index]
        fill_value = (
            fill_values[strategy][index]
            if strategy in fill_values
            else observed[strategy]
        )
        mean, stddev = (
            _moments_after_imputation(observed, fill_value) if scale else (0.0, 1.0)
        )
        counts = observed.observed_count, observed.missing_count
        return FeatureStatistics(
            features[index], fill_value, mean, stddev or 1.0, strategy, *counts
        )

    return [
        Preprocessor(
            tuple(build_statistics(strategy, index) for index in range(len(features)))
        )
        for strategy in strategies
    ]


def _compute_moments(
    train: DataFrame, features: Sequence[str], sketch_median: bool
) -> dict[int, Row]:
    unpivoted = train.select(
        F.posexplode(to_double_array(features)).alias("column_no", "value")
    )
    sketches = [approximate_quantiles("value", 2)[0].alias("approximate_median")]
    moments = (
        unpivoted.withColumn("value", finite_or_null("value"))
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS observed_count"),
            F.expr("count(*) - count(value) AS missing_count"),
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr("if(min(value) = max(value), 0D, var_pop(value)) AS variance"),
            *(sketches if sketch_median else []),
        )
    )
    return {
        row.column_no: row for row in moments.filter("observed_count > 0").collect()
    }


def _compute_medians(
    train: DataFrame, features: Sequence[str], row_count: int | None
) -> dict[int, float]:
    quantiles = exact_quantiles(train, features, 2, row_count=row_count)
    return dict(quantiles.selectExpr("column_no", "quantiles[1]").collect())


def _compute_modes(train: DataFrame, features: Sequence[str]) -> dict[int, float]:
    """Return the most frequent value of each feature, breaking ties by the smallest value."""
    frequencies = (
        unpivot_finite_values(train, features).groupBy("column_no", "value").count()
    )
    modes = frequencies.groupBy("column_no").agg(
        F.expr("min(struct(-count, value)).value")
    )
    return dict(modes.collect())


def _moments_after_imputation(observed: Row, fill_value: float) -> tuple[float, float]:
    """Return the pooled mean and population standard deviation of observed and imputed values."""
    missing_ratio = observed.missing_count / (
        observed.missing_count + observed.observed_count
    )
    delta = fill_value - observed.mean
    variance = (1 - missing_ratio) * (observed.variance + missing_ratio * delta * delta)
    return observed.mean + missing_ratio * delta, math.sqrt(variance)
