"""Measure drift between reference and production data with the population stability index (PSI).

Each feature is binned at the reference quantiles. Each dataset is then aggregated in a single pass
to one histogram per feature, and all metrics are computed from those few rows. Features are
identified by ``column_no``, their index in the feature list.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import all_finite, to_double_array
from gradewatch.functions.rules import is_label
from gradewatch.operators.joins import lookup_join
from gradewatch.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_finite_values,
)
from gradewatch.operators.validation import require_numeric
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.session import materialize
from gradewatch.settings import DriftSettings

# Lower bound on a bin's share of rows, which keeps the PSI term of an empty bin finite.
SHARE_FLOOR = 1e-6

# Ordered by increasing severity.
STATUSES = ("INSUFFICIENT_DATA", "STABLE", "WARNING", "DRIFTED")

EMPTY_REFERENCE_MESSAGE = (
    "the drift reference has no row in which all features are finite"
)


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows whose features are all finite. Drift is never measured on imputed values."""
    require_numeric(df, features)
    return df.filter(all_finite(features))


def extract_production_inputs(
    prediction_log: DataFrame, features: Sequence[str]
) -> DataFrame:
    """The successful predictions with complete inputs, each feature in a column of its own."""
    inputs = prediction_log.filter("success").select("*", "input_features.*")
    if "other_features" in prediction_log.columns:
        # Persisted logs use this column for counts that are fractional or exceed 64 bits.
        other_features = F.col("other_features")
        inputs = inputs.withColumns(
            {name: F.coalesce(name, other_features[name]) for name in features}
        )
    return filter_complete_rows(inputs, features)


def _inner_cuts(quantiles: str, minimum: str, maximum: str) -> Column:
    interior_cuts = f"filter({quantiles}, cut -> cut > {minimum} AND cut < {maximum})"
    return F.expr(f"array_distinct({interior_cuts}) AS cuts")


def compute_exact_cuts(
    reference: DataFrame,
    features: Sequence[str],
    bin_count: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each feature's distinct quantiles strictly between its minimum and maximum."""
    quantiles = exact_quantiles(reference, features, bin_count, by=by)
    cuts = _inner_cuts("quantiles", "quantiles[0]", f"quantiles[{bin_count}]")
    return quantiles.select(*by, "column_no", cuts)


def compute_approximate_cuts(
    reference: DataFrame, features: Sequence[str], bin_count: int
) -> DataFrame:
    """Approximate ``compute_exact_cuts`` in one pass, also returning the sketched ``quantiles``."""
    grouped_values = unpivot_finite_values(reference, features).groupBy("column_no")
    return grouped_values.agg(
        approximate_quantiles("value", bin_count).alias("quantiles"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ).select("column_no", "quantiles", _inner_cuts("quantiles", "minimum", "maximum"))


def feature_name(features: Sequence[str]) -> Column:
    """Look up the feature name for ``column_no``."""
    return F.get(sql.string_array(features), "column_no").alias("feature_name")


def bin_edges(cuts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per bin with inclusive lower and exclusive upper edges; null is unbounded."""
    bins = cuts.select(
        feature_name(features),
        "cuts",
        F.expr("explode(sequence(1, size(cuts) + 1)) AS bin_no"),
    )
    return bins.selectExpr(
        "feature_name",
        "bin_no",
        "get(cuts, bin_no - 2) AS lower_edge",
        "get(cuts, bin_no - 1) AS upper_edge",
        "size(cuts) + 1 AS bin_count",
    )


def cuts_from_edges(edges: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert the output of ``bin_edges`` back to cut points, for jobs that load saved edges."""
    column_no = F.array_position(sql.string_array(features), F.col("feature_name")) - 1
    return (
        edges.groupBy(column_no.cast("int").alias("column_no"))
        .agg(F.sort_array(F.collect_list("upper_edge")).alias("cuts"))
        .filter("column_no >= 0")
    )


@dataclass(frozen=True)
class Bins:
    """Bin definitions. ``cuts`` holds up to ``most_cuts`` ascending cut points per feature."""

    features: Sequence[str]
    cuts: Column
    most_cuts: int

    @classmethod
    def fixed(cls, cuts: DataFrame, features: Sequence[str]) -> "Bins":
        """Build bins with literal cut points shared by all rows. ``cuts`` has one row per feature."""
        cuts_by_feature = dict(cuts.select("column_no", "cuts").collect())
        if len(cuts_by_feature) < len(features):
            raise ValueError(EMPTY_REFERENCE_MESSAGE)
        cut_lists = [cuts_by_feature[column_no] for column_no in range(len(features))]
        cuts_literal = sql.array(
            sql.array(map(sql.double, values)) for values in cut_lists
        )
        cuts_col = F.expr(f"CAST({cuts_literal} AS ARRAY<ARRAY<DOUBLE>>)")
        return cls(features, cuts_col, max(map(len, cut_lists)))

    def histograms(
        self, df: DataFrame, prefix: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``prefix``_count, _mean, _std and _bins (bin counts) per group and feature.

        Counting values at or above each cut point, rather than grouping by bin, keeps empty bins.
        The aggregates merge across partitions and micro-batches, so ``df`` may be a stream.
        """
        values_df = df.select(
            "*",
            F.posexplode(to_double_array(self.features)).alias("column_no", "_value"),
        )
        values_df = values_df.select(
            *by, "column_no", "_value", F.get(self.cuts, "column_no").alias("_cuts")
        )
        tail_counts = [
            f"count_if(_value >= get(_cuts, {i}))" for i in range(self.most_cuts)
        ]
        cumulative_counts = ["count(*)", *tail_counts, "0"]
        bin_counts = sql.array(
            f"{lower} - {upper}"
            for lower, upper in zip(cumulative_counts, cumulative_counts[1:])
        )
        return values_df.groupBy(*by, "column_no").agg(
            F.expr(f"count(*) AS {prefix}_count"),
            F.expr(f"avg(_value) AS {prefix}_mean"),
            F.expr(
                f"if(min(_value) = max(_value), 0D, stddev_pop(_value)) AS {prefix}_std"
            ),
            F.expr(f"slice({bin_counts}, 1, max(size(_cuts)) + 1) AS {prefix}_bins"),
        )


def floored_share(count: Column | str, total: Column | str) -> Column:
    """Return a bin's share of rows, floored at ``SHARE_FLOOR``. Shares are not renormalized."""
    return F.greatest(F.try_divide(count, total), F.lit(SHARE_FLOOR))


def psi_term(reference_share: Column, production_share: Column) -> Column:
    """Return one bin's contribution to the PSI."""
    return (production_share - reference_share) * F.ln(
        production_share / reference_share
    )


def with_status(histograms: DataFrame, settings: DriftSettings) -> DataFrame:
    """Add ``psi`` and ``status`` from the reference and production counts and bins."""

    def compute_bin_psi(reference: Column, production: Column) -> Column:
        return psi_term(
            floored_share(reference, "reference_count"),
            floored_share(production, "production_count"),
        )

    terms = F.zip_with("reference_bins", "production_bins", compute_bin_psi)
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    status = F.expr(f"""CASE WHEN psi IS NULL THEN 'INSUFFICIENT_DATA'
                 WHEN psi >= {sql.double(settings.drift_threshold)} THEN 'DRIFTED'
                 WHEN psi >= {sql.double(settings.warning_threshold)} THEN 'WARNING'
                 ELSE 'STABLE' END""")
    has_enough_rows = F.expr(f"production_count >= {settings.minimum_rows}")
    return histograms.withColumn("psi", F.when(has_enough_rows, psi)).withColumn(
        "status", status
    )


@dataclass(frozen=True)
class Baseline:
    """Reference data summarized as bin definitions and one histogram per feature."""

    bins: Bins
    histograms: DataFrame
    settings: DriftSettings

    @classmethod
    def fit(
        cls,
        reference: DataFrame,
        features: Sequence[str],
        settings: DriftSettings,
        cuts: DataFrame | None = None,
    ) -> "Baseline":
        """Summarize complete reference rows, binned at exact quantiles unless ``cuts`` is given."""
        if cuts is None:
            cuts = compute_exact_cuts(reference, features, settings.bin_count)
        bins = Bins.fixed(cuts, features)
        return cls(bins, bins.histograms(reference, "reference"), settings)

    def computed(self) -> "Baseline":
        """Return a copy with materialized histograms, for jobs that measure drift repeatedly."""
        return replace(self, histograms=materialize(self.histograms))

    def measure(self, production: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Measure per-feature drift for each group of complete rows against the full reference.

        Without grouping keys, every feature gets a row even if ``production`` is empty.
        """
        histograms = self.bins.histograms(production, "production", by)
        if by:
            return self.compare(histograms)
        joined_df = self.histograms.join(F.broadcast(histograms), "column_no", "left")
        return self._judged(joined_df.fillna({"production_count": 0}))

    def compare(self, production_histograms: DataFrame) -> DataFrame:
        """Measure drift from production histograms computed with this baseline's bins."""
        return self._judged(
            production_histograms.join(F.broadcast(self.histograms), "column_no")
        )

    def _judged(self, joined_df: DataFrame) -> DataFrame:
        mean_shift = "abs(production_mean - reference_mean) / if(reference_std = 0, 1, reference_std)"
        return with_status(joined_df, self.settings).select(
            "*",
            feature_name(self.bins.features),
            F.expr(
                f"if(psi IS NULL, NULL, {mean_shift}) AS normalized_mean_difference"
            ),
        )


def overall_drift_aggregates() -> list[Column]:
    """Return aggregate expressions that roll per-feature drift up into an overall status."""
    statuses = sql.array(map(sql.string, STATUSES))
    worst_status = f"max_by(status, array_position({statuses}, status))"
    return [
        F.expr("int(count_if(status = 'DRIFTED')) AS drifted_count"),
        F.expr("int(count_if(status = 'WARNING')) AS warning_count"),
        F.expr("int(count_if(status = 'STABLE')) AS stable_count"),
        F.expr("max(psi) AS max_psi"),
        F.expr(f"{worst_status} AS overall_status"),
    ]


def build_drift_report(feature_drift: DataFrame) -> DataFrame:
    """Build a one-row report: timestamp, row counts, overall status and features with a PSI."""
    feature_struct = """struct(column_no, feature_name, reference_mean, production_mean, reference_std,
                       normalized_mean_difference, psi, status)"""
    return feature_drift.agg(
        F.current_timestamp().alias("generated_at"),
        F.max("reference_count").alias("reference_count"),
        F.max("production_count").alias("production_count"),
        *overall_drift_aggregates(),
        F.expr(
            f"sort_array(collect_list(if(psi IS NULL, NULL, {feature_struct}))) AS features"
        ),
    )


def bin_contributions(feature_drift: DataFrame) -> DataFrame:
    """Return reference and production counts and shares, and the PSI term, per feature and bin."""
    bins = feature_drift.select(
        "*",
        F.posexplode(F.arrays_zip("reference_bins", "production_bins")).alias(
            "place", "bin"
        ),
    )
    shares = bins.select(
        "feature_name",
        F.expr("place + 1 AS bin_no"),
        F.expr("bin.reference_bins AS reference_count"),
        F.expr("bin.production_bins AS production_count"),
        floored_share("bin.reference_bins", "reference_count").alias("reference_share"),
        floored_share("bin.production_bins", "production_count").alias(
            "production_share"
        ),
    )
    term = psi_term(F.col("reference_share"), F.col("production_share"))
    return shares.withColumn("psi_term", term)


def rolling_histograms(
    daily_histograms: DataFrame, bins: Bins, date_col: str, days: int
) -> DataFrame:
    """Sum daily production histograms over the ``days`` calendar days ending on each date."""
    order_clause = f"ORDER BY unix_date({sql.quoted(date_col)})"
    window = f"(PARTITION BY column_no {order_clause} RANGE {days - 1} PRECEDING)"
    count = f"sum(production_count) OVER {window}"
    bin_sums = [
        f"sum(get(production_bins, {i})) OVER {window}"
        for i in range(bins.most_cuts + 1)
    ]
    return daily_histograms.selectExpr(
        sql.quoted(date_col),
        "column_no",
        f"{count} AS production_count",
        f"sum(production_count * production_mean) OVER {window} / {count} AS production_mean",
        f"slice({sql.array(bin_sums)}, 1, size(production_bins)) AS production_bins",
    )


def label_drift(
    records: DataFrame,
    predictions: DataFrame,
    by: Sequence[Column | str],
    settings: DriftSettings,
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Measure drift of each group's prediction distribution from the records' label distribution."""

    def count_labels(
        df: DataFrame, column: str, prefix: str, group_cols: Sequence[Column | str]
    ) -> DataFrame:
        counts = (
            f"count_if({sql.quoted(column)} = {sql.string(name)})"
            for name in schema.labels
        )
        return (
            df.filter(is_label(column, schema))
            .groupBy(*group_cols)
            .agg(
                F.expr(f"count(*) AS {prefix}_count"),
                F.expr(f"{sql.array(counts)} AS {prefix}_bins"),
            )
        )

    reference = count_labels(records, schema.label, "reference", []).first()
    if not reference.reference_count:
        raise ValueError("no record carries a known label")
    reference_cols = {name: F.lit(value) for name, value in reference.asDict().items()}
    histograms = count_labels(predictions, "prediction", "production", by).withColumns(
        reference_cols
    )
    return with_status(histograms, settings)


def compute_drift_by_group(
    reference: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    key: str,
    settings: DriftSettings,
) -> DataFrame:
    """Compare each group's production rows with that group's own reference rows.

    Returns one overall status per non-null key in either dataset. Only groups with enough rows in
    both datasets are binned, which avoids further work on the long tail of small groups.
    """
    datasets = {"reference": reference, "production": production}
    datasets = {
        side: df.select(key, *features).filter(F.isnotnull(key))
        for side, df in datasets.items()
    }
    tagged_keys = [
        df.select(key, F.lit(side).alias("side")) for side, df in datasets.items()
    ]
    group_sizes = materialize(
        tagged_keys[0]
        .unionByName(tagged_keys[1])
        .groupBy(key)
        .agg(
            *[F.expr(f"count_if(side = '{side}') AS {side}_count") for side in datasets]
        )
    )
    eligible_groups = group_sizes.filter(
        f"least(reference_count, production_count) >= {settings.minimum_rows}"
    )
    eligible_reference = lookup_join(
        datasets["reference"], eligible_groups.select(key), [key], "left_semi"
    )
    cuts = materialize(
        compute_exact_cuts(eligible_reference, features, settings.bin_count, [key])
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(column_no, cuts))).cuts AS group_cuts"
            )
        )
    )
    bins = Bins(features, F.col("group_cuts"), settings.bin_count - 1)
    reference_histograms, production_histograms = (
        bins.histograms(lookup_join(df, cuts, [key]), side, [key])
        for side, df in datasets.items()
    )
    feature_drift = with_status(
        reference_histograms.join(production_histograms, [key, "column_no"]), settings
    )
    group_drift = group_sizes.join(
        feature_drift.groupBy(key).agg(*overall_drift_aggregates()), key, "left"
    )
    default_counts = dict.fromkeys(
        ("drifted_count", "warning_count", "stable_count"), 0
    )
    return group_drift.fillna({**default_counts, "overall_status": "INSUFFICIENT_DATA"})
