"""Tests for monitoring summaries, drift, alerts and their saved reports."""

import json
import math
import re

import numpy as np
import pytest

from gradewatch.operators import drift
from gradewatch.operators.drift import Baseline
from gradewatch.plans import drift as drift_jobs
from gradewatch.plans import monitoring
from gradewatch.plans.monitoring_sql import RUNNING_SUMMARY
from gradewatch.session import create_small_df
from gradewatch.settings import DriftSettings
from gradewatch.sources.tables import read_table
from tests import odd_tables
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import FEATURES


def _measure_drift(spark, reference, production, **overrides):
    reference_df, production_df = (
        create_small_df(spark, [{"x": float(x)} for x in values], "x double")
        for values in (reference, production)
    )
    settings = DriftSettings(**{"minimum_rows": 1, **overrides})
    return Baseline.fit(reference_df, ["x"], settings).measure(production_df).first()


def test_drift_metrics_match_expected_values(spark):
    result = _measure_drift(spark, [0, 1, 2, 3], [1, 2, 3, 4], bin_count=2)
    assert (result.reference_bins, result.production_bins) == ([2, 2], [1, 3])
    assert result.psi == pytest.approx(0.25 * math.log(3))
    assert result.normalized_mean_difference == pytest.approx(1 / math.sqrt(1.25))
    assert result.status == "DRIFTED"


def test_psi_matches_numpy_with_empty_bins(spark):
    generator = np.random.default_rng(3)
    reference = generator.normal(0, 1, 2000)
    production = generator.normal(3, 1, 2000)
    edges = [-np.inf, *np.quantile(reference, np.arange(1, 10) / 10), np.inf]
    r, p = (
        np.maximum(np.histogram(values, edges)[0] / 2000, 1e-6)
        for values in (reference, production)
    )
    assert p.min() == 1e-6
    expected = ((p - r) * np.log(p / r)).sum()
    assert _measure_drift(spark, reference, production).psi == pytest.approx(expected)


def test_constant_reference_has_zero_psi_but_reports_mean_shift(spark):
    result = _measure_drift(spark, [0.1] * 50, [5.1] * 50)
    assert (result.psi, result.reference_std, result.status) == (0, 0, "STABLE")
    assert result.normalized_mean_difference == pytest.approx(5)


def test_drift_status_thresholds_are_inclusive(spark):
    samples = [0, 1, 2, 3], [1, 2, 3, 4]
    psi = _measure_drift(spark, *samples).psi
    assert _measure_drift(spark, *samples, drift_threshold=psi).status == "DRIFTED"
    assert (
        _measure_drift(
            spark, *samples, warning_threshold=psi, drift_threshold=99
        ).status
        == "WARNING"
    )
    assert _measure_drift(spark, *samples, minimum_rows=4).status == "DRIFTED"
    assert _measure_drift(spark, *samples, minimum_rows=5).status == "INSUFFICIENT_DATA"


def test_saved_bin_edges_match_recomputed_cuts(spark, odd_dir, outputs):
    drift_jobs.reference_bin_edges(spark, odd_dir, outputs.path)
    loaded_df = drift.cuts_from_edges(outputs.table("bin_edges").read(), FEATURES)
    recomputed_df = drift.compute_exact_cuts(
        drift_jobs.read_reference(spark, odd_dir), FEATURES, 10
    )
    assert_same_rows(loaded_df, recomputed_df)


def test_drift_report_overwrites_previous_report(
    spark, sample_dir, tmp_path, outputs, rng
):
    drift_jobs.drift_report(spark, sample_dir, outputs.path)
    report = json.loads(outputs.json("drift_report").read_lines().first()[0])
    assert [feature["feature_name"] for feature in report["features"]] == FEATURES
    assert (
        report["drifted_count"] + report["warning_count"] + report["stable_count"] == 10
    )
    assert report["generated_at"].endswith("Z")

    data_dir = odd_tables.write(
        tmp_path,
        quality_records=[odd_tables.make_record(rng, index) for index in range(5)],
        prediction_log=[odd_tables.prediction(rng, index) for index in range(29)],
    )
    (row,) = drift_jobs.drift_report(spark, data_dir, outputs.path).collect()
    assert row == (None, 5, 29, *[None] * 6, "INSUFFICIENT_DATA")
    assert [
        saved_report.features
        for saved_report in outputs.json("drift_report").read().collect()
    ] == [[]]


def test_bin_counts_require_production_rows(spark, tmp_path, rng):
    data_dir = odd_tables.write(
        tmp_path, quality_records=[odd_tables.make_record(rng, 1)]
    )
    with pytest.raises(ValueError, match="no successful prediction"):
        drift_jobs.drift_bin_counts(spark, data_dir)


def test_summary_with_late_and_replayed_batches_matches_full_recompute(
    spark, odd_dir, outputs
):
    log_df = read_table(spark, odd_dir, "prediction_log")
    successes_df = log_df.filter("success")
    failures_df = log_df.filter("NOT success")
    monitoring.summarize_batches(spark, {"first": successes_df}, outputs.path)
    fail_on_read_df = successes_df.filter("raise_error('read again') IS NULL")
    result_df = monitoring.summarize_batches(
        spark, {"first": fail_on_read_df, "late": failures_df}, outputs.path
    )
    assert_same_rows(result_df, run_sql(RUNNING_SUMMARY, odd_dir))


def test_latest_predictions_validates_limit(spark, odd_dir):
    assert monitoring.latest_predictions(spark, odd_dir, limit=1).count() == 1
    for limit in (0, 1001):
        with pytest.raises(ValueError, match="1 to 1000"):
            monitoring.latest_predictions(spark, odd_dir, limit=limit)


def test_missing_data_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        monitoring.monitoring_summary(spark, str(tmp_path / "mistyped"))
