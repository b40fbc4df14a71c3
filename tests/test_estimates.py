"""Tests that approximate jobs keep estimates within error bounds and all other values exact."""

import numpy as np
import pytest

from gradewatch.plans.drift import drift_report_approx
from gradewatch.plans.drift_sql import PRODUCTION_FROM_CLAUSE, REFERENCE_FROM_CLAUSE
from gradewatch.plans.monitoring import latency_percentiles_approx
from gradewatch.plans.preparation import fit_preprocessor_approx
from gradewatch.plans.profiling import profile_table_approx
from gradewatch.plans.shared_sql import SPLIT_ASSIGNMENT_CTE, LOG_DATE
from tests.comparison import run_sql


def _assert_near_rank(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_medians_within_error_bounds(spark, data_dir):
    records = run_sql(
        f"WITH {SPLIT_ASSIGNMENT_CTE} FROM assigned", data_dir
    ).to_pandas()
    train = records[records.split_name == "train"]
    rows = fit_preprocessor_approx(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = train[row.feature_name].to_numpy(float)
        observed = np.isfinite(values)
        assert (row.observed_count, row.missing_count) == (
            observed.sum(),
            (~observed).sum(),
        )
        _assert_near_rank(row.fill_value, values[observed], 0.5)
        imputed = np.where(observed, values, row.fill_value)
        expected = imputed.mean(), imputed.std() or 1
        assert (row.scaler_mean, row.scaler_scale) == pytest.approx(expected, rel=1e-8)


def test_approx_drift_report_within_error_bounds(spark, data_dir):
    datasets = [
        run_sql(query, data_dir).to_pandas()
        for query in (REFERENCE_FROM_CLAUSE, PRODUCTION_FROM_CLAUSE)
    ]
    rows = drift_report_approx(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        reference, production = (
            dataset[row.feature_name].to_numpy(float) for dataset in datasets
        )
        assert (row.reference_count, row.production_count) == (
            len(reference),
            len(production),
        )
        for k, decile in enumerate(row.deciles, start=1):
            _assert_near_rank(decile, reference, k / 10)
        cuts = sorted(
            {cut for cut in row.deciles if reference.min() < cut < reference.max()}
        )
        r, p = (
            np.maximum(
                np.histogram(values, [-np.inf, *cuts, np.inf])[0] / len(values), 1e-6
            )
            for values in (reference, production)
        )
        assert row.psi == pytest.approx(((p - r) * np.log(p / r)).sum())


def test_approx_latency_percentiles_within_error_bounds(spark, data_dir):
    log = run_sql(
        f"SELECT *, {LOG_DATE} AS log_date FROM prediction_log", data_dir
    ).to_pandas()
    rows = latency_percentiles_approx(spark, data_dir).collect()
    assert len(rows) == log.log_date.nunique()
    for row in rows:
        daily_log = log[log.log_date == row.log_date]
        assert row.total_count == len(daily_log)
        for percentile in (50, 95, 99):
            _assert_near_rank(
                row[f"p{percentile}"],
                daily_log.latency_seconds.to_numpy(),
                percentile / 100,
            )
        assert row.dataset_estimate == pytest.approx(
            daily_log.dataset_id.nunique(), rel=0.03
        )


def test_approx_profile_within_error_bounds(spark, data_dir):
    line_items = run_sql("FROM lineitem", data_dir).to_pandas()
    distinct_keys = (
        line_items[["l_orderkey", "l_linenumber"]].dropna().drop_duplicates()
    )
    rows = profile_table_approx(spark, data_dir).collect()
    assert len(rows) == 4
    for row in rows:
        values = line_items[row.column_name].to_numpy()
        finite = values[np.isfinite(values)]
        assert row[1:4] == (len(values), np.isnan(values).sum(), len(finite))
        _assert_near_rank(row.q1, finite, 0.25)
        _assert_near_rank(row.q3, finite, 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (
            row.outlier_count
            == ((finite < row.q1 - iqr_margin) | (finite > row.q3 + iqr_margin)).sum()
        )
        assert row.primary_key_uniqueness == pytest.approx(
            len(distinct_keys) / len(line_items), abs=0.015
        )
