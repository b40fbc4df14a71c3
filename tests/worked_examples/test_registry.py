"""Tests for experiment registry reports."""

import pytest

from tests.odd_tables import NAN, START
from tests.worked_examples.rows import at_hour


def _make_candidate(
    name: str, f1_macro: float, poor_recall: float, latency: float = 1.0
) -> dict:
    metrics = {"accuracy": 1.0, "f1_macro": f1_macro, "poor_recall": poor_recall}
    timings = {"prediction_latency_seconds": latency, "training_duration_seconds": 1.0}
    return {"model_name": name, "model_version": "1"} | metrics | timings


# Each entry is (experiment ID, status, artifact paths, candidates).
_REGISTRATION_SPECS = [
    (
        "gate",
        "COMPLETED",
        ["x", None],
        [_make_candidate("a", 1.0, 0.84), _make_candidate("b", 0.8, 0.85)],
    ),
    (
        "speed",
        "COMPLETED",
        [],
        [_make_candidate("a", 0.9, 0.9), _make_candidate("b", 0.9, 0.9, latency=0.5)],
    ),
    (
        "unsound",
        "COMPLETED",
        [],
        [
            _make_candidate("b", NAN, 1),
            _make_candidate("c", 1.1, 1),
            _make_candidate("a", 0.8, 0.9),
        ],
    ),
    (
        "withdrawn",
        "COMPLETED",
        ["x", "y"],
        [_make_candidate("a", 1.0, 1.0), _make_candidate("b", 1, 1, latency=-1)],
    ),
    ("withdrawn", "FAILED", ["x"], []),
]
REGISTRATIONS = 2 * [
    {
        "registration_id": registration_id,
        "registered_at": START,
        "experiment_id": experiment_id,
        "status": status,
    }
    | {
        "artifacts": [{"artifact_path": path} for path in paths],
        "candidates": candidates,
    }
    for registration_id, (experiment_id, status, paths, candidates) in enumerate(
        _REGISTRATION_SPECS
    )
]


def test_stream_keeps_latest_registration_regardless_of_arrival_order(run):
    *others, withdrawn = run(
        "stream_experiment_registry", experiment_records=REGISTRATIONS[::-1]
    )
    assert (len(others), withdrawn) == (
        3,
        ("withdrawn", 4, START, "FAILED", None, 0, None),
    )
