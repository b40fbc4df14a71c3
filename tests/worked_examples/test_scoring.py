"""Scoring tests using a model with easily computed probabilities. Invalid requests are synthetic."""

import json
import math

import pytest

from tests.odd_tables import START
from tests.worked_examples.rows import features, at_hour, records

# The GOOD:ACCEPTABLE:POOR odds are 2:1:1 when row_count is 1, and 2:1:7 when it is 2.
MODEL = {
    "promotion_id": 1,
    "intercepts": [math.log(2), 0, 0],
    "weights_poor": [math.log(7)] + [0] * 9,
    **dict.fromkeys(("weights_good", "weights_acceptable"), [0] * 10),
    **dict.fromkeys(("fill_values", "means", "scales"), [1] * 10),
}
PROMOTION = {
    "promotion_id": 1,
    "model_version": "2",
    "status": "ACTIVE",
    "promoted_at": START,
}
SERVING_TABLES = {"linear_models": [MODEL], "model_promotions": [PROMOTION]}


def _make_requests(*bodies: str | None) -> list[dict]:
    return [
        {"request_id": n, "received_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]


def test_stream_scoring_deduplicates_retried_requests(run):
    requests = _make_requests(json.dumps(features(2)), "{") * 2
    assert run(
        "stream_score_requests", scoring_requests=requests, **SERVING_TABLES
    ) == [
        (0, None, START, True, "POOR", pytest.approx(0.7), "2"),
        (1, None, START, False, None, None, None),
    ]
