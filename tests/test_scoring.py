"""Tests for scoring requests with the production model."""

import json
import re
import tracemalloc

import pytest

from gradewatch.operators.forest import ForestClassifier
from gradewatch.plans.logs import export_prediction_log
from gradewatch.schema import Field, RecordSchema
from gradewatch.session import BROADCAST_TREE_NODES, configured, create_small_df
from gradewatch.sources.models import read_production_model
from tests import odd_tables
from tests.odd_tables import FEATURES, NAN, START

SIZE_SCHEMA = RecordSchema((Field("x"),), "size", ("LOW", "HIGH"), "HIGH")
FOREST_NODES_SCHEMA = """tree_no bigint, node_no bigint, feature_name string, threshold double, left_no bigint,
    right_no bigint, p_low double, p_high double"""


def _make_model_tables() -> dict[str, list[dict]]:
    tables = odd_tables.build_tables()
    return {name: tables[name] for name in ("model_promotions", "linear_models")}


@pytest.mark.parametrize(
    ("promotion", "model", "message"),
    [
        ({"status": "ARCHIVED"}, {}, "no model is in service"),
        ({"promotion_id": 99}, {}, "no stored linear model"),
        ({}, {"means": [0.0]}, "means must be 10"),
        ({}, {"intercepts": [0.0, NAN, None]}, "intercepts must be 3"),
        ({}, {"scales": [0.0] * 10}, "positive"),
    ],
)
def test_rejects_invalid_production_model(spark, tmp_path, promotion, model, message):
    valid_model = _make_model_tables()["linear_models"][0]
    active_promotion = {
        "promotion_id": valid_model["promotion_id"],
        "status": "ACTIVE",
        "promoted_at": START,
    }
    tables = {
        "model_promotions": [active_promotion | promotion],
        "linear_models": [valid_model | model],
    }
    with pytest.raises(ValueError, match=message):
        read_production_model(spark, odd_tables.write(tmp_path, **tables))


def _make_split_node(
    node_no: int, threshold: float, left_no: int, right_no: int
) -> dict:
    split = {
        "feature_name": "x",
        "threshold": threshold,
        "left_no": left_no,
        "right_no": right_no,
    }
    return {**_make_leaf_node(node_no, 0.5), **split}


def _make_leaf_node(node_no: int, p_high: float) -> dict:
    return {"tree_no": 0, "node_no": node_no, "p_low": 1 - p_high, "p_high": p_high}


def test_supports_very_deep_trees(spark):
    nodes = [_make_leaf_node(3000, 1.0)]
    for level in range(3000):
        nodes += [
            _make_split_node(level, level, -level - 1, level + 1),
            _make_leaf_node(-level - 1, level / 3000),
        ]
    forest = ForestClassifier(
        create_small_df(spark, nodes, FOREST_NODES_SCHEMA), SIZE_SCHEMA
    )
    predictions = forest.classify(spark.range(0, 4000, 500).toDF("x")).collect()
    assert [row.p_high for row in predictions] == [
        min(row.x / 3000, 1) for row in predictions
    ]
    assert [row.prediction for row in predictions] == ["LOW"] * 3 + ["HIGH"] * 5


@pytest.mark.parametrize("paged", [False, True])
@pytest.mark.parametrize(
    "nodes",
    [
        [_make_leaf_node(1, 0.0)],
        [_make_split_node(0, 0, 1, 2), _make_leaf_node(1, 0.0)],
        [_make_split_node(0, 0, 1, 0), _make_leaf_node(1, 0.0)],
    ],
    ids=["no root", "lost child", "cycle"],
)
def test_rejects_malformed_tree(spark, request, monkeypatch, nodes, paged):
    if paged:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr("gradewatch.operators.forest.LEAST_PART_NODES", 1)
    with pytest.raises(ValueError, match="broken"):
        ForestClassifier(
            create_small_df(spark, nodes, FOREST_NODES_SCHEMA), SIZE_SCHEMA
        ).classify(spark.range(3).toDF("x"))


@pytest.mark.parametrize("part_nodes", [2_000_000, 600_000], ids=["whole", "in parts"])
def test_scoring_uses_bounded_driver_memory_per_node(spark, part_nodes):
    tree_count, nodes_per_tree = 32, 2**15 - 1
    node_ids_df = spark.range(tree_count * nodes_per_tree).selectExpr(
        f"id div {nodes_per_tree} AS tree_no", f"id % {nodes_per_tree} AS node_no"
    )
    nodes_df = node_ids_df.selectExpr(
        "*",
        f"if(node_no < {nodes_per_tree // 2}, 'x', NULL) AS feature_name",
        "double(tree_no) AS threshold",
        "2 * node_no + 1 AS left_no",
        "2 * node_no + 2 AS right_no",
        "double(node_no % 2) AS p_low",
        "double(1 - node_no % 2) AS p_high",
    )
    tracemalloc.start()
    try:
        with configured(spark, {BROADCAST_TREE_NODES: part_nodes}):
            predictions = (
                ForestClassifier(nodes_df, SIZE_SCHEMA)
                .classify(spark.range(33).toDF("x"))
                .collect()
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [row.p_high for row in predictions] == [x / tree_count for x in range(33)]
    assert peak_bytes < 40 * tree_count * nodes_per_tree


def test_large_forest_is_collected_in_batches(spark):
    tree_count = 256
    nodes_per_tree = 2**13 - 1
    tag = "fetch-forest"
    node_ids_df = spark.range(tree_count * nodes_per_tree).selectExpr(
        f"id div {nodes_per_tree} AS tree_no", f"id % {nodes_per_tree} AS node_no"
    )
    nodes_df = node_ids_df.selectExpr(
        "*",
        f"if(node_no < {nodes_per_tree // 2}, 'x', NULL) AS feature_name",
        "xxhash64(tree_no, node_no) / 1e19D AS threshold",
        "2 * node_no + 1 AS left_no",
        "2 * node_no + 2 AS right_no",
        "double(node_no % 2) AS p_low",
        "double(1 - node_no % 2) AS p_high",
    )
    spark.sparkContext.addJobTag(tag)
    try:
        predictions = (
            ForestClassifier(nodes_df, SIZE_SCHEMA)
            .classify(spark.range(-1, 2, 2).toDF("x"))
            .collect()
        )
    finally:
        spark.sparkContext.removeJobTag(tag)
    assert [row.p_high for row in predictions] == [0, 1]

    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    result_sizes = [
        context.statusStore().lastStageAttempt(stage_id).resultSize()
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    ]
    assert 0 < max(result_sizes) < sum(result_sizes) / 4


@pytest.mark.parametrize(
    ("tree_count", "tree_nodes"),
    [(64, 2**14 - 1), (1, 2**18 - 1)],
    ids=["groups of trees", "pages of a tree"],
)
def test_partitioned_forest_is_not_collected_to_driver(spark, tree_count, tree_nodes):
    node_count = tree_count * tree_nodes
    tag = f"forest-of-{tree_count}"
    node_ids_df = spark.range(node_count, numPartitions=2).selectExpr(
        f"id div {tree_nodes} AS tree_no", f"id % {tree_nodes} AS node_no"
    )
    nodes_df = node_ids_df.selectExpr(
        "*",
        f"if(node_no < {tree_nodes // 2}, 'x', NULL) AS feature_name",
        "xxhash64(tree_no, node_no) / 1e19D AS threshold",
        "2 * node_no + 1 AS left_no",
        "2 * node_no + 2 AS right_no",
        "double(node_no % 2) AS p_low",
        "double(1 - node_no % 2) AS p_high",
    )
    input_df = spark.range(-1, 2, 2, numPartitions=1).toDF("x")
    # Range partitioning a tree into pages sends a fixed-size sample of node numbers to the driver.
    sampling_conf = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 5}
    spark.sparkContext.addJobTag(tag)
    try:
        with configured(
            spark, {BROADCAST_TREE_NODES: node_count // 2, **sampling_conf}
        ):
            predictions = (
                ForestClassifier(nodes_df, SIZE_SCHEMA).classify(input_df).collect()
            )
    finally:
        spark.sparkContext.removeJobTag(tag)
    assert [row.p_high for row in predictions] == [0, 1]

    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.get().stageIds()}
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    retained_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    attempts = map(context.statusStore().lastStageAttempt, retained_stage_ids)
    # A task reports a few kilobytes of metrics; a single tree or page here is over 60,000 bytes.
    assert (
        0
        < max(attempt.resultSize() / attempt.numTasks() for attempt in attempts)
        < 20_000
    )
