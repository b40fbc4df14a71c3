"""Small input tables that cover edge cases and malformed data.

All data is synthetic, including the corrupted lines and request bodies. Each table has a
skewed key that accounts for about a third of its rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradewatch.schema import CANDIDATE_METRICS, QUALITY_SCHEMA

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 8, tzinfo=UTC)
LABELS = QUALITY_SCHEMA.labels
FEATURES = QUALITY_SCHEMA.feature_names
HEADER = ",".join(QUALITY_SCHEMA.columns)

_INT = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LOCAL_TIME = pa.timestamp("us")
_REALS = pa.list_(pa.float64())


def _typed(data_type: pa.DataType, names: str) -> dict:
    return dict.fromkeys(names.split(), data_type)


_FEATURE_TYPES = {
    field.name: _INT if field.whole else _REAL for field in QUALITY_SCHEMA.features
}
_MODEL_COLUMNS = _typed(_TEXT, "model_name model_version")
_PREDICTION_COLUMNS = {"prediction": _TEXT, "confidence": _REAL}
_CANDIDATE_STRUCT = pa.struct(
    _MODEL_COLUMNS | {metric.name: _REAL for metric in CANDIDATE_METRICS}
)
_ARTIFACT_STRUCT = pa.struct(_typed(_TEXT, "artifact_name artifact_type artifact_path"))

COLUMNS = {
    "quality_records": _typed(_INT, "record_id dataset_id")
    | {"measured_at": _TIME, **_FEATURE_TYPES, "quality_label": _TEXT},
    "reviewed_records": {"record_id": _INT, "prediction_id": _TEXT}
    | {
        "measured_at": _TIME,
        "labelled_at": _TIME,
        **_FEATURE_TYPES,
        "quality_label": _TEXT,
    },
    "upload_lines": {"upload_id": _INT, "line_no": _INT, "line_text": _TEXT},
    "log_lines": {"file_id": _INT, "line_no": _INT, "line_text": _TEXT},
    "prediction_log": {"prediction_id": _TEXT, "logged_at": _TIME, "dataset_id": _INT}
    | {
        **_PREDICTION_COLUMNS,
        **_MODEL_COLUMNS,
        "input_features": pa.struct(_FEATURE_TYPES),
    }
    | {"latency_seconds": _REAL, "success": pa.bool_(), "error_message": _TEXT},
    "scoring_requests": {
        "request_id": _INT,
        "dataset_id": _INT,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "candidate_runs": {"run_id": _INT, "experiment_id": _TEXT, **_MODEL_COLUMNS}
    | _typed(_REAL, "prediction_latency_seconds training_duration_seconds"),
    "holdout_predictions": {"run_id": _INT, "split_name": _TEXT, "record_id": _INT}
    | {"actual_label": _TEXT, **_PREDICTION_COLUMNS},
    "experiment_records": {"registration_id": _INT, "experiment_id": _TEXT}
    | _typed(_TIME, "registered_at created_at completed_at")
    | {"status": _TEXT, "random_state": _INT, "dataset_path": _TEXT}
    | {
        "candidates": pa.list_(_CANDIDATE_STRUCT),
        "artifacts": pa.list_(_ARTIFACT_STRUCT),
        "error_message": _TEXT,
    },
    "model_promotions": {
        "promotion_id": _INT,
        **_MODEL_COLUMNS,
        "status": _TEXT,
        "promoted_at": _TIME,
    },
    "linear_models": {"promotion_id": _INT}
    | _typed(_REALS, "fill_values means scales intercepts")
    | _typed(_REALS, "weights_good weights_acceptable weights_poor"),
    "forest_nodes": _typed(_INT, "promotion_id tree_no node_no left_no right_no")
    | {"feature_name": _TEXT, **_typed(_REAL, "threshold p_good p_acceptable p_poor")},
    "lineitem": _typed(_INT, "l_orderkey l_partkey l_suppkey")
    | {
        "l_linenumber": pa.int32(),
        **_typed(_REAL, "l_quantity l_extendedprice l_discount l_tax"),
    }
    | {"l_returnflag": _TEXT, "l_linestatus": _TEXT, "l_shipdate": _LOCAL_TIME},
    "orders": {
        "o_orderkey": _INT,
        "o_custkey": _INT,
        "o_orderstatus": _TEXT,
        "o_totalprice": _REAL,
    }
    | {"o_orderdate": _LOCAL_TIME, "o_orderpriority": _TEXT},
    "events": {
        "event_id": _INT,
        "ts": _LOCAL_TIME,
        "user_id": _INT,
        "event_type": _TEXT,
    }
    | {"value": _REAL, "props": _TEXT},
    "customer": {"c_custkey": _INT},
}


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet part file to each named table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[name])), part_path)
    return str(data_dir)


def make_features(rng: random.Random, label: str = "GOOD") -> dict:
    """Generate valid features typical of a label. ``column_count`` is constant."""
    mean_ratio = (0.02, 0.12, 0.4)[LABELS.index(label)]

    def sample_ratio() -> float:
        return min(1.0, max(0.0, rng.gauss(mean_ratio, 0.07)))

    return {
        "row_count": rng.randrange(1, 10 ** rng.randrange(1, 11)),
        "column_count": 7,
        "missing_value_ratio": sample_ratio(),
        "duplicate_row_ratio": sample_ratio(),
        "invalid_type_ratio": round(sample_ratio(), 1),
        "primary_key_uniqueness": 1 - sample_ratio() / 1e6,
        "foreign_key_match_ratio": 1 - sample_ratio(),
        "schema_change_count": round(sample_ratio() * 10),
        "outlier_ratio": sample_ratio(),
        "freshness_delay_hours": 200 * sample_ratio(),
    }


def make_record(rng: random.Random, record_id: int, **changes) -> dict:
    """Build a valid labelled record, with optional field overrides."""
    label = changes.pop("label", None) or rng.choices(LABELS, (5, 3, 2))[0]
    return {
        "record_id": record_id,
        "dataset_id": rng.choice([1, 1, 1, 2, 2, 3, None, rng.randrange(4, 30)]),
        "measured_at": START - timedelta(hours=rng.randrange(500)),
        **make_features(rng, label),
        "quality_label": label,
        **changes,
    }


def prediction(rng: random.Random, index: int, **changes) -> dict:
    """Build a log row for a successful prediction, with optional field overrides."""
    label = rng.choices(LABELS, (5, 3, 2))[0]
    return {
        "prediction_id": f"pred_{index}",
        "logged_at": START + timedelta(seconds=index),
        "dataset_id": rng.choice([1, 1, 1, 2, 2, 3, None, rng.randrange(20, 40)]),
        "prediction": label,
        "confidence": 0.9,
        "model_name": "linear",
        "model_version": "1.10",
        "input_features": make_features(rng, label),
        "latency_seconds": 0.01,
        "success": True,
        **changes,
    }


def make_log_line(**changes) -> str:
    """Build a valid JSON Lines log entry, with optional field overrides."""
    required = {
        "prediction_id": "p",
        "timestamp": "2025-03-10T01:02:03Z",
        "latency_seconds": 0.5,
    }
    return json.dumps({**required, "success": True, **changes}, ensure_ascii=False)


def _make_quality_records(rng: random.Random) -> list[dict]:
    rows = [make_record(rng, record_id) for record_id in range(-40, 460)]
    edge_cases = [
        {"outlier_ratio": value}
        for value in (None, NAN, INF, -INF, -0.1, 1.5, -0.0, 0.0, 1.0)
    ]
    edge_cases += [
        {"freshness_delay_hours": value} for value in (INF, -INF, NAN, -1e-300, 5e-324)
    ]
    edge_cases += [{"row_count": value} for value in (None, 0, -5, 2**40)]
    edge_cases += [
        {"quality_label": text} for text in (None, "", "good", "GOOD ", "ＰＯＯＲ")
    ]
    edge_cases += [
        dict.fromkeys(QUALITY_SCHEMA.columns),
        {"row_count": 0, "quality_label": "?"},
    ]
    for overrides in edge_cases * 2 + [{}] * 40:
        rows.append({**rows[0], "record_id": 1000 + len(rows), **overrides})
    return rows


def _make_reviewed_records(rng: random.Random) -> list[dict]:
    rows = _make_quality_records(rng)
    for row in rows:
        prediction_index = rng.choice([20, rng.randrange(750), rng.randrange(750)])
        row["prediction_id"] = rng.choice([None] + [f"pred_{prediction_index}"] * 9)
        row["labelled_at"] = START + timedelta(days=rng.randrange(3))
    return rows


def _make_upload_lines(rng: random.Random) -> list[dict]:
    def make_csv_line(label: str) -> str:
        return ",".join(map(str, [*make_features(rng, label).values(), label]))

    valid_lines = [make_csv_line(LABELS[index % 3]) for index in range(30)]
    feature_csv = "12,3,0,0,0,1,1,0,0,2.5"
    cells = [
        " 12.0 ",
        "+1e3",
        "1.",
        ".5",
        "1.5",
        "0",
        "1e999",
        "1d",
        "0x10",
        "١٢",
        "\t1",
        "Infinity",
    ]
    cells += ['"0,97"', '""', '"NA"', " NA", "None", '"1""2"', '"1"2', '"open', "4%"]
    same_when_unquoted = [f"{feature_csv},GOOD", f'"12"{feature_csv[2:]},"GOOD",extra']
    files = [
        [HEADER, *valid_lines * 4],
        [HEADER, *valid_lines],
        [HEADER, *valid_lines[:29]],
        ["", " \t", HEADER, "", *valid_lines],
        [
            ",".join(f'"{cell}"' for cell in reversed(text.split(",")))
            for text in [HEADER, *valid_lines]
        ],
        [
            f"{HEADER},notes,,row_count,NA",
            *[f'{row},"a, ""b""",x,junk,y,beyond' for row in valid_lines],
        ],
        [
            HEADER,
            *[f"{cell}{feature_csv[2:]},GOOD" for cell in cells],
            f"{feature_csv[:-3]}1e999,POOR",
        ],
        [
            HEADER,
            *same_when_unquoted,
            f"{feature_csv},NA",
            feature_csv,
            f"{feature_csv},",
        ],
        [
            HEADER,
            f"{feature_csv}, GOOD",
            f"{feature_csv},DÉGRADÉ",
            f"{feature_csv},good",
            ",,,",
            "7",
        ],
        [HEADER.replace("row_count", "Row_Count"), *valid_lines],
        [HEADER.removesuffix(",quality_label"), *valid_lines],
        [HEADER],
        [" "],
        [f"{HEADER},notes", f'{feature_csv},GOOD,"' + 'long, ""note"" ' * 3000 + '"'],
    ]
    return [
        {"upload_id": upload_id, "line_no": 10 * index - 20, "line_text": text}
        for upload_id, lines in enumerate(files)
        for index, text in enumerate(lines)
    ]


def _make_prediction_log(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(700):
        hour = rng.choice([0, 1, 2, 5, 23, 24, 25, 29, 30, 47, 72, 73, 200, 201])
        row = prediction(
            rng,
            index,
            logged_at=START
            + timedelta(hours=hour, microseconds=rng.choice([0, 1, 3599_999_999])),
            confidence={1: 0.7, 2: 0.5, 5: None}.get(
                hour, rng.choice([None, 0.6, 0.95, 1.0])
            ),
            latency_seconds={23: 0.2, 24: 1.0, 201: 3.0}.get(hour, rng.random() / 4),
            model_name=rng.choice(
                ["linear", "linear", "linear", "forest", "a:b", "a", None]
            ),
            model_version=rng.choice(["1.10", "1.10", "1.9", "c", "b:c", None]),
        )
        if hour > 70:
            row["input_features"]["freshness_delay_hours"] += 90
        if rng.random() < 0.1:
            message = rng.choice(
                [None, "", "Timeout", "timeout ", "\nlate", 'Tr"ace\r\n\tä \\']
            )
            row |= {"success": False, "error_message": message}
        if rng.random() < 0.1:
            row["input_features"]["outlier_ratio"] = rng.choice(
                [None, NAN, INF, -INF, -3.0]
            )
        if rng.random() < 0.1:
            row[rng.choice(["prediction", "input_features"])] = None
        rows.append(row)
    rows.append(
        prediction(rng, 700, prediction_id="é😀", logged_at=START - timedelta(days=30))
    )
    rows.append(
        prediction(rng, 701, logged_at=START + timedelta(days=5), success=False)
    )
    return rows + rows[:20] + [rows[20]] * 60


def _make_log_lines(rng: random.Random) -> list[dict]:
    timestamps = [
        "2025-03-10T01:02:03.5+05:30",
        "2024-02-29T23:59:59.999999-08:00",
        "1969-12-31T23:59:59Z",
    ]
    timestamps += [
        "2025-02-29T00:00:00Z",
        "2025-03-10T24:00:00Z",
        "2025-03-10T01:02:60Z",
        " ",
        "soon",
    ]
    timestamps += [
        "2025-03-10 01:02:03Z",
        "2025-03-10T01:02:03",
        "2025-03-10T01:02:03.1234567Z",
    ]
    valid = [
        make_log_line(prediction_id=f"t{i}", timestamp=text)
        for i, text in enumerate(timestamps)
    ]
    valid += [
        make_log_line(success=value) for value in (False, 0, 1, "YES", "oFF", "t", "0")
    ]
    valid += [
        make_log_line(
            prediction_id="pred_5",
            latency_seconds=" 1e-3 ",
            confidence="1",
            prediction="POOR",
        ),
        make_log_line(
            prediction_id=":x",
            model_name="",
            error_message='say "a": \\ \n é😀',
            confidence=0,
        ),
        make_log_line(prediction_id="f1", input_features={}),
        make_log_line(
            prediction_id="f2",
            input_features={"z": "2", "": -1, "é": 1e300, "row_count": 1.5},
        ),
        make_log_line(
            prediction_id="f3", input_features=make_features(rng), prediction=None
        ),
        '{"success": "maybe", "input_features": {"a": null, "a": 2}, '
        + make_log_line()[1:],
        " \t" + make_log_line().replace(": ", " :\t") + " ",
        "",
    ]
    invalid_values = {
        "prediction_id": ["", None, 5],
        "timestamp": ["", None, 20250310],
        "latency_seconds": [None, -1e-9, "NaN", "1,5", True, [1], ""],
        "success": [None, 2, "maybe", " true", "", []],
        "prediction": ["good", "", 1, ["GOOD"]],
        "confidence": [1.01, -0.1, "high", False],
        "model_version": [1.0, {}],
        "input_features": [
            [],
            "{}",
            3,
            {"a": None},
            {"a": True},
            {"a": "x"},
            {"a": {"b": 1}},
        ],
        "Success": [True],
        "": [None],
    }
    invalid = [
        make_log_line(**{key: value})
        for key, values in invalid_values.items()
        for value in values
    ]
    base_line = make_log_line()
    invalid += [
        "{}",
        "null",
        "7",
        '"text"',
        f"[{base_line}]",
        base_line[:-1],
        base_line + base_line,
        f"{base_line},{base_line}",
    ]
    invalid += [
        f"{base_line} x",
        f"{base_line}]",
        f"{base_line},",
        base_line.replace('"', "'"),
        base_line[:-1] + ",}",
    ]
    invalid += [
        base_line.replace("0.5", text)
        for text in ("NaN", "Infinity", "01", ".5", "+1", "1.")
    ]
    invalid += [
        base_line.replace('"p"', '"a\tb"'),
        base_line.replace('"p"', r'"\x"'),
        " ",
        "﻿" + base_line,
    ]
    files = [valid * 3, valid, ["", " "], valid[:3] + invalid, [base_line, "oops"]]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]


def _make_scoring_requests(rng: random.Random) -> list[dict]:
    def make_body(**changes) -> str:
        return json.dumps({**make_features(rng, rng.choice(LABELS)), **changes})

    bodies = [make_body() for _ in range(40)] + [
        None,
        "",
        "{}",
        "[]",
        "null",
        make_body()[:-1],
        make_body() + "x",
    ]
    values = [
        12.0,
        "12",
        " 1e2 ",
        1e300,
        1.5,
        0.5,
        0,
        -1,
        None,
        True,
        "",
        "1,5",
        "NaN",
        [1],
        {},
        NAN,
    ]
    bodies += [make_body(row_count=value) for value in values]
    bodies += [
        make_body(outlier_ratio=value)
        for value in (0, 1, -0.0, 1.0000001, "1e999", 5e-324)
    ]
    bodies += [
        make_body(freshness_delay_hours=1e300),
        make_body(note="x"),
        make_body(**{"": 1, "Row_Count": None}),
    ]
    bodies += [
        make_body().replace(", ", ",\r\n"),
        '{"row_count": "x", ' + make_body()[1:],
    ]
    bodies += [make_body(row_count=7777).replace("7777", "1e999")]
    rows = [
        {
            "request_id": index - 3,
            "dataset_id": rng.choice([1, 2, None]),
            "received_at": START + timedelta(hours=index),
            "body": text,
        }
        for index, text in enumerate(bodies)
    ]
    return rows + [rows[0]] * 30 + rows[38:48]


def _make_evaluation_tables(rng: random.Random) -> dict[str, list[dict]]:
    experiments = ["e1"] * 20 + ["e2", "e2", "e3", "E3", " \t", "", "gone", "gone"]
    experiments += [f"e{index // 2}" for index in range(8, 40)]
    runs, rows = [], []
    for run_id, experiment_id in enumerate([*experiments, None]):
        runs.append(
            {
                "run_id": run_id,
                "experiment_id": experiment_id,
                "model_name": rng.choice(["linear", "Linear", "forest"]),
                "model_version": "1",
                "prediction_latency_seconds": rng.choice([0.0, 0.5]),
                "training_duration_seconds": rng.choice([1.0, 2.0]),
            }
        )
        for split_name in ("validation", "test"):
            error_rate = rng.choice([0, 0, 0.1, 0.4])
            class_count = rng.choice([3] * 9 + [2])
            split_size = 400 if run_id == 1 else rng.choice([0, 15] + [20] * 8)
            for record_id in range(445, 445 + split_size):
                actual = LABELS[record_id % class_count]
                predicted = rng.choice(LABELS) if rng.random() < error_rate else actual
                if run_id != 1 and rng.random() < 0.01:
                    actual, predicted = rng.choice(
                        [(None, actual), (actual, "poor"), ("É", None)]
                    )
                key = {
                    "run_id": run_id,
                    "split_name": split_name,
                    "record_id": record_id,
                }
                confidence = rng.choice([None, 0.0, 0.5, 0.7, 0.71, 1.0])
                prediction_fields = {"prediction": predicted, "confidence": confidence}
                rows.append({**key, "actual_label": actual, **prediction_fields})
    return {"candidate_runs": runs[:-1], "holdout_predictions": rows + rows[::7]}


def _make_experiment_records(rng: random.Random) -> list[dict]:
    def make_candidate() -> dict:
        metrics = {
            metric.name: rng.choice([0.0, 0.8, 0.85, 0.85, 1.0])
            for metric in CANDIDATE_METRICS
        }
        if rng.random() < 0.3:
            metrics[rng.choice(list(metrics))] = rng.choice([None, NAN, INF, -0.1, 1.1])
        return {
            "model_name": rng.choice(["a", "A", None]),
            "model_version": "1",
            **metrics,
        }

    rows = []
    for index in range(120):
        status = rng.choice(["RUNNING", "COMPLETED", "COMPLETED", "FAILED"])
        paths = rng.choices(
            ["shared", "shared", None, f"own/{index}"], k=rng.randrange(4)
        )
        rows.append(
            {
                "registration_id": index,
                "experiment_id": rng.choice(["e1", f"e{index // 2}", f"e{index // 2}"]),
                "registered_at": START + timedelta(seconds=rng.randrange(4)),
                "created_at": START + timedelta(seconds=rng.random() < 0.1),
                "completed_at": rng.choice(
                    [None, START, START + timedelta(microseconds=1500)]
                ),
                "status": status,
                "random_state": index,
                "dataset_path": "données",
                "candidates": [
                    make_candidate() for _ in range(rng.choice([0, 3, 3, 25]))
                ],
                "artifacts": [
                    {"artifact_name": "n", "artifact_path": path} for path in paths
                ],
                "error_message": "" if status == "FAILED" else None,
            }
        )
    rows.append({**rows[0], "registration_id": 500, "experiment_id": " \t"})
    return rows + rows[::9]


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    releases = [(1, "forest", "1.9", "ACTIVE", 1), (3, "linear", "1.9", "ACTIVE", 24)]
    releases += [(2, "a", "c", "ACTIVE", 24), (9, "linear", "1.9", "ARCHIVED", 29)]
    releases += [
        (4, "forest", "1.9", "ACTIVE", 72),
        (5, "linear", "1.10", "ACTIVE", 72),
    ]
    promotions = [
        dict(
            zip(COLUMNS["model_promotions"], (*release, START + timedelta(hours=hours)))
        )
        for *release, hours in releases
    ]
    base_weights = [0.0, 0.0, 1.0, 1.0, 1.0, 0.0, -1.0, 1.0, 1.0, 1.0]
    linear_models = [
        {
            "promotion_id": promotion_id,
            "fill_values": [float(value) for value in make_features(rng).values()],
            "means": [1e8, 7, 0.12, 0.12, 0.12, 1, 0.88, 1.2, 0.12, 24],
            "scales": [1e9, 1, 0.15, 0.15, 0.15, 1, 0.15, 1.5, 0.15, 30],
            "intercepts": [-2.0 * multiplier, 0.0, -6.0 * multiplier],
            "weights_good": [-weight * multiplier for weight in base_weights],
            "weights_acceptable": [0.01 * multiplier] * 10,
            "weights_poor": [weight * multiplier for weight in base_weights],
        }
        for promotion_id, multiplier in (
            (2, 0),
            (3, -1),
            (5, 1),
            (7, 0.5),
            (8, 2),
            (9, 3),
        )
    ]

    def make_node(
        tree_no: int, node_no: int, promotion_id: int = 4, **split_fields
    ) -> dict:
        probabilities = rng.choice(
            [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0.5, 0.5, 0), (0.1, 0.2, 0.7)]
        )
        key = {"promotion_id": promotion_id, "tree_no": tree_no, "node_no": node_no}
        return (
            key
            | dict(zip(QUALITY_SCHEMA.probability_columns.values(), probabilities))
            | split_fields
        )

    nodes = [make_node(0, 0, promotion_id=1), make_node(-2, 0)]
    for tree_no, feature, step in (
        (3, "schema_change_count", 1),
        (70, "invalid_type_ratio", 0.1),
    ):
        for depth in range(6):
            children = {"left_no": -depth - 1, "right_no": (depth + 1) << 40}
            nodes.append(
                make_node(
                    tree_no,
                    depth << 40,
                    feature_name=feature,
                    threshold=depth * step,
                    **children,
                )
            )
            nodes.append(make_node(tree_no, children["left_no"]))
        nodes.append(make_node(tree_no, 6 << 40))
    return {
        "model_promotions": promotions,
        "linear_models": linear_models,
        "forest_nodes": nodes,
    }


def _make_warehouse_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_table(name: str, row_count: int, row_factory) -> list[dict]:
        rows = []
        for index in range(row_count):
            key, *nullable_values = row_factory(index)
            values = [
                key,
                *[None if rng.random() < 0.04 else value for value in nullable_values],
            ]
            rows.append(dict(zip(COLUMNS[name], values)))
        return rows

    def sample_amount() -> float:
        return rng.choice([NAN, INF, -INF, 1e9, 2.5] + [float(rng.randrange(50))] * 60)

    def make_line_item(index: int) -> list:
        shipped_at = datetime(1998, 7, 1) + timedelta(hours=rng.randrange(-5, 5))
        amounts = [sample_amount(), 1e9 + rng.random(), rng.expovariate(1), 0.05]
        keys = [rng.choice([1, index // 3]), 1, 1, index % 3]
        return [*keys, *amounts, rng.choice("AANR"), "F", shipped_at]

    def make_event(index: int) -> list:
        event_time = datetime(2024, 3, 9, 23) + timedelta(
            minutes=rng.choice([0, 59, 60, 210, 3000])
        )
        props = rng.choice(
            ['{"k": 1}', " {} ", "[1]", "{'k': 1}", '{"k": NaN}', '{"k": 1} x', ""]
        )
        return [
            index // 2,
            event_time,
            rng.choice([1, rng.randrange(30)]),
            "view",
            sample_amount(),
            props,
        ]

    line_items = make_table("lineitem", 300, make_line_item)
    events = make_table("events", 200, make_event)
    return {
        "lineitem": line_items + [line_items[0]] * 150 + line_items[1:10],
        "orders": make_table(
            "orders",
            80,
            lambda n: [n, n % 25, "O", sample_amount(), datetime(2001, 5, 1), "1"],
        ),
        "events": events + events[:15],
        "customer": [{"c_custkey": customer_key} for customer_key in range(20)],
    }


def build_tables() -> dict[str, list[dict]]:
    """Return the shuffled rows of every table, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "quality_records": _make_quality_records(rng),
        "upload_lines": _make_upload_lines(rng),
        "prediction_log": _make_prediction_log(rng),
        "log_lines": _make_log_lines(rng),
        "scoring_requests": _make_scoring_requests(rng),
        "experiment_records": _make_experiment_records(rng),
        **_make_evaluation_tables(rng),
        **_make_model_tables(rng),
        **_make_warehouse_tables(rng),
        "reviewed_records": _make_reviewed_records(random.Random(8)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
