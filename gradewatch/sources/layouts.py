"""Schemas of the tables owned by the grading service.

Labelled records and warehouse tables are not declared here. They come from external sources, so
their schemas are inferred from the files and then validated.
"""

from gradewatch.schema import CANDIDATE_METRICS, QUALITY_SCHEMA

FEATURES_DDL = ", ".join(
    f"{f.name} {'bigint' if f.whole else 'double'}" for f in QUALITY_SCHEMA.features
)
_CANDIDATE_METRICS_DDL = ", ".join(
    f"{metric.name} double" for metric in CANDIDATE_METRICS
)

TABLE_SCHEMAS = {
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "log_lines": "file_id bigint, line_no bigint, line_text string",
    "scoring_requests": "request_id bigint, dataset_id bigint, received_at timestamp, body string",
    "prediction_log": f"""
        prediction_id string, logged_at timestamp, dataset_id bigint, prediction string,
        confidence double, model_name string, model_version string,
        input_features struct<{FEATURES_DDL}>, latency_seconds double, success boolean,
        error_message string""",
    "candidate_runs": """
        run_id bigint, experiment_id string, model_name string, model_version string,
        prediction_latency_seconds double, training_duration_seconds double""",
    "holdout_predictions": """
        run_id bigint, split_name string, record_id bigint, actual_label string,
        prediction string, confidence double""",
    "experiment_records": f"""
        registration_id bigint, experiment_id string, registered_at timestamp,
        created_at timestamp, completed_at timestamp, status string, random_state bigint,
        dataset_path string,
        candidates array<struct<model_name string, model_version string, {_CANDIDATE_METRICS_DDL}>>,
        artifacts array<struct<artifact_name string, artifact_type string, artifact_path string>>,
        error_message string""",
    "model_promotions": """
        promotion_id bigint, model_name string, model_version string, status string,
        promoted_at timestamp, evaluated_split string, accuracy double, precision_macro double,
        recall_macro double, f1_macro double, poor_recall double""",
    "linear_models": """
        promotion_id bigint, fill_values array<double>, means array<double>, scales array<double>,
        intercepts array<double>, weights_good array<double>, weights_acceptable array<double>,
        weights_poor array<double>""",
    "forest_nodes": """
        promotion_id bigint, tree_no bigint, node_no bigint, feature_name string, threshold double,
        left_no bigint, right_no bigint, p_good double, p_acceptable double, p_poor double""",
}
