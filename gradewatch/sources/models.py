"""Load promoted models from their tables, and save and load newly trained models."""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.classifiers import BoostedClassifier, LinearClassifier
from gradewatch.operators.forest import ForestClassifier
from gradewatch.operators.preprocess import (
    STATISTICS_SCHEMA,
    FeatureStatistics,
    Preprocessor,
)
from gradewatch.operators.promotion import PROMOTION_ORDER
from gradewatch.operators.scoring import Model
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.session import run_concurrently, create_small_df
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import (
    seed_output_table,
    is_same_folder,
    read_table,
    read_table_or_empty,
)

_MODEL_METADATA_SCHEMA = f"""model_name string, model_version string, kind string,
    preprocessor array<struct<{STATISTICS_SCHEMA}>>, labels array<string>,
    intercepts array<double>, weights array<array<double>>, trees_folder string"""


def get_active_promotion(promotions_df: DataFrame) -> Row:
    """Return the latest promotion. Raise ``ValueError`` if there is none or it is not ACTIVE."""
    latest = promotions_df.orderBy(*map(F.desc, PROMOTION_ORDER)).first()
    if latest is None:
        raise ValueError("no model has been promoted")
    if latest.status != "ACTIVE":
        raise ValueError(
            f"no model is in service: promotion {latest.promotion_id} is {latest.status}"
        )
    return latest


def read_serving_model(spark: SparkSession, data_dir: str) -> tuple[int, Model]:
    """Return the active promotion's ID and its validated model, which may be of any type."""
    promotion = get_active_promotion(read_table(spark, data_dir, "model_promotions"))
    model = _load_released_model(spark, data_dir, promotion) or load_model_from_tables(
        spark, data_dir, promotion
    )
    if model is None:
        raise ValueError(f"promotion {promotion.promotion_id} has no stored model")
    return promotion.promotion_id, model


def read_production_model(spark: SparkSession, data_dir: str) -> Model:
    """Load and validate the active promotion's model.

    Use the model saved by ``release``, falling back to the promotion's row in ``linear_models``.
    """
    promotion = get_active_promotion(read_table(spark, data_dir, "model_promotions"))
    model = _load_released_model(spark, data_dir, promotion) or _load_linear_model(
        spark, data_dir, promotion
    )
    if model is None:
        raise ValueError(
            f"promotion {promotion.promotion_id} has no stored linear model"
        )
    return model


def load_model_from_tables(
    spark: SparkSession, data_dir: str, promotion: Row
) -> Model | None:
    """Load a promotion's model, if any, trying ``linear_models`` and then ``forest_nodes``."""
    return _load_linear_model(spark, data_dir, promotion) or _load_forest_model(
        spark, data_dir, promotion
    )


def _load_released_model(
    spark: SparkSession, data_dir: str, promotion: Row
) -> Model | None:
    model_dir = promotion.asDict().get("model_folder")
    return load_model(Outputs(spark, data_dir).folder(model_dir)) if model_dir else None


def _read_promotion_rows(
    spark: SparkSession, data_dir: str, table_name: str, promotion: Row
) -> DataFrame:
    df = read_table_or_empty(spark, data_dir, table_name)
    return df.filter(F.col("promotion_id") == promotion.promotion_id)


def _load_linear_model(
    spark: SparkSession, data_dir: str, promotion: Row
) -> Model | None:
    row = _read_promotion_rows(spark, data_dir, "linear_models", promotion).first()
    if row is None:
        return None
    return replace(
        linear_model_from_row(row),
        name=promotion.model_name,
        version=promotion.model_version,
    )


def _load_forest_model(
    spark: SparkSession, data_dir: str, promotion: Row
) -> Model | None:
    nodes_df = _read_promotion_rows(spark, data_dir, "forest_nodes", promotion)
    if nodes_df.isEmpty():
        return None
    # Forests in this table split on raw feature values, so no scaling is applied.
    identity_stats = tuple(
        FeatureStatistics(name, 0.0, 0.0, 1.0) for name in QUALITY_SCHEMA.feature_names
    )
    name_and_version = promotion.model_name, promotion.model_version
    return Model(
        Preprocessor(identity_stats),
        ForestClassifier(nodes_df.drop("promotion_id")),
        *name_and_version,
    )


def seed_production_tables(data_dir: str, outputs: Outputs) -> None:
    """Copy the input promotions and models to the output directory if it has no promotions yet."""
    spark = outputs.spark
    if is_same_folder(data_dir, outputs) or outputs.table("model_promotions").exists():
        return
    promotions_df = read_table(spark, data_dir, "model_promotions")
    latest = promotions_df.orderBy(*map(F.desc, PROMOTION_ORDER)).first()
    if latest and (model := _load_released_model(spark, data_dir, latest)):
        save_model(model, outputs.folder(latest.model_folder))
    for table_name in ("linear_models", "forest_nodes", "model_promotions"):
        seed_output_table(data_dir, outputs, table_name)


def release(model: Model, promotion_df: DataFrame, outputs: Outputs) -> None:
    """Promote a model to production: save a copy, then append its record as the latest one."""
    history_df = read_table_or_empty(outputs.spark, outputs.path, "model_promotions")
    last_id, last_promoted_micros = history_df.agg(
        F.coalesce(F.max("promotion_id"), F.lit(0)), F.unix_micros(F.max("promoted_at"))
    ).first()
    model_dir = f"production/{last_id + 1}"
    save_model(model, outputs.folder(model_dir))
    promotion_columns = {
        "promotion_id": F.lit(last_id + 1).cast("long"),
        "promoted_at": F.greatest(
            "promoted_at", F.timestamp_micros(F.lit(last_promoted_micros).cast("long"))
        ),
        "model_folder": F.lit(model_dir),
    }
    outputs.json("model_promotions").append(promotion_df.withColumns(promotion_columns))


def linear_model_from_row(row: Row, schema: RecordSchema = QUALITY_SCHEMA) -> Model:
    """Build a model from a ``linear_models`` row, validating its array lengths and values."""
    weight_columns = schema.per_label("weights_{}")
    per_feature_columns = ("fill_values", "means", "scales", *weight_columns.values())
    expected_lengths = {
        "intercepts": len(schema.labels),
        **dict.fromkeys(per_feature_columns, len(schema.features)),
    }
    for name, length in expected_lengths.items():
        values = row[name] or []
        if len(values) != length or not all(
            v is not None and math.isfinite(v) for v in values
        ):
            raise ValueError(
                f"model {row.promotion_id}: {name} must be {length} finite numbers"
            )
    if min(row.scales) <= 0:
        raise ValueError(f"model {row.promotion_id}: scales must be positive")
    feature_names = schema.feature_names
    statistics = map(
        FeatureStatistics, feature_names, row.fill_values, row.means, row.scales
    )
    weights = {label: row[name] for label, name in weight_columns.items()}
    classifier = LinearClassifier(
        dict(zip(schema.labels, row.intercepts)), weights, schema
    )
    return Model(Preprocessor(tuple(statistics)), classifier)


def linear_models(models_df: DataFrame) -> Iterator[tuple[int, Model]]:
    """Yield ``(promotion_id, model)`` for each row of the linear model table."""
    return (
        (row.promotion_id, linear_model_from_row(row))
        for row in models_df.toLocalIterator()
    )


def load_latest_forest(nodes_df: DataFrame) -> ForestClassifier:
    """Load the forest with the highest promotion ID."""
    promotion_id = nodes_df.agg(F.max("promotion_id")).first()[0]
    if promotion_id is None:
        raise ValueError("no forest has been stored")
    return ForestClassifier(nodes_df.filter(F.col("promotion_id") == promotion_id))


def save_model(model: Model, model_dir: Outputs) -> None:
    """Save a model and its preprocessor. The metadata points to the trees and is written last."""
    classifier = model.classifier
    trees_dir = f"trees-{uuid.uuid4().hex[:8]}"
    match classifier:
        case LinearClassifier():
            labels = list(classifier.intercepts)
            classifier_metadata = {
                "kind": "linear",
                "labels": labels,
                "intercepts": [classifier.intercepts[label] for label in labels],
                "weights": [classifier.weights[label] for label in labels],
            }
        case ForestClassifier():
            classifier.nodes.write.parquet(f"{model_dir.path}/{trees_dir}")
            classifier_metadata = {"kind": "forest", "trees_folder": trees_dir}
        case BoostedClassifier():
            for i, gbt_model in enumerate(classifier.models.values()):
                gbt_model.save(f"{model_dir.path}/{trees_dir}/{i}")
            classifier_metadata = {
                "kind": "boosted",
                "labels": list(classifier.models),
                "trees_folder": trees_dir,
            }
        case _:
            raise ValueError(f"cannot save a {type(classifier).__name__}")
    metadata = {
        "model_name": model.name,
        "model_version": model.version,
        "preprocessor": list(map(asdict, model.preprocessor.statistics)),
        **classifier_metadata,
    }
    model_dir.json("model").replace(
        create_small_df(model_dir.spark, [metadata], _MODEL_METADATA_SCHEMA)
    )


def load_model(model_dir: Outputs, schema: RecordSchema = QUALITY_SCHEMA) -> Model:
    """Load a model written by ``save_model``. Its training features must match the schema."""
    metadata = model_dir.json("model").read().first()
    statistics = tuple(
        FeatureStatistics(**row.asDict()) for row in metadata.preprocessor
    )
    if (
        training_features := [feature.feature_name for feature in statistics]
    ) != schema.feature_names:
        raise ValueError(
            f"the model in {model_dir.path} was trained on other features: {training_features}"
        )
    trees_path = f"{model_dir.path}/{metadata.trees_folder}"
    match metadata.kind:
        case "linear":
            intercepts = dict(zip(metadata.labels, metadata.intercepts))
            weights = dict(zip(metadata.labels, metadata.weights))
            classifier = LinearClassifier(intercepts, weights, schema)
        case "forest":
            classifier = ForestClassifier(
                model_dir.spark.read.parquet(trees_path), schema
            )
        case "boosted":
            paths = [f"{trees_path}/{i}" for i in range(len(metadata.labels))]
            loaders = [partial(GBTClassificationModel.load, path) for path in paths]
            models = dict(
                zip(metadata.labels, run_concurrently(model_dir.spark, loaders))
            )
            classifier = BoostedClassifier(models, schema)
        case _:
            raise ValueError(
                f"the model in {model_dir.path} is of an unknown kind: {metadata.kind}"
            )
    return Model(
        Preprocessor(statistics),
        classifier,
        metadata.model_name,
        metadata.model_version,
    )
