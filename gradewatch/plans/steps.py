"""Pipeline steps shared by the training, experiment and lifecycle jobs."""

import posixpath
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.rules import is_trainable
from gradewatch.operators.classifiers import Classifier
from gradewatch.operators.evaluation import (
    COUNTS_SCHEMA,
    compute_confusion_counts,
    evaluate,
    format_confusion_matrix,
    metric_names,
)
from gradewatch.operators.forest import ForestClassifier
from gradewatch.operators.preprocess import Preprocessor
from gradewatch.operators.promotion import production_records, with_outcome
from gradewatch.operators.ranking import candidate_order, champions, ranked_shortlist
from gradewatch.operators.scoring import Model
from gradewatch.operators.training import fit_classifier
from gradewatch.operators.training_set import TrainingSet, count_classes
from gradewatch.schema import QUALITY_SCHEMA, TEST, TRAIN, VALIDATION
from gradewatch.session import materialize, reclaim_memory, create_small_df
from gradewatch.settings import Gate, ModelSettings, Settings
from gradewatch.sources.models import load_model, release, save_model
from gradewatch.sources.registry import Artifact, Registry
from gradewatch.sources.store import Outputs, StoredTable

TIMINGS = ["prediction_latency_seconds", "training_duration_seconds"]

_RESULT_SCHEMA = f"""candidate_no int, model_name string, model_version string, train_count bigint,
    class_distribution map<string,bigint>, evaluated_split string, {COUNTS_SCHEMA},
    prediction_latency_seconds double, training_duration_seconds double"""


@dataclass(frozen=True)
class Splits:
    """Preprocessed records with a ``split_name`` column, and their fitted preprocessor."""

    rows: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def standardize(cls, records_df: DataFrame, settings: Settings) -> "Splits":
        """Filter to trainable records and scale them using statistics from the train split."""
        trainable_df = records_df.filter(is_trainable(QUALITY_SCHEMA))
        train_df = trainable_df.filter(F.col("split_name") == TRAIN)
        preprocessor = Preprocessor.fit(
            train_df, QUALITY_SCHEMA.feature_names, settings.preprocessing
        )
        return cls(preprocessor.transform(trainable_df), preprocessor)

    @classmethod
    def load(cls, outputs: Outputs) -> "Splits":
        """Load the splits and preprocessor saved by ``prepare_training_data``."""
        preprocessor_df = outputs.json("preprocessor").read()
        preprocessor = Preprocessor.from_table(
            preprocessor_df, QUALITY_SCHEMA.feature_names
        )
        return cls(outputs.table("splits").read(), preprocessor)

    def only(self, *split_names: str) -> DataFrame:
        return self.rows.filter(F.col("split_name").isin(*split_names))

    def training_set(self, evaluated_on: str) -> TrainingSet:
        """Validate the train and evaluation splits, then return the training set."""
        class_counts = count_classes(
            self.only(TRAIN, evaluated_on), [evaluated_on, TRAIN]
        )
        return TrainingSet.of(self.only(TRAIN), counts=class_counts[TRAIN])


@dataclass(frozen=True)
class Trial:
    """Trained models and their validation predictions, keyed by model name.

    ``results`` has one row per model, with its validation metrics, timings and rank.
    """

    models: Mapping[str, Model]
    predictions: Mapping[str, DataFrame]
    results: DataFrame


def run_trial(
    splits: Splits, candidates: Mapping[str, ModelSettings], settings: Settings
) -> Trial:
    """Train the candidates on the same rows, evaluate them on validation data and rank them.

    Candidates run sequentially so that resource contention does not skew the timings, which can
    affect the ranking. Memory is reclaimed after data preparation and after each candidate.
    """
    spark = splits.rows.sparkSession
    validation_df = splits.only(VALIDATION)
    training_set = splits.training_set(evaluated_on=VALIDATION)
    reclaim_memory(spark)
    models, predictions, results = {}, {}, []
    for name, model_settings in candidates.items():
        classifier, training_seconds = _run_timed(
            fit_classifier, training_set, model_settings, settings.training.seed
        )
        models[name] = Model(
            splits.preprocessor, classifier, name, model_settings.version
        )
        predictions[name], prediction_seconds = _run_timed(
            _compute_predictions, classifier, validation_df
        )
        results.append(
            {
                "candidate_no": len(models),
                "model_name": name,
                "model_version": model_settings.version,
                "train_count": training_set.row_count,
                "class_distribution": training_set.class_counts,
                "evaluated_split": VALIDATION,
                **compute_confusion_counts(predictions[name]).first().asDict(),
                "prediction_latency_seconds": prediction_seconds,
                "training_duration_seconds": training_seconds,
            }
        )
        reclaim_memory(spark)
    evaluated_df = evaluate(
        create_small_df(spark, results, _RESULT_SCHEMA), settings.gate
    )
    ranked_df = ranked_shortlist(evaluated_df, candidate_order("candidate_no"))
    return Trial(models, predictions, materialize(ranked_df))


def _compute_predictions(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Materialize the predictions, then release any in-memory copies of a forest model."""
    try:
        return materialize(
            classifier.classify(rows).drop(*classifier.schema.feature_names)
        )
    finally:
        if isinstance(classifier, ForestClassifier):
            classifier.release()


def _run_timed[T](func: Callable[..., T], *args) -> tuple[T, float]:
    start_time = time.perf_counter()
    result = func(*args)
    return result, time.perf_counter() - start_time


def save_candidate(trial: Trial, model_name: str, outputs: Outputs) -> None:
    """Save a model, accepted or not, with its metadata, metrics and confusion matrix."""
    model_outputs = model_folder(outputs, model_name)
    result_df = trial.results.filter(F.col("model_name") == model_name)
    model_cols = ["model_name", "model_version", "status"]
    metadata_df = result_df.select(
        *model_cols,
        F.current_timestamp().alias("trained_at"),
        "training_duration_seconds",
        "train_count",
        sql.string_array(QUALITY_SCHEMA.feature_names).alias("feature_names"),
        "class_distribution",
    )
    context_cols = [*model_cols, "evaluated_split", "prediction_latency_seconds"]
    save_model(trial.models[model_name], model_outputs)
    model_outputs.json("metadata").replace(metadata_df)
    save_evaluation(result_df, context_cols, model_outputs)


def save_evaluation(
    evaluated_df: DataFrame,
    context_cols: Sequence[str],
    outputs: Outputs,
    by: Sequence[str] = (),
) -> None:
    """Save ``metrics`` as JSON, preceded by ``context_cols``, and ``confusion_matrix`` as CSV."""
    metric_cols = [
        "prediction_count",
        *metric_names(),
        "metrics_by_class",
        "confusion",
        "shortfalls",
    ]
    outputs.json("metrics").replace(
        evaluated_df.select(*by, *context_cols, "passed", *metric_cols)
    )
    outputs.csv("confusion_matrix").replace(format_confusion_matrix(evaluated_df, by))


def save_comparison(trial: Trial, outputs: Outputs) -> list[Artifact]:
    """Save the candidates, their ranking and the champion report, and return the artifacts.

    Writes run sequentially, as each concurrent write would need its own driver threads and buffers.
    """
    summary_cols = [
        "candidate_rank",
        "model_name",
        "model_version",
        "passed",
        *metric_names(),
        *TIMINGS,
    ]
    rejection_reasons = F.expr(
        "array_join(shortfalls.message, '; ') AS rejection_reasons"
    )

    def save_report_artifact(table: StoredTable, rows: DataFrame) -> Artifact:
        return Artifact(
            posixpath.basename(table.path), table.format, table.replace(rows).path
        )

    def save_model_artifact(model_name: str) -> Artifact:
        save_candidate(trial, model_name, outputs)
        return Artifact(model_name, "model", model_folder(outputs, model_name).path)

    comparison_df = trial.results.select(*summary_cols, "is_champion", "shortfalls")
    champion_df = champions(
        trial.results, [], F.col("candidate_rank"), summary_cols[1:]
    )
    return [
        save_report_artifact(outputs.json("comparison"), comparison_df),
        save_report_artifact(
            outputs.csv("comparison_table"),
            trial.results.select(*summary_cols, rejection_reasons),
        ),
        save_report_artifact(outputs.json("champion"), champion_df),
        *map(save_model_artifact, trial.models),
    ]


def run_experiment(
    prepare_splits: Callable[[], Splits],
    dataset_path: str,
    outputs: Outputs,
    settings: Settings,
) -> str:
    """Train and compare the candidates as a tracked experiment, and return its ID.

    The splits are prepared inside the experiment so that unusable data is recorded as a failure.
    Models and reports are written to ``experiments/<id>``, so no experiment overwrites another.
    """
    with Registry(outputs).track(dataset_path, settings.training.seed) as experiment:
        trial = run_trial(prepare_splits(), settings.candidates(), settings)
        experiment_outputs = experiment_folder(outputs, experiment.experiment_id)
        experiment.artifacts = save_comparison(trial, experiment_outputs)
        ranked_rows = sorted(
            trial.results.collect(), key=lambda row: row.candidate_rank
        )
        experiment.candidates = [row.asDict() for row in ranked_rows]
    reclaim_memory(outputs.spark)
    return experiment.experiment_id


def experiment_folder(outputs: Outputs, experiment_id: str) -> Outputs:
    """Return the output directory for an experiment's models and reports."""
    return outputs.folder(f"experiments/{experiment_id}")


def model_folder(outputs: Outputs, model_name: str) -> Outputs:
    """Return the output directory for a trained candidate model."""
    return outputs.folder(f"models/{model_name}")


def evaluate_champion(
    report_df: DataFrame, predictions_df: DataFrame | None, outputs: Outputs, gate: Gate
) -> DataFrame:
    """Return the promotion decision for a champion report and its test predictions, if any.

    The champion's metrics are saved under ``test`` even if it is rejected.
    """
    context_cols = [
        "experiment_id",
        "champion_selected",
        "model_name",
        "model_version",
        "reason",
    ]
    counts_df = create_small_df(outputs.spark, [{"usable": False}], COUNTS_SCHEMA)
    if predictions_df is not None:
        counts_df = compute_confusion_counts(predictions_df)
    with_counts_df = report_df.select(
        *context_cols, counts_df.select(F.struct("*")).scalar().alias("counts")
    )
    decisions_df = materialize(
        with_outcome(evaluate(with_counts_df.select(*context_cols, "counts.*"), gate))
    )
    if predictions_df is not None:
        save_evaluation(
            decisions_df, [*context_cols, "outcome"], outputs.folder("test")
        )
    return decisions_df


def promote(experiment_id: str, splits: Splits, outputs: Outputs, gate: Gate) -> Row:
    """Test an experiment's saved champion and promote it to production if it passes.

    Saves the test metrics and ``promotion_decision`` either way, and returns the decision.
    """
    experiment_outputs = experiment_folder(outputs, experiment_id)
    test_df = splits.only(TEST)
    report_df = (
        experiment_outputs.json("champion")
        .read()
        .withColumn("experiment_id", F.lit(experiment_id))
    )
    predictions_df = None
    if model_name := report_df.first().model_name:
        model = load_model(model_folder(experiment_outputs, model_name))
        if model.preprocessor != splits.preprocessor:
            raise ValueError(
                f"the splits have changed since {experiment_id} was trained on them"
            )
        count_classes(test_df, [TEST])
        predictions_df = _compute_predictions(model.classifier, test_df)

    decisions_df = evaluate_champion(
        report_df, predictions_df, experiment_outputs, gate
    )
    decision = decisions_df.first()
    if decision.outcome == "PROMOTED":
        release(model, production_records(decisions_df), outputs)
    outputs.json("promotion_decision").replace(decisions_df)
    return decision
