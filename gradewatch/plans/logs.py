"""Jobs that convert the prediction log between JSON Lines and typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators import log_records
from gradewatch.operators.log_records import (
    LOG_KEYS,
    accepted,
    parse_log_lines,
    rejected,
)
from gradewatch.operators.summary import log_date, strict_file_summaries
from gradewatch.session import cached, run_concurrently, materialize, create_small_df
from gradewatch.sources.prediction_log import (
    JsonLinesLog,
    PredictionLog,
    read_prediction_log,
)
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import (
    read_lines,
    read_table_or_empty,
    repartition_if_small,
)

__all__ = [
    "export_prediction_log",
    "import_log_files",
    "load_prediction_log",
    "log_line_violations",
    "merge_log_lines",
    "summarize_log_files",
]

_LINE = ["file_id", "line_no"]


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table_or_empty(spark, data_dir, "log_lines"))


def _load_log_lines(lines: DataFrame, outputs: Outputs, strict: bool) -> DataFrame:
    """Quarantine invalid lines, save valid records and reconcile the line counts."""
    with cached(log_records.without_valid_text(parse_log_lines(lines))) as parsed:
        quarantine = outputs.table("log_quarantine").replace(rejected(parsed)).read()
        if strict and (invalid := quarantine.orderBy("file_id", "line_no").first()):
            detail = " ".join([invalid.reason, *invalid.bad_keys])
            raise ValueError(
                f"line {invalid.line_no} of log file {invalid.file_id} is invalid: {detail}"
            )
        records = outputs.table("log_records").replace(accepted(parsed)).read()
        blank_lines = parsed.filter("reason = 'BLANK'")
        dfs_by_status = {
            "read": lines,
            "loaded": records,
            "quarantined": quarantine,
            "blank": blank_lines,
        }
        row_counts = run_concurrently(
            outputs.spark, [df.count for df in dfs_by_status.values()]
        )

    counts = dict(zip(dfs_by_status, row_counts))
    if counts["read"] != counts["loaded"] + counts["quarantined"] + counts["blank"]:
        raise RuntimeError(f"the lines of the log do not add up: {counts}")
    schema = ", ".join(f"{status} bigint" for status in counts)
    outputs.json("line_counts").replace(
        create_small_df(outputs.spark, [counts], schema)
    )
    return records


def load_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the raw ``log_lines`` into a typed table and quarantine invalid lines.

    With ``strict``, any invalid line fails the load. Records are not deduplicated.
    """
    records = _load_log_lines(
        _read_log_lines(spark, data_dir), Outputs(spark, output_dir), strict
    )
    feature_entries = F.sort_array(F.map_entries("input_features"))
    features_col = feature_entries.cast(
        "array<struct<name:string,value:double>>"
    ).alias("features")
    column_overrides = {"timestamp": "logged_at", "input_features": features_col}
    return records.select(
        "file_id", "line_no", *[column_overrides.get(key, key) for key in LOG_KEYS]
    )


def import_log_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Import JSON Lines files into the ``prediction_log`` table used for monitoring.

    A missing path is treated as an empty log. Records with unparseable timestamps are loaded
    into ``log_records`` but excluded from ``prediction_log``, which is ordered by time.
    """
    outputs = Outputs(spark, output_dir)
    records = _load_log_lines(read_lines(spark, paths, "file_id"), outputs, strict)
    log = PredictionLog(outputs)
    _insert_new_predictions(
        _deduplicate_by_prediction_id(records.filter("logged_at IS NOT NULL")), log
    )
    return log.read()


def log_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason and offending keys for each invalid raw log line."""
    return rejected(parse_log_lines(_read_log_lines(spark, data_dir))).select(
        "file_id", "line_no", "reason", "bad_keys"
    )


def summarize_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw log file; for invalid files, report only the first invalid line number."""
    return strict_file_summaries(
        parse_log_lines(_read_log_lines(spark, data_dir)), "file_id"
    ).select(
        "file_id",
        "first_bad_line",
        "total_count",
        "successful_count",
        "failed_count",
        "success_rate",
        "average_confidence",
        "average_latency_seconds",
    )


def _deduplicate_by_prediction_id(records: DataFrame) -> DataFrame:
    """Keep the first record per prediction ID, in file and line order, and add ``line_count``."""
    value_cols = [key for key in LOG_KEYS if key not in ("prediction_id", "timestamp")]
    first_record = F.min_by(
        F.struct("logged_at", *value_cols, *_LINE), F.struct(*_LINE)
    )
    # IDs share a common prefix, so grouping by their hash first speeds up sort comparisons.
    grouped = records.groupBy(F.xxhash64("prediction_id"), "prediction_id")
    deduplicated = grouped.agg(
        first_record.alias("first"), F.count("*").alias("line_count")
    )
    return deduplicated.select("prediction_id", "first.*", "line_count")


def _insert_new_predictions(deduplicated: DataFrame, log: PredictionLog) -> None:
    # Cast file_id to string: it can be a number or a path, and one log may contain both.
    records = deduplicated.drop("line_count").withColumn(
        "file_id", F.col("file_id").cast("string")
    )
    log.append_new(log_records.to_table_records(records), any_day=True)


def merge_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw ``log_lines`` into a stored copy of the log without adding duplicates.

    Lines that are invalid or have an unparseable timestamp are quarantined. The merge is
    insert-only: the first line for each new ID is inserted with its file ID and line number.
    Returns one row per ID with its origin.
    """
    outputs = Outputs(spark, output_dir)
    log = PredictionLog(outputs)
    existing_ids = read_prediction_log(spark, data_dir).selectExpr(
        "prediction_id", "true AS known"
    )

    def quarantine_and_deduplicate() -> DataFrame:
        reason = F.expr(
            "coalesce(reason, if(logged_at IS NULL, 'UNREADABLE_TIMESTAMP', NULL))"
        )
        parsed = parse_log_lines(_read_log_lines(spark, data_dir)).withColumn(
            "reason", reason
        )
        with cached(log_records.without_valid_text(parsed)) as parsed:
            outputs.table("log_quarantine").replace(rejected(parsed))
            return materialize(_deduplicate_by_prediction_id(accepted(parsed)))

    _, incoming = run_concurrently(
        spark, [partial(log.start_from, data_dir), quarantine_and_deduplicate]
    )
    _insert_new_predictions(incoming, log)

    output_cols = [
        "logged_at",
        "dataset_id",
        "prediction",
        "confidence",
        "latency_seconds",
        "success",
    ]
    merge_status = incoming.join(
        existing_ids.distinct(), "prediction_id", "left"
    ).selectExpr(
        "prediction_id", "if(known, 'EXISTING', 'INSERTED') AS origin", "line_count"
    )
    merged = log.read().select("prediction_id", *output_cols).distinct()
    return (
        merged.join(merge_status, "prediction_id", "left")
        .fillna({"origin": "EXISTING", "line_count": 0})
        .select("prediction_id", "origin", "line_count", *output_cols)
    )


def export_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated predictions as JSON Lines, and return the lines read back from storage.

    Lines from earlier exports to the same directory are preserved. After writing, each new line
    is validated against the log schema with the same rules as a strict load.
    """
    export = JsonLinesLog(Outputs(spark, output_dir))
    records = log_records.without_copies(read_prediction_log(spark, data_dir))
    export.append_new(log_records.with_feature_map(records))

    new_lines = export.stored.read_lines(last_write_only=True)
    if invalid_count := rejected(parse_log_lines(new_lines)).count():
        raise ValueError(
            f"{invalid_count} lines in {export.stored.path} break the log schema"
        )

    lines = export.stored.read_lines()
    record = F.from_json("line_text", "prediction_id string, timestamp timestamp")
    parsed = lines.select(
        F.inline(F.array(record)).alias("prediction_id", "logged_at"), "line_text"
    )
    return parsed.select("prediction_id", log_date(), "line_text")
