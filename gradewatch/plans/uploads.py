"""Jobs that validate, profile and import CSV files uploaded as training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.joins import lookup_join
from gradewatch.operators.ordering import with_row_number
from gradewatch.operators.uploads import Uploads, with_missing_file_reports
from gradewatch.schema import QUALITY_SCHEMA
from gradewatch.session import materialize, create_small_df
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources import files
from gradewatch.sources.layouts import TABLE_SCHEMAS
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import (
    seed_output_table,
    read_lines,
    read_table,
    repartition_if_small,
)

__all__ = [
    "dataset_file_issues",
    "import_csv_files",
    "import_valid_uploads",
    "invalid_upload_rows",
    "profile_uploaded_files",
    "read_quality_csv",
    "validate_csv_files",
    "validate_dataset_files",
]

# Line numbers covered by each page of a file's report. Ranges without errors produce no page.
_PAGE_LINES = 10_000


def read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Parse each file in ``upload_lines`` using its own header."""
    return Uploads.parse(
        repartition_if_small(read_table(spark, data_dir, "upload_lines"))
    )


def _save_reports(
    uploads: Uploads, outputs: Outputs, settings: Settings, absent: DataFrame | None
) -> DataFrame:
    counts_df = materialize(uploads.tallies())
    reports_df = uploads.reports(counts_df, settings.validation.minimum_rows)
    if absent is not None:
        reports_df = with_missing_file_reports(reports_df, absent)
    outputs.json("unknown_labels").replace(uploads.unknown_labels(counts_df))
    reports_table = outputs.json("validation_reports").replace(reports_df)
    return reports_table.read().drop("class_distribution", "issues")


def validate_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each file in ``upload_lines`` for use as training data.

    Saves one JSON report per file, with its issues and class distribution, and returns the
    validation results and counts. Duplicate rows and unexpected columns are only warnings. If the
    table is missing, a single FILE_NOT_FOUND report is produced.
    """
    try:
        uploads, missing_files_df = read_uploads(spark, data_dir), None
    except FileNotFoundError:
        uploads = Uploads.parse(
            create_small_df(spark, [], TABLE_SCHEMAS["upload_lines"])
        )
        path = f"{data_dir}/upload_lines.parquet"
        missing_files_df = create_small_df(
            spark, [{"path": path}], "upload_id bigint, path string"
        )
    return _save_reports(
        uploads, Outputs(spark, output_dir), settings, missing_files_df
    )


def validate_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate CSV files, or directories of them, directly from their source paths.

    Like ``validate_dataset_files``, with the path as ``upload_id``. A path that does not exist
    gets a FILE_NOT_FOUND report.
    """
    uploads = Uploads.parse(read_lines(spark, paths, "upload_id"))
    missing_files = [
        {"path": path} for path in set(paths) if not files.exists(spark, path)
    ]
    missing_files_df = create_small_df(spark, missing_files, "path string").withColumn(
        "upload_id", F.col("path")
    )
    return _save_reports(
        uploads, Outputs(spark, output_dir), settings, missing_files_df
    )


def dataset_file_issues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all validation issues for each file so that the uploader knows what to fix."""
    uploads = read_uploads(spark, data_dir)
    issues_df = uploads.issues(
        materialize(uploads.tallies()), settings.validation.minimum_rows
    )
    return issues_df.drop("message")


def invalid_upload_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the line, column and violated rule for each invalid cell in the uploaded files.

    Saves ``invalid_row_reports``: one JSON document per file with its invalid lines, unknown labels
    and findings. Reports for very long files are paginated.
    """
    invalid_cells_df = materialize(read_uploads(spark, data_dir).invalid_cells())
    page = F.expr(f"line_no div {_PAGE_LINES} AS page")
    unknown_label = F.expr("if(rule = 'UNKNOWN_LABEL', cell_text, NULL)")
    reports_df = invalid_cells_df.groupBy("upload_id", page).agg(
        F.sort_array(F.collect_set("line_no")).alias("invalid_lines"),
        F.sort_array(F.collect_set(unknown_label)).alias("unknown_labels"),
        F.sort_array(F.collect_list(F.struct(*invalid_cells_df.columns[1:]))).alias(
            "findings"
        ),
    )
    Outputs(spark, output_dir).json("invalid_row_reports").replace(reports_df)
    return invalid_cells_df


def read_quality_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read uploaded files with differing headers into one typed table, and save it."""
    records_df = read_uploads(spark, data_dir).records()
    return (
        Outputs(spark, output_dir).table("uploaded_records").replace(records_df).read()
    )


def import_csv_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files into the ``quality_records`` table used for preparation and training."""
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(f"FILE_NOT_FOUND: {missing_paths}")
    outputs = Outputs(spark, output_dir)
    source_path = f"{outputs.path}/quality_records.parquet"
    max_record_id = 0
    if files.exists(spark, source_path):
        max_record_id = _get_max_record_id(
            spark.read.parquet(files.literal(source_path))
        )
    parsed_df = Uploads.parse(read_lines(spark, paths, "upload_id")).records()
    return (
        outputs.table("quality_records")
        .replace(_to_quality_records(parsed_df, max_record_id))
        .read()
    )


def _get_max_record_id(records_df: DataFrame) -> int:
    return records_df.agg(F.coalesce(F.max("record_id"), F.lit(0))).first()[0]


def _to_quality_records(rows: DataFrame, max_record_id: int) -> DataFrame:
    """Assign IDs after ``max_record_id`` in file and line order, and add the current timestamp."""
    return with_row_number(
        rows, ["upload_id", "line_no"], name="record_id"
    ).withColumns(
        {
            "record_id": F.col("record_id") + max_record_id,
            "dataset_id": F.lit(None).cast("long"),
            "measured_at": F.current_timestamp(),
        }
    )


def import_valid_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append all rows from uploaded files that pass validation to ``quality_records``.

    Returns the updated table, which is stored in ``output_dir`` for training to read. Rejected
    files are listed with their error codes in ``refused_uploads``. All new files are appended in a
    single write, and previously imported files are skipped.
    """
    outputs = Outputs(spark, output_dir)
    uploads = read_uploads(spark, data_dir)
    error_codes_expr = "sort_array(array_distinct(filter(issues, issue -> issue.severity = 'ERROR').code))"
    reports_df = uploads.reports(uploads.tallies(), settings.validation.minimum_rows)
    results_df = materialize(
        reports_df.selectExpr(
            "upload_id", "valid", f"{error_codes_expr} AS error_codes"
        )
    )
    outputs.json("refused_uploads").replace(
        results_df.filter("NOT valid").drop("valid")
    )

    seed_output_table(data_dir, outputs, "quality_records")
    existing_df = read_table(spark, outputs.path, "quality_records")
    lineage_cols = {"upload_id": "from_upload_id", "line_no": "from_line_no"}
    accepted_ids_df = results_df.filter("valid").select("upload_id")
    if lineage_cols["upload_id"] in existing_df.columns:
        accepted_ids_df = materialize(
            accepted_ids_df.subtract(
                existing_df.select(lineage_cols["upload_id"]).distinct()
            )
        )
    new_rows_df = lookup_join(
        uploads.records(), accepted_ids_df, ["upload_id"], "left_semi"
    ).drop("unparsable_count")
    records_df = _to_quality_records(
        materialize(new_rows_df), _get_max_record_id(existing_df)
    )
    outputs.table("quality_records").append(records_df.withColumnsRenamed(lineage_cols))

    return read_table(spark, outputs.path, "quality_records").selectExpr(
        "record_id",
        *(f"{stored_col} AS {alias}" for alias, stored_col in lineage_cols.items()),
        *(f"double({name}) AS {name}" for name in QUALITY_SCHEMA.feature_names),
        QUALITY_SCHEMA.label,
    )


def profile_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded file for missing values, duplicates, type errors and schema changes."""
    return read_uploads(spark, data_dir).profiles()
