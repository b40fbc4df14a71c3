"""Parse and validate batches of CSV files, each with its own header.

The input is a table of lines: ``upload_id``, ``line_no`` and ``line_text``. Headers are found by
aggregation and joined back to the lines, so even a very large file is distributed across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.csv_text import split_csv_line, cell_value_sql, is_blank
from gradewatch.functions.hashing import fingerprint
from gradewatch.functions.numeric import all_finite, parse_number_sql, safe_divide
from gradewatch.functions.rules import broken_rule, is_label, is_valid_record
from gradewatch.operators.joins import lookup_join
from gradewatch.schema import QUALITY_SCHEMA, RecordSchema
from gradewatch.session import materialize

# Maps each issue code to its severity and message. Only an ERROR makes a file invalid.
ISSUES = {
    "FILE_NOT_FOUND": ("ERROR", "The file does not exist."),
    "EMPTY_DATASET": ("ERROR", "The file has no data rows."),
    "MISSING_COLUMN": ("ERROR", "A required column is absent."),
    "UNEXPECTED_COLUMN": (
        "WARNING",
        "A column is not part of the schema and will be ignored.",
    ),
    "MISSING_VALUES": ("ERROR", "Some cells have no value."),
    "DUPLICATE_ROWS": ("WARNING", "Some rows repeat an earlier row."),
    "INVALID_RECORD": ("ERROR", "Some rows break a type, range or label rule."),
    "UNKNOWN_LABEL": ("ERROR", "Some rows carry a label that is not allowed."),
    "MISSING_CLASS": ("ERROR", "No row carries this label."),
    "INSUFFICIENT_ROWS": ("ERROR", "The file has too few rows to train on."),
}


@dataclass(frozen=True)
class Uploads:
    """Parsed CSV files, split into ``headers`` (one row per file) and data ``rows``.

    Each row holds the schema columns as strings, with any extra columns in ``other_cells``.
    Missing values are normalized to null; ``written`` keeps the raw values of the schema columns.
    """

    headers: DataFrame
    rows: DataFrame
    schema: RecordSchema

    @classmethod
    def parse(
        cls, lines_df: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
    ) -> "Uploads":
        """Scan the lines once to extract each file's header, then align its rows to the schema."""
        is_non_blank = ~is_blank("line_text")
        first_line = F.min(F.when(is_non_blank, F.struct("line_no", "line_text")))
        header_names = F.coalesce(split_csv_line("first.line_text"), F.array())
        expected_columns = sql.string_array(schema.columns)
        unexpected_columns = F.array_except("names", expected_columns)

        def get_header_indices(column_names: Column) -> Column:
            return F.transform(
                column_names,
                lambda name: F.array_position("names", name).cast("int") - 1,
            )

        headers_df = materialize(
            lines_df.groupBy("upload_id")
            .agg(first_line.alias("first"))
            .withColumn("names", header_names)
            .select(
                "upload_id",
                F.expr("first.line_no AS header_line_no"),
                F.expr("bigint(size(array_distinct(names))) AS column_count"),
                F.array_except(expected_columns, "names").alias("missing_columns"),
                unexpected_columns.alias("unexpected_columns"),
                get_header_indices(expected_columns).alias("places"),
                get_header_indices(unexpected_columns).alias("other_places"),
            )
        )
        layouts_df = headers_df.select(
            "upload_id", "header_line_no", "places", "other_places"
        )
        data_lines_df = lookup_join(
            lines_df.filter(is_non_blank), layouts_df, ["upload_id"]
        ).filter("line_no > header_line_no")
        split_df = sql.with_column_evaluated_once(
            data_lines_df, "raw_cells", split_csv_line("line_text")
        )
        cell_exprs = [
            f"{cell_value_sql('raw_cells', f'places[{i}]')} AS {sql.quoted(name)}"
            for i, name in enumerate(schema.columns)
        ]
        extra_cells_expr = (
            f"transform(other_places, place -> {cell_value_sql('raw_cells', 'place')})"
        )
        raw_values_expr = "transform(places, place -> get(raw_cells, place)) AS written"
        rows_df = split_df.selectExpr(
            "upload_id",
            "line_no",
            *cell_exprs,
            f"{extra_cells_expr} AS other_cells",
            raw_values_expr,
        )
        return cls(headers_df, rows_df, schema)

    def records(self) -> DataFrame:
        """Return typed rows, each with a count of its non-null but unparsable feature values."""
        unparsable_count = F.expr(
            "feature_cell_count - number_count AS unparsable_count"
        )
        typed_df = self._typed(self.rows)
        return typed_df.select(
            "upload_id", "line_no", *self.schema.columns, unparsable_count
        )

    def tallies(self) -> DataFrame:
        """Aggregate row and cell counts by file and label, as the input to all reports.

        Duplicates are detected by row hash to avoid shuffling arbitrarily long cell values.
        """
        # Concatenation is lossless: cells never contain newlines, and non-null cells are never empty.
        flattened_df = self.rows.selectExpr(
            "*",
            r"array_join(other_cells, '\n', '') AS other_text",
            "if(size(other_cells) = 0, 0, size(array_compact(other_cells))) AS other_count",
        )
        typed_df = self._typed(
            flattened_df.withColumn(
                "content", fingerprint([*self.schema.columns, "other_text"])
            )
        )
        integer_columns = [
            sql.quoted(field.name) for field in self.schema.features if field.whole
        ]
        non_integer_terms = "".join(
            f" + if({name} - rint({name}) != 0, 1, 0)" for name in integer_columns
        )
        has_label = f"int({sql.quoted(self.schema.label)} IS NOT NULL)"
        row_metrics = {
            "row_count": F.lit(1),
            "filled_cell_count": F.expr(
                f"feature_cell_count + {has_label} + other_count"
            ),
            "feature_cell_count": F.expr("feature_cell_count"),
            "ill_typed_count": F.expr(
                f"feature_cell_count - number_count{non_integer_terms}"
            ),
            "invalid_record_count": (~is_valid_record(self.schema)).cast("int"),
        }
        group_keys = ["upload_id", self.schema.label]
        distinct_df = typed_df.groupBy(*group_keys, "content.high", "content.low").agg(
            *[F.sum(metric).alias(name) for name, metric in row_metrics.items()]
        )
        return distinct_df.groupBy(*group_keys).agg(
            F.expr("sum(row_count - 1) AS duplicate_row_count"),
            *[F.expr(f"sum({name}) AS {name}") for name in row_metrics],
        )

    def summaries(self, counts_df: DataFrame) -> DataFrame:
        """Return one row per file with header metadata, totals and row counts per known label."""
        label_col = sql.quoted(self.schema.label)
        agg_exprs = {name: F.sum(name) for name in counts_df.columns[2:]}
        for label, name in self.schema.count_columns.items():
            agg_exprs[name] = F.expr(
                f"sum(if({label_col} = {sql.string(label)}, row_count, 0))"
            )
        agg_exprs["unknown_label_count"] = F.count_if(self._has_unknown_label())
        totals_df = counts_df.groupBy("upload_id").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        joined_df = self.headers.join(totals_df, "upload_id", "left").fillna(
            0, list(agg_exprs)
        )
        return joined_df.selectExpr(
            "*",
            "row_count * column_count - filled_cell_count AS missing_value_count",
            "bigint(size(missing_columns)) AS missing_column_count",
            "bigint(size(unexpected_columns)) AS unexpected_column_count",
        )

    def unknown_labels(self, counts_df: DataFrame) -> DataFrame:
        """Return row counts per file for each label that is not in the schema."""
        unknown_df = counts_df.filter(self._has_unknown_label())
        return unknown_df.select("upload_id", self.schema.label, "row_count")

    def reports(self, counts_df: DataFrame, minimum_rows: int) -> DataFrame:
        """Build one validation report per file, including ``issues`` and ``class_distribution``.

        The number of unknown labels in a file is unbounded, so the report only counts them;
        ``unknown_labels`` lists them. Row validation is skipped if a required column is missing.
        """
        invalid_record_count = F.expr(
            "if(missing_column_count > 0, 0, invalid_record_count)"
        )
        summaries_df = self.summaries(counts_df).withColumn(
            "invalid_record_count", invalid_record_count
        )
        count_columns = self.schema.count_columns
        has_label_column = ~F.array_contains("missing_columns", self.schema.label)
        missing_classes = [
            F.when(has_label_column & (F.col(name) == 0), label)
            for label, name in count_columns.items()
        ]
        issues = F.concat(
            _file_level_issues("EMPTY_DATASET", "row_count = 0"),
            _issues_per_subject("MISSING_COLUMN", "missing_columns"),
            _issues_per_subject("UNEXPECTED_COLUMN", "unexpected_columns"),
            _file_level_issues("MISSING_VALUES", "missing_value_count"),
            _file_level_issues("DUPLICATE_ROWS", "duplicate_row_count"),
            _file_level_issues("INVALID_RECORD", "invalid_record_count"),
            _file_level_issues("UNKNOWN_LABEL", "unknown_label_count"),
            _issues_per_subject(
                "MISSING_CLASS", F.array_compact(F.array(*missing_classes))
            ),
            _file_level_issues("INSUFFICIENT_ROWS", f"row_count < {minimum_rows}"),
        )
        class_distribution = F.map_from_arrays(
            sql.string_array(count_columns), F.array(*count_columns.values())
        )
        return summaries_df.withColumn("issues", issues).select(
            "upload_id",
            F.expr("NOT array_contains(issues.severity, 'ERROR') AS valid"),
            "row_count",
            "column_count",
            "missing_value_count",
            "duplicate_row_count",
            "missing_column_count",
            "unexpected_column_count",
            "invalid_record_count",
            *count_columns.values(),
            class_distribution.alias("class_distribution"),
            "issues",
        )

    def issues(self, counts_df: DataFrame, minimum_rows: int) -> DataFrame:
        """Return one row per file and issue, listing each unknown label separately."""
        issues_df = self.reports(counts_df, minimum_rows).select(
            "upload_id", F.inline("issues")
        )
        label_issues_df = self.unknown_labels(counts_df).select(
            "upload_id",
            F.inline(_issues_per_subject("UNKNOWN_LABEL", F.array(self.schema.label))),
        )
        return issues_df.filter("code != 'UNKNOWN_LABEL'").unionByName(label_issues_df)

    def invalid_cells(self) -> DataFrame:
        """Return each invalid cell's line, ``column_name``, first failed ``rule`` and ``cell_text``.

        Files with missing columns are skipped. ``cell_text`` is null if the line ends before the cell.
        """
        complete_files_df = self.headers.filter("size(missing_columns) = 0").select(
            "upload_id"
        )
        rows_df = lookup_join(self.rows, complete_files_df, ["upload_id"], "left_semi")
        null_flags = F.array(
            *(F.isnull(sql.quoted(name)) for name in self.schema.columns)
        )
        typed_df = self._typed(rows_df.withColumn("missing", null_flags))
        validated_df = sql.with_column_evaluated_once(
            typed_df, "is_valid", is_valid_record(self.schema)
        )

        rule_exprs = [
            F.when(F.isnull(sql.quoted(field.name)), "NOT_A_NUMBER").otherwise(
                broken_rule(field)
            )
            for field in self.schema.features
        ]
        rule_exprs.append(F.when(self._has_unknown_label(), "UNKNOWN_LABEL"))
        cells_df = validated_df.filter("NOT is_valid").select(
            "*", F.posexplode(F.array(*rule_exprs)).alias("place", "rule")
        )
        return cells_df.filter("missing[place] OR rule IS NOT NULL").select(
            "upload_id",
            "line_no",
            F.get(sql.string_array(self.schema.columns), "place").alias("column_name"),
            F.expr("if(missing[place], 'MISSING', rule) AS rule"),
            F.expr("written[place] AS cell_text"),
        )

    def reference_verdicts(self, records_df: DataFrame) -> DataFrame:
        """Validate each file's typed records as drift reference data; ``reason`` is null if valid."""
        feature_names = self.schema.feature_names
        counts_df = records_df.groupBy("upload_id").agg(
            F.count_if(~all_finite(feature_names)).alias("incomplete_row_count")
        )
        missing_features = F.array_intersect(
            "missing_columns", sql.string_array(feature_names)
        ).alias("missing_columns")
        reason_expr = """CASE WHEN incomplete_row_count IS NULL THEN 'EMPTY_DATASET'
                         WHEN size(missing_columns) > 0 THEN 'MISSING_COLUMN'
                         WHEN incomplete_row_count > 0 THEN 'NOT_A_FINITE_NUMBER' END"""
        joined_df = self.headers.select("upload_id", missing_features).join(
            counts_df, "upload_id", "left"
        )
        return joined_df.withColumn("reason", F.expr(reason_expr))

    def profiles(self) -> DataFrame:
        """Compute the data quality metrics available for untyped data, one row per file."""
        cell_count = F.expr("row_count * column_count")
        return self.summaries(self.tallies()).select(
            "upload_id",
            "row_count",
            "column_count",
            safe_divide("missing_value_count", cell_count).alias("missing_value_ratio"),
            safe_divide("duplicate_row_count", "row_count").alias(
                "duplicate_row_ratio"
            ),
            safe_divide("ill_typed_count", "feature_cell_count").alias(
                "invalid_type_ratio"
            ),
            F.expr(
                "missing_column_count + unexpected_column_count AS schema_change_count"
            ),
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        """Parse features as numbers, counting non-null values before and after parsing."""
        feature_names = self.schema.feature_names
        non_null_count = F.expr(
            " + ".join(f"int({sql.quoted(name)} IS NOT NULL)" for name in feature_names)
        )
        parse_exprs = {
            name: F.expr(parse_number_sql(sql.quoted(name))) for name in feature_names
        }
        parsed_df = df.withColumns(
            {"feature_cell_count": non_null_count, **parse_exprs}
        )
        return parsed_df.withColumn("number_count", non_null_count)

    def _has_unknown_label(self) -> Column:
        return F.isnotnull(self.schema.label) & ~is_label(
            self.schema.label, self.schema
        )


def with_missing_file_reports(
    reports_df: DataFrame, missing_files_df: DataFrame
) -> DataFrame:
    """Append a FILE_NOT_FOUND report with zero counts for each missing ``upload_id`` and ``path``."""
    not_found_df = missing_files_df.select(
        "upload_id",
        F.lit(False).alias("valid"),
        F.create_map().cast("map<string,bigint>").alias("class_distribution"),
        _issues_per_subject("FILE_NOT_FOUND", F.array("path")).alias("issues"),
    )
    count_columns = [
        name for name in reports_df.columns if name not in not_found_df.columns
    ]
    return reports_df.unionByName(
        not_found_df.withColumns(dict.fromkeys(count_columns, F.lit(0)))
    )


def _issue_struct(code: str, subject: Column, count_expr: str) -> Column:
    severity, message = ISSUES[code]
    return F.struct(
        F.expr(f"'{code}' AS code"),
        subject.alias("subject"),
        F.expr(f"'{severity}' AS severity"),
        F.expr(f"bigint({count_expr}) AS issue_count"),
        F.expr(f"{sql.string(message)} AS message"),
    )


def _file_level_issues(code: str, count_expr: str) -> Column:
    """Build an array with one file-level issue, or an empty one if ``count_expr`` is zero or false."""
    issue_array = F.array(_issue_struct(code, F.lit(""), count_expr))
    return F.when(F.expr(f"bigint({count_expr}) > 0"), issue_array).otherwise(F.array())


def _issues_per_subject(code: str, subjects: Column | str) -> Column:
    """Build an array with one issue per subject."""
    return F.transform(subjects, lambda subject: _issue_struct(code, subject, "1"))
