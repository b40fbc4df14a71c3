"""Validate typed records: rule violations, duplicates, labels and training requirements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gradewatch.functions import sql
from gradewatch.functions.numeric import missing_count, safe_divide, total
from gradewatch.functions.rules import (
    broken_rule,
    is_label,
    is_trainable,
    is_valid_record,
)
from gradewatch.operators.joins import lookup_join
from gradewatch.schema import QUALITY_SCHEMA, SPLITS, TRAIN, Field, RecordSchema
from gradewatch.session import materialize, create_small_df


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing, duplicated or non-numeric."""
    types_by_column = {
        name: [f.dataType for f in df.schema if f.name == name] for name in columns
    }
    if missing_columns := [
        name for name, dtypes in types_by_column.items() if not dtypes
    ]:
        raise ValueError(f"MISSING_COLUMN: {missing_columns}")
    if duplicate_columns := [
        name for name, dtypes in types_by_column.items() if len(dtypes) > 1
    ]:
        raise ValueError(f"DUPLICATE_COLUMN: {duplicate_columns}")
    if non_numeric_columns := [
        name
        for name, dtypes in types_by_column.items()
        if not isinstance(dtypes[0], NumericType)
    ]:
        raise ValueError(f"NOT_NUMERIC: {non_numeric_columns}")


def require_columns(df: DataFrame, schema: RecordSchema) -> None:
    """Raise ``ValueError`` unless ``df`` has the schema's label and all its numeric features."""
    if missing_columns := [name for name in schema.columns if name not in df.columns]:
        raise ValueError(f"MISSING_COLUMN: {missing_columns}")
    require_numeric(df, schema.feature_names)


def codes_where(conditions: Mapping[str, Column]) -> Column:
    """Build an array of the codes whose condition is true, preserving input order."""
    codes = [
        F.when(condition, code).otherwise("") for code, condition in conditions.items()
    ]
    return F.array_remove(F.array(*codes), "")


def _violation_struct(
    column_name: str, rule: Column, value: str = "NULL", text: str = "NULL"
) -> Column:
    return F.struct(
        F.expr(f"{sql.string(column_name)} AS column_name"),
        rule.alias("rule"),
        F.expr(f"nanvl(double({value}), NULL) AS observed_value"),
        F.expr(f"string({text}) AS observed_text"),
    )


def _filter_failed_checks(checks: Sequence[Column]) -> Column:
    return F.filter(F.array(*checks), lambda check: F.isnotnull(check["rule"]))


def range_violations(fields: Sequence[Field]) -> Column:
    """Build an array of a row's range violations: column_name, rule, observed_value, observed_text."""
    return _filter_failed_checks(
        [_violation_struct(f.name, broken_rule(f), sql.quoted(f.name)) for f in fields]
    )


def record_violations(schema: RecordSchema) -> Column:
    """Build an array of a record's range violations, followed by its label violation if any."""
    is_unknown_label = ~is_label(schema.label, schema)
    label_rule = F.when(F.isnull(schema.label), "MISSING").when(
        is_unknown_label, "UNKNOWN_LABEL"
    )
    label_check = _violation_struct(
        schema.label, label_rule, text=sql.quoted(schema.label)
    )
    return F.concat(
        range_violations(schema.features), _filter_failed_checks([label_check])
    )


def list_violations(
    df: DataFrame, key_col: str, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Return one row per record and invalid column, with the record's total violation count."""
    invalid_df = df.filter(~is_valid_record(schema))
    violations_df = sql.with_column_evaluated_once(
        invalid_df, "violations", record_violations(schema)
    )
    return violations_df.select(
        key_col, F.inline("violations"), F.size("violations").alias("violation_count")
    )


def find_untrainable_records(
    df: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Return the records to exclude from training, with ``reasons`` like 'row_count: MISSING'."""
    violation_reasons = F.transform(
        record_violations(schema),
        lambda violation: F.concat_ws(
            ": ", violation["column_name"], violation["rule"]
        ),
    )
    infinity_checks = {
        f"{name}: NOT_FINITE": F.expr(
            f"abs(double({sql.quoted(name)})) = double('inf')"
        )
        for name in schema.feature_names
    }
    reasons = F.concat(violation_reasons, codes_where(infinity_checks))
    return df.filter(~is_trainable(schema)).withColumn("reasons", reasons)


def find_duplicate_records(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return duplicates on ``columns``, each with its group's smallest key and size.

    The record with the smallest key is treated as the original and excluded. Uses an aggregation
    instead of a window to avoid skew from sending all copies of a record to one task.
    """
    first_key_col = f"first_{key_col}"
    content_df = df.select(key_col, F.struct(*columns).alias("content"))
    groups_df = content_df.groupBy("content").agg(
        F.min(key_col).alias(first_key_col), F.count("*").alias("group_size")
    )
    duplicates_df = lookup_join(
        content_df, materialize(groups_df.filter("group_size > 1")), ["content"]
    )
    return duplicates_df.filter(F.col(key_col) != F.col(first_key_col)).select(
        key_col, first_key_col, "group_size"
    )


def label_distribution(
    df: DataFrame, schema: RecordSchema = QUALITY_SCHEMA
) -> DataFrame:
    """Return the count, share and error code (if any) of each observed or expected label."""
    label_col = schema.label
    expected_df = create_small_df(
        df.sparkSession,
        [{label_col: label, "rows": 0} for label in schema.labels],
        f"{sql.quoted(label_col)} string, rows int",
    )
    labelled_df = df.filter(F.isnotnull(label_col)).select(
        label_col, F.lit(1).alias("rows")
    )
    counts_df = (
        labelled_df.unionByName(expected_df)
        .groupBy(label_col)
        .agg(F.sum("rows").alias("record_count"))
    )
    error_code = F.when(~is_label(label_col, schema), "UNKNOWN_LABEL")
    return counts_df.select(
        "*",
        safe_divide(
            "record_count", counts_df.agg(F.sum("record_count")).scalar()
        ).alias("share"),
        error_code.when(F.expr("record_count = 0"), "MISSING_CLASS").alias("code"),
    )


def validation_reports(
    df: DataFrame,
    minimum_rows: int,
    by: Sequence[str] = (),
    schema: RecordSchema = QUALITY_SCHEMA,
) -> DataFrame:
    """Return issue counts, error codes and a ``valid`` flag per group, or for the whole table.

    Duplicate rows are counted but do not fail validation.
    """
    require_columns(df, schema)
    distinct_df = df.groupBy(*by, *schema.columns).agg(F.count("*").alias("copies"))
    row_count = F.col("copies")
    label_col = F.col(schema.label)
    missing_per_row = missing_count(df.schema[name] for name in schema.columns)
    is_known_label = is_label(schema.label, schema)
    counts_df = distinct_df.groupBy(*by).agg(
        total(row_count).alias("record_count"),
        total(missing_per_row * row_count).alias("missing_value_count"),
        total(row_count - 1).alias("duplicate_row_count"),
        total(F.when(~is_valid_record(schema), row_count)).alias(
            "invalid_record_count"
        ),
        total(F.when(F.isnotnull(label_col) & ~is_known_label, row_count)).alias(
            "unknown_label_count"
        ),
        *[
            total(F.when(label_col == label, row_count)).alias(name)
            for label, name in schema.count_columns.items()
        ],
    )
    error_conditions = {
        "EMPTY_DATASET": F.expr("record_count = 0"),
        "INSUFFICIENT_ROWS": F.expr(f"record_count < {minimum_rows}"),
        "INVALID_RECORD": F.expr("invalid_record_count > 0"),
        "MISSING_CLASS": F.array_min(F.array(*schema.count_columns.values())) == 0,
        "MISSING_VALUES": F.expr("missing_value_count > 0"),
        "UNKNOWN_LABEL": F.expr("unknown_label_count > 0"),
    }
    reports_df = counts_df.withColumn("error_codes", codes_where(error_conditions))
    return reports_df.withColumn("valid", F.expr("size(error_codes) = 0"))


def require_minimum_class_counts(
    class_counts: Mapping[str, int],
    minimum_rows: int,
    schema: RecordSchema = QUALITY_SCHEMA,
) -> None:
    """Raise ``ValueError`` with error codes if the training data is too small or lacks a class."""
    row_count = sum(class_counts.values())
    missing_classes = [label for label in schema.labels if not class_counts.get(label)]
    error_conditions = {
        "EMPTY_DATASET": row_count == 0,
        f"INSUFFICIENT_ROWS ({row_count} of {minimum_rows})": row_count < minimum_rows,
        f"MISSING_CLASS ({', '.join(missing_classes)})": bool(missing_classes),
    }
    if error_codes := [code for code, failed in error_conditions.items() if failed]:
        raise ValueError(
            f"the data set cannot be used for training: {', '.join(error_codes)}"
        )


def validate_splits(df: DataFrame, schema: RecordSchema = QUALITY_SCHEMA) -> DataFrame:
    """Return missing and infinite value counts and a ``usable`` flag per ``split_name`` and column.

    Empty splits are included in the result. The train split needs at least two distinct labels.
    """
    require_columns(df, schema)
    agg_exprs = {}
    for i, name in enumerate(schema.columns):
        is_infinite = f"abs(double({sql.quoted(name)})) = double('inf')"
        agg_exprs[f"missing_{i}"] = F.sum(missing_count([df.schema[name]]))
        agg_exprs[f"infinite_{i}"] = F.expr(
            "0" if name == schema.label else f"count_if({is_infinite})"
        )
    per_label_df = df.groupBy("split_name", schema.label).agg(
        F.count("*").alias("record_count"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    splits_df = create_small_df(
        df.sparkSession, [{"split_name": name} for name in SPLITS], "split_name string"
    )
    per_split_df = (
        per_label_df.unionByName(splits_df, allowMissingColumns=True)
        .groupBy("split_name")
        .agg(
            F.count(schema.label).alias("labels"),
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("record_count", *agg_exprs)
            ],
        )
    )
    column_stats = sql.array(
        f"""struct({sql.string(name)} AS column_name, record_count,
                   missing_{i} AS missing_count, infinite_{i} AS infinite_count,
                   {'labels' if name == schema.label else 'NULL'} AS class_count)"""
        for i, name in enumerate(schema.columns)
    )
    is_usable = f"""record_count > 0 AND missing_count = 0 AND infinite_count = 0
                 AND (split_name != '{TRAIN}' OR coalesce(class_count >= 2, true))"""
    per_column_df = per_split_df.selectExpr("split_name", f"inline({column_stats})")
    return per_column_df.withColumn("usable", F.expr(is_usable))
