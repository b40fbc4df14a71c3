"""Column expressions for a schema's range and label validation rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.numeric import all_finite
from gradewatch.schema import Field, RecordSchema


def _build_rule_conditions(field: Field) -> dict[str, str]:
    """Map each violation code to the SQL condition a valid value must satisfy, in check order."""
    # Coalescing null to NaN also prevents Parquet predicate pushdown, which would decode each
    # column's dictionary once per bound without ever skipping a row group.
    value = f"coalesce(double({sql.quoted(field.name)}), double('NaN'))"
    rules = {"MISSING": f"NOT isnan({value})"}
    if field.whole:
        rules["NOT_WHOLE"] = f"{value} % 1 = 0"
    if field.minimum is not None:
        rules["BELOW_MINIMUM"] = f"{value} >= {sql.double(field.minimum)}"
    if field.maximum is not None:
        rules["ABOVE_MAXIMUM"] = f"{value} <= {sql.double(field.maximum)}"
    return rules


def broken_rule(field: Field) -> Column:
    """Return the code of the first rule that the field's value violates, or null if it is valid."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{rule}'"
        for rule, condition in _build_rule_conditions(field).items()
    )
    return F.expr(f"CASE {cases} END")


def all_in_range(fields: Iterable[Field]) -> Column:
    """Check whether all fields satisfy their validation rules. Never returns null."""
    conditions = []
    for rules in map(_build_rule_conditions, fields):
        # NaN already fails these rules, and fewer conditions keep the generated method compilable.
        if "NOT_WHOLE" in rules or "ABOVE_MAXIMUM" in rules:
            del rules["MISSING"]
        conditions += rules.values()
    return F.expr(" AND ".join(conditions))


def is_label(name: str, schema: RecordSchema) -> Column:
    """Check whether the value exactly matches one of the schema's labels. Never returns null."""
    labels = ", ".join(map(sql.string, schema.labels))
    return F.expr(
        f"{sql.quoted(name)} IS NOT NULL AND {sql.quoted(name)} IN ({labels})"
    )


def label_index(name: str, labels: Iterable[str]) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or null if not found."""
    cases = " ".join(
        f"WHEN {sql.string(label)} THEN {i}" for i, label in enumerate(labels)
    )
    return F.expr(f"CASE {sql.quoted(name)} {cases} END")


def is_valid_record(schema: RecordSchema) -> Column:
    """Check whether all features are in range and the label is known."""
    return all_in_range(schema.features) & is_label(schema.label, schema)


def is_trainable(schema: RecordSchema) -> Column:
    """Check whether a record is both valid and finite, since unbounded ranges allow infinity."""
    unbounded = [
        f.name
        for f in schema.features
        if None in (f.minimum, f.maximum) and not f.whole
    ]
    is_valid = is_valid_record(schema)
    return is_valid & all_finite(unbounded) if unbounded else is_valid
