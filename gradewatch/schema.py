"""Schema definitions for labelled records: features, valid ranges and class labels."""

from dataclasses import dataclass

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class Field:
    """A numeric column and its allowed values. Bounds are inclusive; None means unbounded."""

    name: str
    minimum: float | None = None
    maximum: float | None = None
    whole: bool = False


@dataclass(frozen=True)
class RecordSchema:
    """The features and target of a classification problem.

    ``labels`` are ordered from best to worst, and every report lists them in that order.
    ``critical_label`` is the class a model must not miss, so its recall has its own quality gate.
    """

    features: tuple[Field, ...]
    label: str
    labels: tuple[str, ...]
    critical_label: str

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a schema needs at least one feature")
        for kind, names in (("column names", self.columns), ("labels", self.labels)):
            if len(set(names)) < len(names) or not all(name.strip() for name in names):
                raise ValueError(f"{kind} must be unique and not blank: {list(names)}")
        if self.critical_label not in self.labels:
            raise ValueError(
                f"critical label {self.critical_label!r} is not among the labels"
            )

    @property
    def feature_names(self) -> list[str]:
        return [field.name for field in self.features]

    @property
    def columns(self) -> list[str]:
        return [*self.feature_names, self.label]

    @property
    def critical_recall(self) -> str:
        """Name of the column that holds the recall of the critical label."""
        return f"{self.critical_label.lower()}_recall"

    @property
    def probability_columns(self) -> dict[str, str]:
        return self.per_label("p_{}")

    @property
    def count_columns(self) -> dict[str, str]:
        return self.per_label("{}_count")

    def per_label(self, template: str) -> dict[str, str]:
        """Map each label to a column name built from ``template``."""
        return {label: template.format(label.lower()) for label in self.labels}


# The ten data quality metrics of a dataset, their valid ranges, and the quality labels.
QUALITY_SCHEMA = RecordSchema(
    features=(
        Field("row_count", minimum=1, whole=True),
        Field("column_count", minimum=1, whole=True),
        Field("missing_value_ratio", minimum=0, maximum=1),
        Field("duplicate_row_ratio", minimum=0, maximum=1),
        Field("invalid_type_ratio", minimum=0, maximum=1),
        Field("primary_key_uniqueness", minimum=0, maximum=1),
        Field("foreign_key_match_ratio", minimum=0, maximum=1),
        Field("schema_change_count", minimum=0, whole=True),
        Field("outlier_ratio", minimum=0, maximum=1),
        Field("freshness_delay_hours", minimum=0),
    ),
    label="quality_label",
    labels=("GOOD", "ACCEPTABLE", "POOR"),
    critical_label="POOR",
)

# The metrics an experiment reports for each candidate, with their valid ranges.
CANDIDATE_METRICS = (
    Field("accuracy", minimum=0, maximum=1),
    Field("f1_macro", minimum=0, maximum=1),
    Field("poor_recall", minimum=0, maximum=1),
    Field("prediction_latency_seconds", minimum=0),
    Field("training_duration_seconds", minimum=0),
)
