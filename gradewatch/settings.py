"""Configuration settings and their defaults. Settings are validated on construction."""

import tomllib
from dataclasses import dataclass, fields, replace
from pathlib import Path

EXACT_STRATEGIES = ("mean", "median", "most_frequent")
IMPUTATION_STRATEGIES = (*EXACT_STRATEGIES, "approximate_median")
CANDIDATE_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")

# Maximum supported tree depth.
MAXIMUM_TREE_DEPTH = 30


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ValidationSettings:
    """Minimum row count required for a training dataset."""

    minimum_rows: int = 30

    def __post_init__(self) -> None:
        _require(self.minimum_rows >= 1, "minimum_rows must be at least 1")


@dataclass(frozen=True)
class SplitSettings:
    """Validation and test split ratios; the train split gets the remainder."""

    validation_ratio: float = 0.15
    test_ratio: float = 0.15
    seed: int = 42
    stratify: bool = True

    def __post_init__(self) -> None:
        ratios = (self.validation_ratio, self.test_ratio)
        _require(
            min(ratios) > 0 and sum(ratios) < 1, "every split needs a share above 0"
        )


@dataclass(frozen=True)
class PreprocessingSettings:
    """Imputation strategy for missing values, and whether features are standardized."""

    strategy: str = "median"
    scale: bool = True

    def __post_init__(self) -> None:
        is_supported = self.strategy in IMPUTATION_STRATEGIES
        _require(is_supported, f"strategy must be one of {IMPUTATION_STRATEGIES}")


@dataclass(frozen=True)
class ModelSettings:
    """Settings common to all models. ``balanced`` gives every class equal weight in training."""

    enabled: bool = True
    version: str = "1.0.0"
    balanced: bool = False

    def __post_init__(self) -> None:
        _require(bool(self.version.strip()), "a model version must not be blank")


@dataclass(frozen=True)
class LogisticSettings(ModelSettings):
    """Multinomial logistic regression with a ridge penalty."""

    maximum_iterations: int = 1000

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.maximum_iterations >= 1, "maximum_iterations must be at least 1")


@dataclass(frozen=True)
class ForestSettings(ModelSettings):
    """Random forest. ``sample_rows`` is the approximate training sample size; 0 uses all rows."""

    tree_count: int = 200
    max_depth: int = MAXIMUM_TREE_DEPTH
    minimum_split_rows: int = 2
    minimum_leaf_rows: int = 1
    sample_rows: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.tree_count >= 1, "tree_count must be at least 1")
        _require(1 <= self.max_depth <= MAXIMUM_TREE_DEPTH, "max_depth must be 1 to 30")
        _require(self.minimum_split_rows >= 2, "minimum_split_rows must be at least 2")
        _require(self.minimum_leaf_rows >= 1, "minimum_leaf_rows must be at least 1")
        _require(
            self.sample_rows == 0 or self.sample_rows >= 100,
            "sample_rows must be at least 100, or 0 for all rows",
        )


@dataclass(frozen=True)
class BoostingSettings(ModelSettings):
    """Gradient-boosted trees."""

    stage_count: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.stage_count >= 1, "stage_count must be at least 1")
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )
        _require(1 <= self.max_depth <= MAXIMUM_TREE_DEPTH, "max_depth must be 1 to 30")


@dataclass(frozen=True)
class TrainingSettings:
    """Random seed for all models, and the cooldown in days between automatic retraining runs."""

    seed: int = 42
    cooldown_days: int = 7

    def __post_init__(self) -> None:
        _require(self.seed >= 0, "seed must not be negative")
        _require(self.cooldown_days >= 1, "cooldown_days must be at least 1")


@dataclass(frozen=True)
class Gate:
    """Minimum metric values required to accept a model. Thresholds are inclusive."""

    minimum_f1_macro: float = 0.80
    minimum_critical_recall: float = 0.85

    def __post_init__(self) -> None:
        thresholds = (self.minimum_f1_macro, self.minimum_critical_recall)
        _require(
            all(0 <= value <= 1 for value in thresholds),
            "gate thresholds must be 0 to 1",
        )


@dataclass(frozen=True)
class DriftSettings:
    """Binning, thresholds and reference data for the population stability index (PSI).

    The reference is the baseline saved in ``baseline_dir``, falling back to ``reference_table``.
    """

    bin_count: int = 10
    minimum_rows: int = 30
    warning_threshold: float = 0.10
    drift_threshold: float = 0.25
    reference_table: str = "quality_records"
    baseline_dir: str = ""

    def __post_init__(self) -> None:
        _require(self.bin_count >= 2, "bin_count must be at least 2")
        _require(self.minimum_rows >= 1, "minimum_rows must be at least 1")
        _require(
            0 <= self.warning_threshold < self.drift_threshold,
            "thresholds must satisfy 0 <= warning_threshold < drift_threshold",
        )


@dataclass(frozen=True)
class AlertThresholds:
    """Warning and critical thresholds for failure rate, mean confidence and mean latency."""

    warning_failure_rate: float = 0.05
    critical_failure_rate: float = 0.15
    warning_confidence: float = 0.70
    critical_confidence: float = 0.50
    warning_latency_seconds: float = 0.20
    critical_latency_seconds: float = 1.00

    def __post_init__(self) -> None:
        _require(
            0 <= self.warning_failure_rate <= self.critical_failure_rate <= 1,
            "failure rates must satisfy 0 <= warning <= critical <= 1",
        )
        _require(
            0 <= self.critical_confidence <= self.warning_confidence <= 1,
            "confidences must satisfy 0 <= critical <= warning <= 1",
        )
        _require(
            0 <= self.warning_latency_seconds <= self.critical_latency_seconds,
            "latencies must satisfy 0 <= warning <= critical",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each attribute is a section of the configuration file."""

    validation: ValidationSettings = ValidationSettings()
    split: SplitSettings = SplitSettings()
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    training: TrainingSettings = TrainingSettings()
    baseline: LogisticSettings = LogisticSettings(version="0.1.0")
    logistic_regression: LogisticSettings = LogisticSettings()
    random_forest: ForestSettings = ForestSettings()
    gradient_boosting: BoostingSettings = BoostingSettings()
    gate: Gate = Gate()
    promotion_gate: Gate = Gate()
    drift: DriftSettings = DriftSettings()
    alerts: AlertThresholds = AlertThresholds()

    def candidates(self) -> dict[str, ModelSettings]:
        """Return the settings of the enabled candidates, keyed by name and in training order."""
        models = {name: getattr(self, name) for name in CANDIDATE_NAMES}
        enabled_models = {
            name: model for name, model in models.items() if model.enabled
        }
        _require(bool(enabled_models), "no candidate model is enabled")
        return enabled_models


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file. Omitted keys use their defaults; unknown keys are rejected."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    known_sections = {field.name for field in fields(Settings)}
    sections = {}
    for section, overrides in config.items():
        _require(
            section in known_sections and isinstance(overrides, dict),
            f"unknown settings section {section}",
        )
        defaults = getattr(DEFAULTS, section)
        field_types = {field.name: field.type for field in fields(defaults)}
        for key, value in overrides.items():
            _require(key in field_types, f"unknown setting {section}.{key}")
            allowed_types = (
                (int, float) if field_types[key] is float else (field_types[key],)
            )
            _require(
                type(value) in allowed_types,
                f"{section}.{key} must be of type {field_types[key].__name__}",
            )
        sections[section] = replace(defaults, **overrides)
    return Settings(**sections)
