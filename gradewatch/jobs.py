"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradewatch.plans import (
    alerts,
    baselines,
    drift,
    evaluation,
    inspection,
    lifecycle,
    logs,
    monitoring,
    preparation,
    profiling,
    records,
    registry,
    retraining,
    scoring,
    serving,
    training,
    uploads,
)
from gradewatch.streaming import ingest, watch

_MODULES = (
    uploads,
    records,
    preparation,
    training,
    evaluation,
    registry,
    scoring,
    logs,
    monitoring,
    drift,
    baselines,
    alerts,
    serving,
    profiling,
    lifecycle,
    retraining,
    ingest,
    watch,
    inspection,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
