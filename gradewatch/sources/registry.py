"""Experiment registry storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from gradewatch.session import create_small_df
from gradewatch.sources.layouts import TABLE_SCHEMAS
from gradewatch.sources.store import MERGED_AT_ONCE, Outputs

# Reads merge all batches registered since the last compaction, so keep this threshold low.
_BATCHES_BEFORE_COMPACTION = MERGED_AT_ONCE


@dataclass(frozen=True)
class Artifact:
    """A reference to an output saved by an experiment."""

    artifact_name: str
    artifact_type: str
    artifact_path: str


@dataclass
class Experiment:
    """A running experiment. The caller populates its candidates and artifacts."""

    experiment_id: str
    created_at: datetime
    random_state: int
    dataset_path: str
    candidates: list[dict] = field(default_factory=list)
    artifacts: list[Artifact] = field(default_factory=list)
