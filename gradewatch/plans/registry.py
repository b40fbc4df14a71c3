"""Jobs for the experiment registry in ``experiment_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gradewatch.schema import CANDIDATE_METRICS
from gradewatch.settings import DEFAULTS, Settings
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = []


def _read_experiment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_records")
