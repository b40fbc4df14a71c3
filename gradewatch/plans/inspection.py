"""Jobs that inspect the saved outputs of other jobs."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.sources.models import get_active_promotion
from gradewatch.sources.registry import Registry
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

__all__ = ["show_active_model", "show_experiment", "show_table"]


def show_table(spark: SparkSession, data_dir: str, *, name: str) -> DataFrame:
    """Return the current contents of a saved table or report, such as ``alert_report``."""
    return read_table(spark, data_dir, name)


def show_experiment(
    spark: SparkSession, data_dir: str, *, experiment_id: str
) -> DataFrame:
    """Return an experiment's current registry record. Raises if the ID is unknown."""
    registry = Registry(Outputs(spark, data_dir))
    return spark.createDataFrame(
        [registry.load(experiment_id)], registry.current().schema
    )


def show_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the production record in force. It is an error if no model is in service."""
    promotions = read_table(spark, data_dir, "model_promotions")
    return spark.createDataFrame([get_active_promotion(promotions)], promotions.schema)
