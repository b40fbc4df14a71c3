"""Incremental aggregates of the prediction log, so that earlier batches are never reprocessed."""

from pyspark.sql import DataFrame

from gradewatch.operators import summary
from gradewatch.sources.store import Outputs


class DailyTotals:
    """An aggregate table with one row per UTC day."""

    def __init__(self, outputs: Outputs) -> None:
        self._stored = outputs.table("daily_totals")

    def absorb(self, log_df: DataFrame, batch: str) -> None:
        """Merge a batch into the daily totals, including late data. Skip it if already merged."""
        daily_df = summary.totals(log_df, [summary.log_date()])
        if self._stored.exists():
            combined_df = daily_df.unionByName(self._stored.read())
            daily_df = combined_df.groupBy("log_date").agg(*summary.rollup_aggregates())
        self._stored.replace(daily_df, batch)

    def running_summary(self) -> DataFrame:
        """Return the cumulative summary as of the end of each day that has records."""
        count_columns = [
            "log_date",
            "day_count",
            "total_count",
            "failed_count",
            "success_rate",
        ]
        cumulative_df = summary.running_summary(self._stored.read())
        return cumulative_df.select(*count_columns, *summary.measure_names())
