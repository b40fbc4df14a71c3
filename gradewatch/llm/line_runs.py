"""An incremental index of line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash. All runs use the same bucketing, so a new
batch can be sort-merge joined against them without reshuffling or re-sorting the runs.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.llm.tables import shuffle_partitions
from gradewatch.session import configured, new_scratch_path
from gradewatch.sources import files
from gradewatch.sources.commits import CommitLog

HASH_COLUMNS = ["hash_high", "hash_low"]

_ENTRY_SCHEMA = "hash_high bigint, hash_low bigint, documents bigint, owner bigint"
# Force bucketed scans and let Spark rely on each run's existing sort order.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class IndexRun:
    """A directory of index entries. Batches write to level 0; compaction writes to the next level."""

    folder: str
    level: int


def _merge_run_pair(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Avoid union + sum: over bucketed scans, Spark 4.1 fails to group equal hashes together.
    joined = newer.alias("newer").join(
        older.alias("older").hint("merge"), HASH_COLUMNS, "full"
    )
    return joined.selectExpr(
        *HASH_COLUMNS,
        "zeroifnull(newer.documents) + zeroifnull(older.documents) AS documents",
        "coalesce(older.owner, newer.owner) AS owner",
    )


class LineIndex:
    """Maps each line hash to its document frequency (``documents``) and the ``owner`` that keeps it.

    The owner is the largest document ID containing the line in the first batch where it appears.
    A level is compacted once it has ``fan_out`` runs, so the run count grows logarithmically. The
    index is stored at ``path``, by default a new shared scratch directory, and supports one writer
    at a time. The number of ``buckets`` is fixed by the first batch and defaults to the session's
    shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        fan_out: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self.spark = spark
        self.path = files.qualify_path(spark, path or new_scratch_path(spark))
        if files.literal(self.path) != self.path:
            raise ValueError(
                f"Spark's catalog would read this path as a pattern: {self.path}"
            )
        self._fan_out = fan_out
        self._log = CommitLog(spark, self.path)
        state = self._log.state()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = buckets or min(shuffle_partitions(spark), max_buckets)
        self._buckets = state["buckets"] if state else buckets

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        state = self._log.state()
        return [IndexRun(**run) for run in state["runs"]] if state else []

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index the ``doc_id`` and hash of each line of new documents. Idempotent per ``batch_id``.

        Unseen lines are found by anti-joining the batch against every run and are assigned an
        owner. Lines already in the index only have their counts incremented.
        """
        if self._log.has_batch(batch_id):
            return
        runs = self.runs()
        with configured(self.spark, _BUCKETED_SCAN_CONF):
            entries = unseen = (
                lines.select(*HASH_COLUMNS, F.col("doc_id").cast("long"))
                .distinct()
                .groupBy(*HASH_COLUMNS)
                .agg(F.count("*").alias("documents"), F.max("doc_id").alias("owner"))
                .repartition(self._buckets, *HASH_COLUMNS)
            )
            for run in runs:
                unseen = unseen.join(
                    self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
                )
            if runs:
                entries = entries.drop("owner").join(
                    unseen.drop("documents").hint("merge"), HASH_COLUMNS, "left"
                )
            runs = self._compacted([*runs, self._write(entries, level=0)])
        self._log.commit(
            {"buckets": self._buckets, "runs": list(map(asdict, runs))}, batch_id
        )

    def entries(self) -> DataFrame:
        """Return one row per hash, aggregated over all committed batches."""
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no batch has been added to {self.path}")
        return self._merged(runs)

    def _compacted(self, runs: list[IndexRun]) -> list[IndexRun]:
        while (
            len(runs) >= self._fan_out and runs[-self._fan_out].level == runs[-1].level
        ):
            merged = self._merged(runs[-self._fan_out :]).repartition(
                self._buckets, *HASH_COLUMNS
            )
            runs = [*runs[: -self._fan_out], self._write(merged, runs[-1].level + 1)]
        return runs

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Merge runs newest first, so the intermediate result is the smaller side of each join."""
        return reduce(_merge_run_pair, map(self._read, reversed(runs)))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark reads bucket specs only from the catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame, level: int) -> IndexRun:
        run = IndexRun(f"run-{level}-{uuid.uuid4().hex}", level)
        writer = entries.write.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
            *HASH_COLUMNS
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self.path}/{run.folder}")
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        keys = ", ".join(HASH_COLUMNS)
        with self._table_name() as name:
            self.spark.sql(f"""CREATE TABLE {name} ({_ENTRY_SCHEMA}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets} BUCKETS
                LOCATION {sql.string(f"{self.path}/{run.folder}")}""")
            return self.spark.table(name)
