"""Output tables with atomic commits and idempotent batch writes.

Spark's overwrite mode deletes the old data before writing the new, and its append mode duplicates a
retried batch. Here every write goes to a new numbered directory, which becomes visible only once a
commit references it. An interrupted job therefore leaves the previous snapshot readable, a named
batch is written exactly once, and nothing is ever deleted. Concurrent writers are not supported.
"""

import hashlib
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewatch.operators.joins import null_safe_join
from gradewatch.session import new_scratch_path
from gradewatch.sources import files
from gradewatch.sources.commits import CommitLog

# Size-tiered compaction: the number of directories that triggers a merge, and the size ratio between
# tiers. A petabyte table thus has under 150 directories, and a row is rewritten about once per tier.
MERGED_AT_ONCE = 16
_SMALLEST_CLASS_BYTES = 1 << 20

_UTC_MICROSECONDS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_OPTIONS = {
    "parquet": {},
    "json": {**_UTC_MICROSECONDS, "ignoreNullFields": "false"},
    "csv": {
        **_UTC_MICROSECONDS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class _ActiveWrite:
    """A write directory in the current snapshot, optionally restricted to some ``partitions``.

    Writes with the same ``layout``, a hash of format, partitioning and schema, are read in one scan.
    """

    name: str
    layout: str
    size_class: int
    partitions: list[str] | None = None


@dataclass(frozen=True)
class StoredTable:
    """A directory-backed table consisting of its last ``replace`` and all subsequent changes."""

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def replace(self, rows: DataFrame, batch: str | None = None) -> "StoredTable":
        """Overwrite the table with ``rows``, unless ``batch`` is already committed."""
        if not self.has_batch(batch):
            self._commit([self._write(rows, "replace")], batch)
        return self

    def append(self, rows: DataFrame, batch: str | None = None) -> "StoredTable":
        """Append ``rows``, unless ``batch`` is already committed. New columns are allowed."""
        if not self.has_batch(batch):
            self._commit([*self._compacted(), self._write(rows, "append")], batch)
        return self

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> "StoredTable":
        """Upsert ``rows`` by key. If ``replacing`` is given, its keys select the rows to remove.

        For a date-partitioned table, the keys must determine the date, and only affected partitions
        are rewritten. Any other table is rewritten in full, so it should be a report or a summary.
        """
        delete_keys_df = rows if replacing is None else replacing
        retained_writes = []
        if self.exists():
            existing_df = self.read()
            if self.partition_by:
                (date_column,) = self.partition_by
                partition = F.concat(
                    F.lit(f"{date_column}="),
                    F.coalesce(
                        F.col(date_column).cast("string"), F.lit(_NULL_PARTITION)
                    ),
                )
                affected_partitions = delete_keys_df.agg(
                    F.collect_set(partition)
                ).first()[0]
                existing_df = existing_df.filter(partition.isin(affected_partitions))
                retained_writes = self._without(affected_partitions)
            rows = rows.unionByName(
                null_safe_join(
                    existing_df, delete_keys_df.select(*keys), keys, "left_anti"
                )
            )
        rebalanced_df = rows.hint("rebalance", *self.partition_by)
        self._commit([*retained_writes, self._write(rebalanced_df, "upsert")], None)
        return self

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.last_number() > 0

    def has_batch(self, batch: str | None) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch is not None and self._log.has_batch(batch)

    def current_folders(self) -> list[str]:
        """List the current snapshot's directories. Others may be expired once no longer read."""
        return [f"{self.path}/{folder.name}" for folder in self._folders()]

    def appended_pattern(self) -> str:
        """Return a glob matching every append, excluding compaction output to avoid duplicates."""
        return f"{files.literal(self.path)}/write=*-append-*"

    def read(self) -> DataFrame:
        """Read the current snapshot with the schema it was written with."""
        return self._read(self._required_folders())

    def read_lines(self, last_write_only: bool = False) -> DataFrame:
        """Read the raw lines of a JSON or CSV table into a ``line_text`` column."""
        folders = self._required_folders()[-1 if last_write_only else 0 :]
        lines_df = self.spark.read.text(
            self._patterns(folders), recursiveFileLookup=True
        )
        return lines_df.toDF("line_text")

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _folders(self) -> list[_ActiveWrite]:
        state = self._log.state()
        return [_ActiveWrite(**folder) for folder in state["folders"]] if state else []

    def _required_folders(self) -> list[_ActiveWrite]:
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return folders

    def _commit(self, folders: Sequence[_ActiveWrite], batch: str | None) -> None:
        self._log.commit({"folders": list(map(asdict, folders))}, batch)

    def _patterns(self, folders: Sequence[_ActiveWrite]) -> list[str]:
        return [
            files.literal(f"{self.path}/{folder.name}/{partition}")
            for folder in folders
            for partition in folder.partitions or [""]
        ]

    def _read(self, folders: Sequence[_ActiveWrite]) -> DataFrame:
        folders_by_layout, dfs = defaultdict(list), []
        for folder in folders:
            folders_by_layout[folder.layout].append(folder)
        for group in folders_by_layout.values():
            layout_json = files.read_text(
                self.spark, f"{self.path}/{group[0].name}/_layout.json"
            )
            layout = json.loads(layout_json)
            schema = StructType.fromJson(layout["schema"])
            reader = self.spark.read.options(
                basePath=self.path, **_OPTIONS[layout["format"]]
            )
            df = reader.load(self._patterns(group), layout["format"], schema)
            dfs.append(df.select(*schema.names))
        return union_by_name(dfs)

    def _write(self, rows: DataFrame, kind: str) -> _ActiveWrite:
        name = f"write={self._log.last_number() + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{name}"
        partition_by = list(self.partition_by)
        layout_json = json.dumps(
            {
                "format": self.format,
                "partition_by": partition_by,
                "schema": rows.schema.jsonValue(),
            }
        )
        files.write_text(self.spark, f"{path}/_layout.json", layout_json)
        writer = (rows.coalesce(1) if rows.isLocal() else rows).write
        writer.save(
            path, self.format, "append", partition_by or None, **_OPTIONS[self.format]
        )
        size_ratio = max(files.size(self.spark, path) / _SMALLEST_CLASS_BYTES, 1)
        size_class = math.ceil(math.log(size_ratio, MERGED_AT_ONCE))
        return _ActiveWrite(
            name, hashlib.sha256(layout_json.encode()).hexdigest()[:16], size_class
        )

    def _compacted(self) -> list[_ActiveWrite]:
        """Compact each size tier that has reached the threshold and return the active writes."""
        folders = self._folders()
        for size_class in sorted({folder.size_class for folder in folders}):
            tier_folders = [
                folder for folder in folders if folder.size_class == size_class
            ]
            if len(tier_folders) >= MERGED_AT_ONCE:
                merged_df = self._read(tier_folders).hint(
                    "rebalance", *self.partition_by
                )
                other_folders = [
                    folder for folder in folders if folder not in tier_folders
                ]
                folders = [*other_folders, self._write(merged_df, "merge")]
        return folders

    def _without(self, partitions: Sequence[str]) -> list[_ActiveWrite]:
        """Return the active writes after compaction, excluding the given partitions."""
        folders = []
        for folder in self._compacted():
            if remaining := sorted(
                set(folder.partitions or self._partitions(folder)) - set(partitions)
            ):
                folders.append(replace(folder, partitions=remaining))
        return folders

    def _partitions(self, folder: _ActiveWrite) -> list[str]:
        partition_paths = files.matching(
            self.spark, f"{self.path}/{folder.name}", "*=*"
        )
        return [path.rpartition("/")[2] for path in partition_paths]


class Outputs:
    """A job's output directory. Defaults to a new scratch directory in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def folder(self, name: str) -> "Outputs":
        """Return an ``Outputs`` for a subdirectory."""
        return Outputs(self.spark, f"{self.path}/{name}")

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return a handle to a Parquet table."""
        return StoredTable(self.spark, f"{self.path}/{name}", "parquet", partition_by)

    def json(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return a handle to a JSON Lines table."""
        return StoredTable(self.spark, f"{self.path}/{name}", "json", partition_by)

    def csv(self, name: str) -> StoredTable:
        """Return a handle to a CSV table with a header row."""
        return StoredTable(self.spark, f"{self.path}/{name}", "csv")
