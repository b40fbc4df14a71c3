"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is stored as a signed delta: an insert adds a document's counts, a delete retracts its
stored counts, and an update does both. New totals are the previous totals plus the batch's deltas,
so only new and changed texts are tokenized.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm.columns import sanitize_utf8, text_or_empty
from gradewatch.llm.tokenizer import Tokenizer
from gradewatch.operators.joins import lookup_join
from gradewatch.session import materialize, new_scratch_path, create_small_df
from gradewatch.sources import files
from gradewatch.sources.commits import CommitLog

_GROUP_KEY = ("source", "lang", "tokenizer_version")
_REVISION_KEY = ("revision", "tokenizer_version")
_MEASURES = ("documents", "tokens", "bytes")
_COUNTS_SCHEMA = (
    "tokenizer_version string, documents bigint, tokens bigint, bytes bigint"
)
_REVISION_TYPE = "struct<doc_id bigint, source string, lang string, content bigint>"
_SCHEMAS = {
    "entries": f"revision {_REVISION_TYPE}, {_COUNTS_SCHEMA}",
    "totals": f"source string, lang string, {_COUNTS_SCHEMA}",
}


def token_count(tokenizer: Tokenizer, text: Column) -> Column:
    """Return the number of tokens in a text, or 0 if it is null."""

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, tokenizer.encode_each(texts)), pa.int64())

    return count_tokens(sanitize_utf8(text))


def _revision_struct() -> Column:
    """Build a struct of the fields that determine a document's counts and grouping key."""
    content_hash = F.xxhash64(text_or_empty()).alias("content")
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", content_hash
    )


def _sum_deltas(deltas: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum signed deltas per group, dropping groups whose net document count is zero."""
    sums = [F.sum(name).alias(name) for name in _MEASURES]
    return deltas.groupBy(*by).agg(*sums).filter("documents != 0")


class TokenCountStore:
    """Token counts for a changing corpus, stored at ``path`` or in a new shared scratch folder.

    Documents have ``doc_id``, ``text``, ``source`` and ``lang`` columns and are deduplicated on all
    four; other columns are ignored. An empty or null text counts as a document with 0 tokens.
    Distinct rows that share an id, including a null id, are counted separately but updated or
    deleted together. A null source or language forms its own group, and long texts are not
    truncated. Empty input changes no counts, except in ``sync``, where it deletes everything.

    Every change has a batch id. Commits are atomic and idempotent: a batch whose id is already
    committed is skipped. Entries are compacted into one folder once they span more than
    ``max_folders``. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, max_folders: int = 32
    ) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark)
        self._max_folders = max_folders
        self._log = CommitLog(spark, self.path)

    def totals(self) -> DataFrame:
        """Return document, token and byte totals per source, language and tokenizer version."""
        return self._read("totals", self._state()["totals"])

    def counts(self) -> DataFrame:
        """Return ``tokens`` and ``bytes`` for each current document and tokenizer version."""
        current = _sum_deltas(self._entries(), _REVISION_KEY).select("revision.*", "*")
        return current.select("doc_id", *_GROUP_KEY, "tokens", "bytes")

    def upsert(self, batch_id: str, docs: DataFrame, tokenizer: Tokenizer) -> bool:
        """Insert or update documents by ``doc_id``. Return whether the batch was new."""
        return self._replace(batch_id, docs, tokenizer, only_ids=docs)

    def sync(self, batch_id: str, docs: DataFrame, tokenizer: Tokenizer) -> bool:
        """Insert, update and delete documents so that this tokenizer's counts match ``docs``."""
        return self._replace(batch_id, docs, tokenizer)

    def delete(self, batch_id: str, ids: DataFrame) -> bool:
        """Delete each ``doc_id`` across all tokenizer versions. Unknown ids are ignored."""
        if self._log.has_batch(batch_id):
            return False
        self._commit(
            batch_id, self._retracted(_sum_deltas(self._entries(ids), _REVISION_KEY))
        )
        return True

    def _replace(
        self,
        batch_id: str,
        docs: DataFrame,
        tokenizer: Tokenizer,
        only_ids: DataFrame | None = None,
    ) -> bool:
        if self._log.has_batch(batch_id):
            return False
        entries = self._entries(only_ids).filter(
            F.col("tokenizer_version") == tokenizer.version
        )
        existing = materialize(_sum_deltas(entries, _REVISION_KEY))
        incoming = docs.select(
            "doc_id",
            _revision_struct().alias("revision"),
            text_or_empty().alias("text"),
        )
        stale = existing
        if not existing.isEmpty():
            # Detect changes without the text column, so a small update does not shuffle the texts.
            revisions = materialize(incoming.select("doc_id", "revision").distinct())
            changed_ids = (
                revisions.join(existing, "revision", "left_anti")
                .select("doc_id")
                .distinct()
            )
            incoming = lookup_join(
                incoming, materialize(changed_ids), ["doc_id"], "left_semi"
            )
            stale = existing.join(revisions, "revision", "left_anti")
        new_counts = incoming.select(
            "revision",
            F.lit(tokenizer.version).alias("tokenizer_version"),
            F.lit(1).cast("long").alias("documents"),
            token_count(tokenizer, F.col("text")).alias("tokens"),
            F.octet_length("text").cast("long").alias("bytes"),
        )
        inserts = new_counts.distinct().join(existing, "revision", "left_anti")
        self._commit(batch_id, inserts.unionByName(self._retracted(stale)))
        return True

    @staticmethod
    def _retracted(counts: DataFrame) -> DataFrame:
        return counts.withColumns({name: -F.col(name) for name in _MEASURES})

    def _commit(self, batch_id: str, deltas: DataFrame) -> None:
        folders = [*self._state()["entries"], self._write("entries", deltas)]
        stored_deltas = self._read("entries", folders[-1:]).select("revision.*", "*")
        totals = _sum_deltas(
            self.totals().union(stored_deltas.select(*_GROUP_KEY, *_MEASURES)),
            _GROUP_KEY,
        )
        if len(folders) > self._max_folders:
            folders = [
                self._write(
                    "entries",
                    _sum_deltas(self._read("entries", folders), _REVISION_KEY),
                )
            ]
        self._log.commit(
            {"entries": folders, "totals": [self._write("totals", totals)]}, batch_id
        )

    def _entries(self, ids: DataFrame | None = None) -> DataFrame:
        entries = self._read("entries", self._state()["entries"])
        if ids is None:
            return entries
        distinct_ids = materialize(ids.select("doc_id").distinct())
        keyed_entries = entries.withColumn("doc_id", F.col("revision.doc_id"))
        return lookup_join(keyed_entries, distinct_ids, ["doc_id"], "left_semi")

    def _state(self) -> dict[str, list[str]]:
        return self._log.state() or {"entries": [], "totals": []}

    def _write(self, table_name: str, df: DataFrame) -> str:
        folder = f"{table_name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, table_name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], _SCHEMAS[table_name])
        paths = [files.literal(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(*paths)
