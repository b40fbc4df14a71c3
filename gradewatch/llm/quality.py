"""Select documents similar to a target corpus using importance resampling.

Two bag-of-n-grams models are fitted, one on the target corpus and one on all raw text. A document's
importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.

Rows are not deduplicated before fitting, so a heavily duplicated text gets a high raw likelihood
and a low ratio regardless of its quality. To compensate, a text that is typical under the target
model alone is sampled with at least a neutral weight.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm import ngrams
from gradewatch.llm.columns import (
    sanitize_utf8,
    exponential_draw,
    identity,
    text_or_empty,
)
from gradewatch.llm.tables import sample_documents, written
from gradewatch.operators.ordering import with_row_number
from gradewatch.session import run_concurrently, materialize, ship_package

MAX_TARGET_DOCUMENTS = 20_000

# Weights are normalized to a 128-word passage with the document's n-gram distribution. Without
# length normalization, long documents would be ranked by size rather than quality.
_PASSAGE_NGRAMS = 128 * ngrams.NGRAMS_PER_WORD
# Pseudo-count of neutral words added to every text, to shrink short texts' log weights towards 0.
_NEUTRAL_WORDS = 12
# Log ratios are quantized to multiples of this so their sums do not depend on how rows are batched.
_UNIT = 2.0**-20
# 99.99th percentile of the squared Mahalanobis distance for a 4-dimensional normal distribution.
_TYPICAL_DISTANCE = 23.5


def sample_target_corpus(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample a target corpus of up to ``max_documents`` documents whose ``quality`` label is 1."""
    positives = labels.filter("quality = 1").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return sample_documents(docs, positives, max_documents)


def _count_ngrams_by_bucket(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket over all texts, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(1 << bucket_bits, dtype=np.int64)
        for batch in batches:
            for grams in ngrams.iter_hashed_ngrams(batch["text"], bucket_bits):
                histogram += np.bincount(
                    grams.buckets.ravel(), minlength=len(histogram)
                )
        nonzero_buckets = np.flatnonzero(histogram)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n": histogram[nonzero_buckets]}
        )

    ship_package(docs.sparkSession)
    texts = docs.select(sanitize_utf8(F.col("text")).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, n bigint")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bucket_bits)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_likelihoods(
    texts: pa.Array, counts: np.ndarray, copies: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean log count for the four n-gram types, and a reliability weight.

    A text's own ``copies`` are subtracted from ``counts`` so it cannot inflate its own likelihood.
    The weight is the inverse of the mean's relative variance: 0 with no words, near 1 with many.
    """
    slices = ngrams.iter_hashed_ngrams(texts, len(counts).bit_length() - 1)
    by_text = (
        part
        for grams in slices
        for part in np.hsplit(grams.buckets, grams.offsets[1:-1])
    )
    means = np.zeros((len(texts), ngrams.NGRAMS_PER_WORD))
    sizes = np.zeros(len(texts))
    for row, (buckets, n_copies) in enumerate(zip(by_text, copies)):
        adjusted = counts[buckets] - (
            n_copies and n_copies * np.bincount(buckets.ravel())[buckets]
        )
        means[row] = np.log1p(adjusted).sum(axis=1) / max(buckets.shape[1], 1)
        sizes[row] = buckets.size
    return means, sizes / (sizes + _PASSAGE_NGRAMS)


@dataclass(frozen=True)
class TargetProfile:
    """Likelihood distribution of the target texts under the target model, independent of raw text.

    ``copies`` maps each text's hash to the number of times that text is included in ``counts``.
    """

    counts: np.ndarray
    copies: dict[int, int]
    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, target: DataFrame, counts: np.ndarray) -> "TargetProfile | None":
        """Estimate the mean and covariance over the distinct target texts.

        Returns None if the texts are too few or too similar to give a full-rank covariance.
        ``counts`` must cover all target rows. Collects seven numbers per distinct text.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                means, weights = _compute_likelihoods(
                    batch["text"], counts, batch["n"].to_pylist()
                )
                means_array = pa.array(means.tolist(), pa.list_(pa.float64()))
                columns = [batch["content"], batch["n"], means_array, weights]
                yield pa.record_batch(columns, ["content", "n", "means", "steadiness"])

        texts = target.groupBy(sanitize_utf8(F.col("text")).alias("text")).agg(
            F.count("*").alias("n")
        )
        scored = texts.withColumn("content", F.xxhash64("text")).mapInArrow(
            score_partition,
            "content bigint, n bigint, means array<double>, steadiness double",
        )
        stats = scored.filter("steadiness > 0").toArrow().sort_by("content")
        if stats.num_rows <= ngrams.NGRAMS_PER_WORD:
            return None
        means = np.array(stats["means"].to_pylist())
        weights = stats["steadiness"].to_numpy()
        centre = np.average(means, axis=0, weights=weights)
        covariance = (
            ((means - centre).T * weights) @ (means - centre) / (len(means) - 1)
        )
        if np.linalg.matrix_rank(covariance) < ngrams.NGRAMS_PER_WORD:
            return None
        copies = dict(zip(stats["content"].to_pylist(), stats["n"].to_pylist()))
        return cls(counts, copies, centre, np.linalg.inv(covariance))

    def is_typical(self, texts: pa.Array, hashes: pa.Array) -> np.ndarray:
        """Flag texts whose likelihoods are close to the target's across all four n-gram types.

        Unusually high likelihoods are outliers too: spam often uses only very common word shapes.
        """
        copies = (self.copies.get(text_hash, 0) for text_hash in hashes.to_pylist())
        means, weights = _compute_likelihoods(texts, self.counts, copies)
        deviations = means - self.centre
        distances = weights * np.einsum(
            "ij,jk,ik->i", deviations, self.precision, deviations
        )
        return (weights > 0) & (distances <= _TYPICAL_DISTANCE)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray
    profile: TargetProfile | None = None

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        bucket_bits: int = 14,
        smoothing: float = 10.0,
    ) -> "ImportanceModel":
        """Fit both n-gram models on the full tables, including duplicate texts.

        Adds a pseudo-count of ``smoothing`` to each target bucket and a proportional amount to each
        raw bucket, so sparse buckets stay neutral. With no target text, every bucket is neutral.
        """
        target = written(target.select("text"))
        count_jobs = [
            partial(_count_ngrams_by_bucket, docs, bucket_bits)
            for docs in (raw, target)
        ]
        raw_counts, target_counts = run_concurrently(raw.sparkSession, count_jobs)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.log((target_counts + smoothing) / (expected + smoothing))
        return cls(log_ratios, TargetProfile.fit(target, target_counts))

    def log_weight(self, text: Column, spare_typical: bool = False) -> Column:
        """Return the log importance weight of a text, or 0 if it is null or has no words.

        With ``spare_typical``, it is clamped to at least 0 for texts typical of the target.
        """
        profile = self.profile if spare_typical else None
        quantized_ratios = np.rint(self.log_ratios / _UNIT).astype(np.int32)
        bucket_bits = len(quantized_ratios).bit_length() - 1

        @F.arrow_udf("double")
        def mean_log_ratio(texts: pa.Array, hashes: pa.Array) -> pa.Array:
            means = [np.zeros(0)]
            for grams in ngrams.iter_hashed_ngrams(texts, bucket_bits):
                per_word = quantized_ratios[grams.buckets].sum(axis=0, dtype=np.int64)
                sums = np.diff(
                    np.concatenate([[0], np.cumsum(per_word)])[grams.offsets]
                )
                word_counts = np.diff(grams.offsets) + _NEUTRAL_WORDS
                means.append(sums * _UNIT / (word_counts * ngrams.NGRAMS_PER_WORD))
            ratios = np.concatenate(means)
            if profile and len(neg_idx := np.flatnonzero(ratios < 0)):
                ratios[
                    neg_idx[
                        profile.is_typical(texts.take(neg_idx), hashes.take(neg_idx))
                    ]
                ] = 0
            return pa.array(ratios)

        ship_package(SparkSession.active())
        return (
            mean_log_ratio(sanitize_utf8(text), F.xxhash64(sanitize_utf8(text)))
            * _PASSAGE_NGRAMS
        )


def _gumbel_noise(seed: int, doc_key: Column) -> Column:
    return -F.log(exponential_draw("quality", seed, doc_key))


@dataclass(frozen=True)
class ResampleResult:
    """Result of ``resample``. Documents with a sample key of at least ``least_key`` are kept."""

    model: ImportanceModel
    seed: int
    least_key: float
    scores: DataFrame

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``sample_key``, ``rank`` and ``kept`` per document."""
        return self.scores.withColumn("kept", F.col("sample_key") >= self.least_key)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all columns. Recomputes keys to avoid shuffling text."""
        weight = self.model.log_weight(F.col("text"), spare_typical=True)
        return docs.filter(
            weight + _gumbel_noise(self.seed, identity()) >= self.least_key
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    count: int | None = None,
    tolerance: float = 0.15,
    seed: int = 0,
) -> ResampleResult:
    """Sample ``count`` documents using Gumbel top-k, or all of them if there are fewer.

    ``count`` defaults to the number of documents that are typical of the target, or whose target
    log-likelihood is at most ``tolerance`` nats per n-gram below their raw log-likelihood. With
    this default, a clean corpus is kept in full.

    Texts that are null or have no words get a neutral weight, and long texts are not truncated.
    Rows with the same id and text are kept or dropped together as one document. A null id is
    treated like any other id, and ties at the cutoff are kept. Other columns are ignored, and empty
    input gives an empty sample.
    """
    weight = model.log_weight(F.col("text"), spare_typical=True).alias("log_weight")
    weights = materialize(docs.select(identity().alias("document"), weight).distinct())
    if count is None:
        count = weights.filter(
            F.col("log_weight") >= -tolerance * _PASSAGE_NGRAMS
        ).count()
    sample_key = F.col("log_weight") + _gumbel_noise(seed, F.col("document"))
    keyed = weights.select(
        "document.doc_id", "log_weight", sample_key.alias("sample_key")
    )
    scores = with_row_number(keyed, [F.desc("sample_key"), "doc_id"], name="rank")
    cutoff = scores.filter(F.col("rank") <= count).agg(F.min("sample_key")).first()[0]
    return ResampleResult(model, seed, math.inf if cutoff is None else cutoff, scores)
