"""Tests for importance resampling, using synthetic low-quality texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradewatch.llm import queries, recipe
from gradewatch.llm.ngrams import iter_hashed_ngrams
from gradewatch.llm.quality import ImportanceModel, sample_target_corpus, resample
from gradewatch.sources.tables import read_table
from tests.comparison import assert_same_rows

NEUTRAL_MODEL = ImportanceModel(np.zeros(16))
# Both texts are synthetic test data.
ERROR_PAGE = "404, enable JavaScript"
SPAM = "buy cheap pills online now best price free shipping click here casino bonus win money fast"


def _buckets(text: str | None, bits: int) -> np.ndarray:
    (ngrams,) = iter_hashed_ngrams(pa.array([text], pa.string()), bits)
    return ngrams.buckets


def test_ngrams_distinguish_unigrams_bigrams_and_word_shapes():
    unigrams, bigrams, shapes, _ = _buckets("ab cd ab ef AB!! AB!!", 24)
    assert unigrams[0] == unigrams[2] and len(set(unigrams)) == 4
    assert len(set(bigrams)) == 6
    assert len(set(shapes[:4])) == 1 and len(set(shapes)) == 3


def _count_retained_copies(
    spark, data_dir: str, text: str, copy_count: int, labelled_count: int = 0
) -> int:
    """Count injected copies retained by resampling, and check accuracy on labelled documents."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    copies_df = spark.range(-copy_count, 0).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    docs_df = (
        docs_df.select("doc_id", "text").filter(F.col("text") != text).union(copies_df)
    )
    positive_labels_df = spark.range(-labelled_count, 0).selectExpr("id", "1")
    sample = recipe.resample_by_quality(
        docs_df, labels_df.select("doc_id", "quality").union(positive_labels_df)
    )
    decisions_df = sample.decisions().join(labels_df, "doc_id")
    retention_rates = dict(
        decisions_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
    retained_count = sample.keep(copies_df).count()
    assert retained_count == sample.decisions().filter("kept AND doc_id < 0").count()
    return retained_count


def test_drops_repeated_spam_with_common_word_shapes(spark, sample_dir):
    assert _count_retained_copies(spark, sample_dir, SPAM, 500) == 0


def test_drops_low_quality_and_retains_clean_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    sample = recipe.resample_by_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    decisions_df = sample.decisions().join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        decisions_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.1
    retained_ids_df = sample.decisions().filter("kept").select("doc_id")
    assert_same_rows(
        sample.keep(docs_df.repartition(3)).select("doc_id"), retained_ids_df
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    log_ratios = np.zeros(1 << 16)
    log_ratios[_buckets("good", 16)[0, 0]] = np.log(3) * 52 / 512
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 10000, 'good', 'fair') AS text"
    )
    sampled_rows = (
        resample(docs_df, ImportanceModel(log_ratios), count=1000)
        .keep(docs_df)
        .collect()
    )
    assert len(sampled_rows) == 1000
    assert Counter(row.text for row in sampled_rows)["good"] == pytest.approx(
        750, abs=45
    )
