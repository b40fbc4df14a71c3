"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit its target. The remainder is filled by
weighted sampling without replacement: each document's key is an exponential variate divided by its
quality weight, and documents are selected in key order until their sizes add up to the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.llm.columns import (
    nested_literal,
    exponential_draw,
    identity,
    unique_column_name,
    text_or_empty,
)
from gradewatch.llm.tables import deduplicate_by_key
from gradewatch.operators.joins import null_safe_join, lookup_join
from gradewatch.operators.ordering import with_row_number
from gradewatch.session import materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-6, 1e6


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def plain_char_ratio() -> Column:
    """Return the fraction of letters, digits and whitespace in ``text``, a cheap quality weight."""
    symbol_count = F.regexp_count(text_or_empty(), F.lit(r"[^\p{L}\p{M}\p{N}\s]"))
    return 1 - symbol_count / F.greatest(F.length(text_or_empty()), F.lit(1))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], name="place")
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        nested_literal(list(weights), "array<double>")[weight_idx].alias("weight"),
    )


def with_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size column computed from ``source_size`` and ``weight``.

    The budget, ``budget_share`` of the total size, is allocated in proportion to weight. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed until no
    target exceeds its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = max_epochs * size <= rate * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        remaining_budget = (
            budget_share * total_size - max_epochs * capped_size
            if uncapped_weight
            else 0
        )
        if not uncapped_weight or remaining_budget / uncapped_weight <= rate:
            return sources.withColumn(
                "target", F.least(float(max_epochs) * size, rate * weight)
            )
        rate = remaining_budget / uncapped_weight


def _nan_to_zero(value: Column) -> Column:
    return F.nanvl(value.cast("double"), F.lit(0.0))


def _with_preceding_size(keyed_docs: DataFrame) -> DataFrame:
    """Add ``size_before``, the cumulative size of same-source documents with smaller sample keys.

    Each source is range-partitioned on the log of the key. For a source of n documents, a range has
    an expected count of at most 1.5 sqrt(n) regardless of weights, so no task sorts a whole source.
    """
    range_id = F.floor(F.log("sample_key") * F.ceil(F.sqrt("source_documents") / 4))
    binned = keyed_docs.withColumn(
        "key_range", F.struct("source", range_id.alias("step"))
    )
    source_window = Window.partitionBy("key_range.source").orderBy("key_range.step")
    offsets = (
        binned.groupBy("key_range")
        .agg(F.sum("size").alias("size"))
        .select(
            "key_range",
            (F.sum("size").over(source_window) - F.col("size")).alias("offset"),
        )
    )
    range_window = Window.partitionBy("key_range").orderBy("sample_key", "document")
    size_before = F.col("offset") + F.sum("size").over(range_window) - F.col("size")
    return binned.join(offsets, "key_range").withColumn("size_before", size_before)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Each ``source`` uses its maximum ``weight`` in ``weights`` and contributes nothing without a
    positive one. ``size`` defaults to ``word_count`` and ``quality`` to ``plain_char_ratio``. A
    null size counts as 0, and a null, NaN or non-positive quality is clamped to the minimum.
    Documents are never split, and the last is included only if it brings the source closer to its
    target, so each source is off target by at most half a document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (size times copies),
    ``copies``, ``source``, ``quality``, ``sample_key`` and the ``document`` join key for
    ``apply_mix``. Rows are deduplicated by ID, text and source, with null treated as a regular ID.
    Empty or null text has size 0, and a source with only such texts contributes nothing. Long texts
    are counted in full, key ties are broken by ID, other columns are ignored, and empty input
    produces an empty plan.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    size = (word_count() if size is None else size).cast("long")
    quality = _nan_to_zero(plain_char_ratio() if quality is None else quality)
    quality = F.least(F.greatest(quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY))
    doc_stats = materialize(
        docs.select(
            identity("source").alias("document"),
            "source",
            F.greatest(size, F.lit(0)).alias("size"),
            quality.alias("quality"),
        )
        .groupBy("document", "source")
        .agg(F.max("size").alias("size"), F.max("quality").alias("quality"))
    )
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    source_weights = weights.groupBy("source").agg(
        F.max(_nan_to_zero(F.col("weight"))).alias("weight")
    )
    weighted_sources = null_safe_join(source_sizes, source_weights, ["source"], "left")
    sources = materialize(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    docs_with_targets = lookup_join(
        doc_stats, with_source_targets(sources, budget_share, max_epochs), ["source"]
    )
    sample_key = exponential_draw("mix", seed, F.col("document")) / F.col("quality")

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("size_before") + F.col("size") / 2 < remainder).cast(
        "long"
    )
    return _with_preceding_size(
        docs_with_targets.withColumn("sample_key", sample_key)
    ).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
        "quality",
        "sample_key",
        "document",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each document, unchanged, as planned by ``plan_mix``."""
    doc_key_col, copies_col, copy_no_col = (
        unique_column_name(docs, name) for name in ("document", "copies", "copy")
    )
    copy_counts = (
        plan.filter("copies > 0")
        .select("document", "copies")
        .toDF(doc_key_col, copies_col)
    )
    deduped = deduplicate_by_key(
        docs.withColumn(doc_key_col, identity("source")), doc_key_col
    )
    copy_no = F.explode(F.sequence(F.lit(1), copies_col))
    return (
        deduped.join(copy_counts, doc_key_col)
        .withColumn(copy_no_col, copy_no)
        .drop(doc_key_col, copies_col, copy_no_col)
    )
