"""Line-level deduplication of boilerplate shared across documents, such as menus and footers.

Lines are hashed once. The hashes are added in batches to a ``LineIndex``, which tracks each line's
document frequency and the document that keeps it. The text is shuffled only once, to drop lines.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    identity,
    unique_column_name,
    text_or_empty,
)
from gradewatch.llm.line_runs import HASH_COLUMNS, LineIndex
from gradewatch.llm.tables import written
from gradewatch.operators.joins import lookup_join
from gradewatch.session import materialize


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each line of at least ``min_length`` code points.

    Lines are normalized first by trimming ASCII whitespace and lowercasing A-Z.
    """
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in HASH_COLUMNS]
    return (
        docs.select(identity().alias("document"), "text")
        .select("document", F.posexplode(_split_lines()).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("key", ascii_lower(F.col("line")))
        .select("document.doc_id", "document.content", "line_no", *hash_cols)
    )


def _drop_shared_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shared_lines = materialize(
        index.entries().filter(F.col("documents") >= min_documents)
    )
    docs = docs.drop("n_lines", "n_dropped")
    doc_key_col, dropped_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "dropped", "split")
    )
    lines_to_drop = materialize(
        lookup_join(lines, shared_lines, HASH_COLUMNS, frequency="documents")
        .filter("NOT doc_id <=> owner")
        .groupBy(F.struct("doc_id", "content").alias(doc_key_col))
        .agg(F.collect_set("line_no").alias(dropped_col))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    return (
        docs.withColumn(doc_key_col, identity())
        .join(lines_to_drop, doc_key_col, "left")
        .withColumn(lines_col, _split_lines())
        .withColumns(
            {
                "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(doc_key_col, dropped_col, lines_col)
    )


def _descending_id_ranges(lines: DataFrame, num_batches: int) -> list[Column]:
    """Return predicates that split lines into roughly equal batches by descending ID, nulls last."""
    doc_id = F.col("doc_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        lines.agg(F.approx_percentile(doc_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    above_bounds = [
        F.lit(False),
        *(doc_id > bound for bound in sorted(set(bounds or []), reverse=True)),
    ]
    last_range = ~above_bounds[-1] | doc_id.isNull()
    return [
        *(
            above_lower & ~above_upper
            for above_upper, above_lower in pairwise(above_bounds)
        ),
        last_range,
    ]


def dedup_lines(
    docs: DataFrame, min_length: int, min_documents: int, batches: int = 4
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents; the largest ID keeps them.

    Returns every row, with the remaining lines in ``text``, the original line count in ``n_lines``
    and the number removed in ``n_dropped``. Text is split on line feeds, and only lines selected by
    ``hash_lines`` are considered. The corpus is loaded into a new index in descending ID ranges;
    the number of ``batches`` does not affect the result.

    Empty or null text counts as one empty line. Text with no dropped lines is unchanged, including
    null, and text with all lines dropped becomes empty. Rows with the same ID count as one
    document, as do all rows with a null ID, which rank last. Long lines are hashed in full, other
    columns are passed through, and empty input produces empty output.
    """
    lines = written(hash_lines(docs, min_length))
    index = LineIndex(docs.sparkSession)
    for batch_no, batch_filter in enumerate(_descending_id_ranges(lines, batches)):
        index.add(lines.filter(batch_filter), f"ids-{batch_no}")
    return _drop_shared_lines(docs, lines, index, min_documents)


def dedup_new_batch(
    docs: DataFrame,
    index: LineIndex,
    batch_id: str,
    min_length: int,
    min_documents: int,
) -> DataFrame:
    """Add a batch of documents to a persistent index and deduplicate it as in ``dedup_lines``.

    Document frequencies accumulate across batches, and each line is kept in the first batch that
    contained it. Earlier output is not reprocessed. Replaying a batch does not double-count it.
    """
    lines = written(hash_lines(docs, min_length))
    index.add(lines, batch_id)
    return _drop_shared_lines(docs, lines, index, min_documents)
