"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last return only the columns of ``documents``. Every stage treats null text as empty, treats
nulls in other columns as regular values, processes text without truncation, and returns an empty
result for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm import recipe
from gradewatch.llm.line_dedup import dedup_lines
from gradewatch.llm.mixing import apply_mix
from gradewatch.llm.simhash import drop_near_duplicates
from gradewatch.session import build_session
from gradewatch.sources.store import Outputs
from gradewatch.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, using documents labelled as good as the target distribution.

    Duplicate rows are kept or dropped together. If no document is labelled as good, all are kept.
    """
    sample = recipe.resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    return sample.keep(docs).select(*DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently duplicated lines from all but one document and update ``n_chars``.

    No rows are dropped, including duplicates and documents with no remaining lines.
    """
    cleaned = dedup_lines(docs, recipe.SHARED_LINE_LENGTH, recipe.SHARED_LINE_DOCUMENTS)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest id."""
    deduplicated = drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return deduplicated.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times.

    Upsampled copies keep their ``doc_id``. Duplicate input rows count as one document.
    """
    return apply_mix(docs, recipe.build_mix_plan(docs)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including duplicates, into one row per training sequence."""
    return recipe.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next to read.

    Results are written to ``output_dir``, or to a new shared directory by default. The final table
    is named ``sequences`` and the others are named after their stages. Rerunning with the same
    directory resumes after the last completed stage.
    """
    outputs = Outputs(spark, output_dir)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_table = outputs.table("sequences" if stage is pack_sequences else name)
        if not output_table.exists():
            output_table.replace(stage(spark, df, sf_dir))
        df = output_table.read()
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, and save the token ids of the packed sequences as ``sequences``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
