"""Reports that run each corpus operator on a full table, with checksums in place of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm import recipe
from gradewatch.llm.columns import text_or_empty
from gradewatch.llm.exact_dedup import mark_exact_duplicates
from gradewatch.llm.licenses import scan_licenses
from gradewatch.llm.line_dedup import dedup_lines
from gradewatch.llm.markov import RandomnessModel, generate_labelled_samples
from gradewatch.llm.search import quantize, top_k
from gradewatch.llm.secret_scan import KNOWN_FORMAT_RULES, find_secrets_by_document
from gradewatch.llm.simhash import group_near_duplicates
from gradewatch.llm.token_counts import TokenCountStore
from gradewatch.llm.tokenizer import Tokenizer
from gradewatch.sources.tables import read_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words sampled."""
    return recipe.build_mix_plan(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return recipe.build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, detected by name (the base columns) or by notice text."""
    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    return scan.by_document().select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether resampling keeps it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return recipe.resample_by_quality(docs, labels).decisions()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id as the one to keep."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    checksum = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", checksum)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    vector = quantize(F.col("embedding"), recipe.VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % recipe.QUERY_SPACING == 0)
    return top_k(vectors, queries, recipe.NEIGHBOURS)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch: str = "initial",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sync the token count store with the documents and return totals by source and language."""
    store = TokenCountStore(spark, ledger_dir)
    store.sync(
        batch,
        read_table(spark, data_dir, "documents"),
        Tokenizer(spark, tokenizer_path),
    )
    return store.totals()


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _full_match_span(span: Column) -> Column:
    fields = (span[name].alias(name) for name in ("rule", "kind", "end"))
    return F.struct(span.match_start.alias("start"), *fields)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's known-format secrets (the base rules) and all detected spans.

    Spans cover the full match, so an assignment runs from its keyword to the end of its value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    known_kinds = [rule.kind for rule in KNOWN_FORMAT_RULES]
    secrets = find_secrets_by_document(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )
    return secrets.withColumn(
        "spans", F.sort_array(F.transform("spans", _full_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(_format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its connected component."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped per document and a checksum of the kept text."""
    docs = read_table(spark, data_dir, "documents")
    deduped = dedup_lines(docs, recipe.SHARED_LINE_LENGTH, recipe.SHARED_LINE_DOCUMENTS)
    checksum = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", checksum)
