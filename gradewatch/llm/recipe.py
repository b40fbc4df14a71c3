"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.llm import mixing, packing, quality
from gradewatch.llm.tokenizer import Tokenizer

SHARED_LINE_LENGTH = 40
SHARED_LINE_DOCUMENTS = 5

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> quality.ResampleResult:
    """Resample the documents, using those labelled high quality as the target distribution."""
    model = quality.ImportanceModel.fit(
        docs, quality.sample_target_corpus(docs, labels)
    )
    return quality.resample(docs, model)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many times each document appears in the training mix."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed position of each row's chunks, with a checksum in place of token ids."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_path)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksum = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksum, SEQUENCE_TOKENS)


def build_training_sequences(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Build the sequences described by ``build_packing_manifest``, including their token ids."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_path)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, compressed=True
    )
    return packing.assemble_sequences(
        packing.pack_pieces(chunks, SEQUENCE_TOKENS), compressed=True
    )
