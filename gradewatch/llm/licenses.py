"""Licence notice detection using an exact set-similarity join of text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Words are sorted by block frequency across the corpus, rarest first. A matching pair must
share a word in their sorted prefixes, so only those are joined (prefix filtering). Length and
positional filters prune more pairs, and the exact overlap is computed for the rest. The filters
produce no false negatives.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.columns import ascii_lower, nested_literal, identity, text_or_empty
from gradewatch.llm.license_templates import PHRASES, TEMPLATES
from gradewatch.llm.tables import written

# Matches a word in lowercased text. Java matches an explicit character list far faster than a
# union of ranges.
_WORD_PATTERN = f"[{ascii_lowercase}{digits}\x80-\U0010ffff]+"
_POSTINGS_TYPE = """array<struct<
    rank int, label string, needed int, template_place int, template_ranks array<int>>>"""
_DOCUMENT_KEY = ("doc_id", "content")

LabelledTexts = Sequence[tuple[str, str]]
_LabelledTokens = list[tuple[str, list[str]]]


@dataclass(frozen=True)
class LicenseScan:
    """Result of ``scan_licenses``.

    ``findings`` has ``doc_id``, ``label``, ``is_phrase``, ``first_word`` (zero-based word offset of
    the phrase or block) and ``containment`` (1 for a phrase). ``sizes`` has ``doc_id`` and
    ``n_words``. Both have ``content``, a hash that distinguishes texts with the same id.
    """

    findings: DataFrame
    sizes: DataFrame

    def by_document(self) -> DataFrame:
        """Aggregate to one row per document, including documents with no findings.

        ``n_phrases``, ``first_word``, ``last_word`` and ``phrase_labels`` cover phrase matches.
        ``labels`` and ``score`` (maximum containment, or 0 if none) also cover template matches.
        """
        phrase_start = F.when(F.col("is_phrase"), F.col("first_word"))
        phrase_label = F.when(F.col("is_phrase"), F.col("label"))
        combined = self.findings.unionByName(self.sizes, allowMissingColumns=True)
        return combined.groupBy(*_DOCUMENT_KEY).agg(
            F.max("n_words").alias("n_words"),
            F.count(phrase_start).alias("n_phrases"),
            F.min(phrase_start).alias("first_word"),
            F.max(phrase_start).alias("last_word"),
            F.sort_array(F.collect_set(phrase_label)).alias("phrase_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
        )


def _tokenize_labelled_texts(texts: LabelledTexts, max_words: int) -> _LabelledTokens:
    lowercased = [(label, text.encode().lower().decode()) for label, text in texts]
    tokenized = [(label, re.findall(_WORD_PATTERN, text)) for label, text in lowercased]
    for label, words in tokenized:
        if not 0 < len(words) <= max_words:
            raise ValueError(
                f"{label}: a phrase or template needs 1 to {max_words} words"
            )
    return tokenized


def _find_phrase_matches(label: str, phrase: list[str], stride: int) -> Column:
    """Find phrase matches starting in the first half of a block; the next block covers the rest."""
    phrase_literal = nested_literal(phrase, "array<string>")
    starts = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda start: F.slice("words", start + 1, len(phrase)) == phrase_literal,
    )
    matches = F.transform(
        starts,
        lambda start: F.struct(F.lit(label).alias("label"), start.alias("start")),
    )
    return F.when(F.array_contains("tokens", phrase[0]), matches).otherwise(F.array())


def _split_into_blocks(
    docs: DataFrame, templates: _LabelledTokens, phrases: _LabelledTokens, stride: int
) -> DataFrame:
    """Split documents into overlapping blocks with phrase matches and in-vocabulary ``tokens``."""
    vocabulary = sorted({word for _, words in templates + phrases for word in words})
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(stride))
    slices = F.transform(starts, lambda start: F.slice("words", start, 2 * stride))
    mentions = [
        _find_phrase_matches(label, phrase, stride) for label, phrase in phrases
    ]
    empty_mentions = nested_literal([], "array<struct<label string, start int>>")
    return (
        docs.select(identity().alias("document"), words.alias("words"))
        .select(
            "document.*",
            F.size("words").cast("long").alias("n_words"),
            slices.alias("blocks"),
        )
        .select(
            *_DOCUMENT_KEY,
            "n_words",
            F.posexplode_outer("blocks").alias("block", "words"),
        )
        .withColumn(
            "tokens", F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
        )
        .select(
            *_DOCUMENT_KEY,
            "n_words",
            (F.col("block").cast("long") * stride).alias("first_word"),
            "tokens",
            F.concat(empty_mentions, *mentions).alias("mentions"),
        )
    )


def _rank_words_by_frequency(
    blocks: DataFrame, templates: _LabelledTokens
) -> dict[str, int]:
    """Rank template words by ascending block frequency in the corpus."""
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    vocabulary = {word for _, words in templates for word in words}
    sorted_words = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _build_prefix_postings(
    templates: _LabelledTokens, ranks: dict[str, int], threshold: float
) -> list[dict]:
    """Build inverted index postings for each template's prefix (its rarest words).

    A matching block must contain at least one word from the prefix.
    """
    postings = []
    for label, words in templates:
        sorted_ranks = sorted({ranks[word] for word in words})
        min_overlap = max(math.ceil(round(threshold * len(sorted_ranks), 9)), 1)
        template = {
            "label": label,
            "needed": min_overlap,
            "template_ranks": sorted_ranks,
        }
        prefix = enumerate(sorted_ranks[: len(sorted_ranks) - min_overlap + 1])
        postings += [
            {"rank": rank, "template_place": pos, **template} for pos, rank in prefix
        ]
    return postings


def _find_template_matches(
    blocks: DataFrame, templates: _LabelledTokens, threshold: float
) -> DataFrame:
    ranks = _rank_words_by_frequency(blocks, templates)
    postings = _build_prefix_postings(templates, ranks, threshold)
    index = blocks.sparkSession.range(1).select(
        F.inline(nested_literal(postings, _POSTINGS_TYPE))
    )
    min_overlap = min(posting["needed"] for posting in postings)

    rank_map = nested_literal(ranks, "map<string, int>")
    sorted_ranks = F.sort_array(
        F.array_compact(F.transform("tokens", lambda word: rank_map[word]))
    )
    prefix = F.slice(
        "ranks", 1, F.greatest(F.size("ranks") - min_overlap + 1, F.lit(0))
    )
    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .select(*_DOCUMENT_KEY, "first_word", sorted_ranks.alias("ranks"))
        .select("*", F.posexplode(prefix).alias("place", "rank"))
    )
    length_filter = "size(ranks) >= needed"
    position_filter = (
        "least(size(ranks) - place, size(template_ranks) - template_place) >= needed"
    )
    candidates = (
        probes.join(F.broadcast(index), "rank")
        .filter(length_filter)
        .filter(position_filter)
    )
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    return candidates.filter(overlap >= F.col("needed")).select(
        *_DOCUMENT_KEY,
        "label",
        F.lit(False).alias("is_phrase"),
        "first_word",
        (overlap / F.size("template_ranks")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
    stride: int = 64,
) -> LicenseScan:
    """Find phrase matches and blocks with at least ``threshold`` of a template's distinct words.

    Templates and phrases are (label, text) pairs of at most ``stride`` words. Blocks are sliding
    windows of ``2 * stride`` words starting every ``stride`` words, so each notice fits entirely in
    one block regardless of line wrapping. Matching is case-insensitive for A-Z. Texts are read once
    and never shuffled.

    Empty or null text has no words and no findings. Rows with the same id and text count as one
    document, while different texts stay separate even if their ids are equal or null. Long texts
    are not truncated, tied templates are all reported, other columns are ignored, and empty input
    returns an empty scan.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "a scan needs templates, and a threshold above 0 and at most 1"
        )
    template_words = _tokenize_labelled_texts(templates, stride)
    blocks = written(
        _split_into_blocks(
            docs, template_words, _tokenize_labelled_texts(phrases, stride), stride
        )
    )
    mentions = blocks.select(*_DOCUMENT_KEY, "first_word", F.inline("mentions")).select(
        *_DOCUMENT_KEY,
        "label",
        F.lit(True).alias("is_phrase"),
        (F.col("first_word") + F.col("start")).alias("first_word"),
        F.lit(1.0).alias("containment"),
    )
    findings = (
        mentions.unionByName(_find_template_matches(blocks, template_words, threshold))
        .groupBy(*_DOCUMENT_KEY, "label", "is_phrase", "first_word")
        .agg(F.max("containment").alias("containment"))
    )
    return LicenseScan(
        findings, blocks.filter("first_word = 0").select(*_DOCUMENT_KEY, "n_words")
    )
