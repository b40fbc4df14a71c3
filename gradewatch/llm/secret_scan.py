"""Detect credentials by matching known formats, and other keys by their randomness score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.llm.columns import nested_literal, identity, text_or_empty
from gradewatch.llm.markov import RandomnessModel


@dataclass(frozen=True)
class SecretRule:
    """A rule that captures a secret as one ``group`` of each leftmost, non-overlapping regex match.

    A match whose group is too short or scores below ``least_score`` is dropped, but still consumes
    its text. The group must end the match, the match must be non-empty, and the pattern must not
    depend on text outside the match, for example through lookarounds.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    least_score: float | None = None


KNOWN_FORMAT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RULES = (
    *KNOWN_FORMAT_RULES,
    SecretRule("random", r"[\w+/-]{16,}={0,2}", least_score=0.5),
)


def _find_rule_matches(rule_index: int, rule: SecretRule) -> Column:
    """Return each match's ``width``, ``value`` and end offset from the previous match's end."""
    matches = F.col(f"found_{rule_index}")
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    match_structs = F.zip_with(
        matches,
        gaps,
        lambda match, gap: F.struct(
            F.lit(rule_index).alias("rule"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("width"),
            F.regexp_extract(match, rule.pattern, rule.group).alias("value"),
        ),
    )
    return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())


def _spans(
    docs: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``document`` and ``span`` rows; ``span`` is null for a dropped match or no matches."""
    match_columns = [
        F.regexp_extract_all(text_or_empty(), F.lit(rule.pattern), 0).alias(
            f"found_{index}"
        )
        for index, rule in enumerate(rules)
    ]
    all_matches = F.concat(
        *(_find_rule_matches(index, rule) for index, rule in enumerate(rules))
    )
    matches = (
        docs.select(identity().alias("document"), "text", *match_columns)
        .select("document", F.posexplode_outer(all_matches).alias("place", "match"))
        .select(
            "document",
            "place",
            "match.rule",
            "match.advance",
            "match.width",
            F.length("match.value").alias("length"),
            model.score(F.col("match.value")).alias("score"),
        )
        .distinct()
        # The running sum and any downstream grouping by document reuse this shuffle.
        .repartition("document")
    )
    end = F.sum("advance").over(Window.partitionBy("document", "rule").orderBy("place"))
    rules_schema = "array<struct<kind string, least_length int, least_score double>>"
    rule = nested_literal(list(map(vars, rules)), rules_schema)[F.col("rule")]
    is_long_enough = F.col("length") >= rule["least_length"]
    is_random = rule["least_score"].isNull() | (F.col("score") >= rule["least_score"])
    start = (F.col("end") - F.col("length")).alias("start")
    match_start = (F.col("end") - F.col("width")).alias("match_start")
    span = F.struct(
        start, "rule", rule["kind"].alias("kind"), "end", "score", match_start
    )
    with_offsets = matches.withColumn("end", end)
    return with_offsets.select(
        "document", F.when(is_long_enough & is_random, span).alias("span")
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return one row per detected secret.

    The result has ``doc_id``, ``start``, ``rule`` (the rule's index), ``kind``, ``end``, ``score``
    and ``match_start``. Offsets are 0-based, in code points, and ``end`` is exclusive. ``score`` is
    the model's log-likelihood ratio per character. ``match_start`` is the start of the full match:
    in an assignment it points to the keyword, while ``start`` points to the value. Spans of
    different kinds may overlap. Only offsets and scores are shuffled, so secrets are never written
    to shuffle files.

    Null or empty texts produce no rows. Rows with the same id and text are reported once, and a
    null id is treated like any other id. Long texts are not truncated, other columns are ignored,
    and empty input gives an empty result.
    """
    return (
        _spans(docs, model, rules)
        .filter("span IS NOT NULL")
        .select("document.doc_id", "span.*")
    )


def find_secrets_by_document(
    docs: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` from ``find_secrets``, sorted by start, then rule.

    Documents without secrets get an empty array. Different texts get separate rows even if their
    ids are equal or null, so each array is bounded by the size of a single text.
    """
    sorted_spans = F.sort_array(F.collect_list("span")).alias("spans")
    spans_by_doc = _spans(docs, model, rules).groupBy("document").agg(sorted_spans)
    return spans_by_doc.select("document.doc_id", "spans")
