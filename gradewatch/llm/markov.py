"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.columns import nested_literal, text_or_empty
from gradewatch.llm.tables import sample_documents

MAX_SAMPLE_DOCUMENTS = 500

# Characters used in keys and identifiers. State 0 is the start of a string or any other character.
_ALPHABET = ascii_letters + digits + "+/_-=."
_STATE_COUNT = len(_ALPHABET) + 1

# Words that are common in the names of variables, files and settings.
_CODE_WORDS = """
    abstract access account adapter address admin application archive array async authorization
    backup batch binary block body buffer builder button bytes cache callback change check child
    class client column config connection context controller copy count create current database
    debug default delete development display document download element engine error event exception
    execute export factory field file filter format function generator get global group handler
    header helper http image import index input instance interface item java job json key keyboard
    layout length library limit line list load local lock logger manager maximum memory message
    method minimum model module name network next node number object option output package page
    parser path plugin policy pool private process project property provider proxy public python
    query queue read request resource response result row schema search server service session set
    settings size source start state storage stream string switch system table task test text thread
    timeout type update url user utils value version view widget window with worker write xml zone
""".split()
_CODE_NAME_COUNT = 20_000


def _fold_transitions(
    value: Column, fold: Callable[[Column, Callable], Column]
) -> Column:
    """Apply ``fold(positions, transition_at)`` to a string.

    ``transition_at`` returns the index of the transition into the byte at a given position. Byte
    access is constant time and no per-byte object is retained, so long blobs are cheap to process.
    """

    def apply_fold(padded: Column) -> Column:
        def state_at(pos: Column) -> Column:
            return F.instr(
                F.lit(_ALPHABET), F.substr(padded, pos, F.lit(1)).cast("string")
            )

        end = F.length(padded)
        positions = F.when(end > 1, F.sequence(F.lit(2), end)).otherwise(F.array())
        return fold(
            positions, lambda pos: state_at(pos - 1) * _STATE_COUNT + state_at(pos)
        )

    return F.transform(F.array(F.concat(F.lit(" "), value).cast("binary")), apply_fold)[
        0
    ]


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character transition, in nats."""

    log_ratios: list[float]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.05) -> "RandomnessModel":
        """Train both chains on rows of ``value`` and ``is_random``. Rows with a null are skipped.

        Each chain is interpolated with a uniform distribution weighted by ``smoothing``, which
        bounds the influence of any single rare transition.
        """
        transition = F.explode(_fold_transitions(F.col("value"), F.transform))
        transitions = samples.select("is_random", transition.alias("step"))
        count_rows = transitions.groupBy("is_random", "step").count().collect()
        counts = {
            (is_random, transition): count
            for is_random, transition, count in count_rows
        }
        if not {True, False} <= {is_random for is_random, _ in counts}:
            raise ValueError(
                "the samples must hold both random strings and ordinary identifiers"
            )

        def estimate_probs(is_random: bool, state: int) -> list[float]:
            observed = [
                counts.get((is_random, state * _STATE_COUNT + next_state), 0)
                for next_state in range(_STATE_COUNT)
            ]
            total = sum(observed)
            probs = [count / total if total else 1 / _STATE_COUNT for count in observed]
            return [(1 - smoothing) * prob + smoothing / _STATE_COUNT for prob in probs]

        return cls(
            [
                round(math.log(p_random / p_ordinary), 4)
                for state in range(_STATE_COUNT)
                for p_random, p_ordinary in zip(
                    estimate_probs(True, state), estimate_probs(False, state)
                )
            ]
        )

    def score(self, value: Column) -> Column:
        """Return the log-likelihood ratio per character: positive for random strings, 0 if empty."""
        log_ratios = nested_literal(self.log_ratios, "array<double>")

        def sum_log_ratios(positions: Column, transition_at: Callable) -> Column:
            return F.aggregate(
                positions,
                F.lit(0.0),
                lambda acc, pos: acc + log_ratios[transition_at(pos)],
            )

        return _fold_transitions(value, sum_log_ratios) / F.greatest(
            F.length(value), F.lit(1)
        )


def _random_choice(seed: Column, *choices: Column) -> Column:
    return F.elt((F.pmod(seed, len(choices)) + 1).cast("int"), *choices)


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Join words in a common identifier or path style, sometimes with a version or year suffix."""
    pascal_case = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "))
    name = _random_choice(
        seed,
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.concat(words[0], F.substr(pascal_case, F.length(words[0]) + 1)),
    )
    number = F.pmod(F.xxhash64(seed), 33)
    suffixes = [F.format_string(fmt, number) for fmt in ("%d", "_v%d", "-20%02d")]
    return F.concat(
        name, _random_choice(F.shiftright(seed, 8), *suffixes, *[F.lit("")] * 9)
    )


def _generate_non_secret(words: Column, seed: Column) -> Column:
    """Generate an identifier or, occasionally, a repeated-character separator or placeholder."""
    character = F.substr(
        F.lit(_ALPHABET), F.pmod(F.hash(seed), len(_ALPHABET)) + 1, F.lit(1)
    )
    return F.when(seed % 31 == 0, F.repeat(character, 16)).otherwise(
        _generate_identifier(words, seed)
    )


def _generate_random_string(seed: Column) -> Column:
    """Derive pseudorandom bytes from ``seed`` and return them in an encoding commonly used for keys."""
    as_hex = F.sha1(seed.cast("string"))
    as_base64 = F.base64(F.unhex(as_hex))
    as_base62 = F.translate(as_base64, "+/=", "")
    url_safe = F.translate(as_base64, "+/=", "-_")
    case_variants = (F.upper(as_hex), F.upper(as_base62), F.lower(as_base62))
    return _random_choice(seed, as_hex, as_base64, as_base62, url_safe, *case_variants)


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training data for a corpus with no labelled strings.

    Ordinary identifiers are built from common programming words and from alphabetic words in at
    most ``max_documents`` documents, so the corpus's languages are not classified as random. Each
    identifier is paired with one random string.
    """
    word_pattern = r"(?<![\w+/=-])[A-Za-z]{1,24}(?![\w+/=-])"
    matches = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(word_pattern), 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("found"), F.lit(1)), F.lit(3))
    word_triples = F.transform(starts, lambda start: F.slice("found", start, 3))
    corpus_word_groups = (
        sample_documents(docs, docs, max_documents)
        .select(matches.alias("found"))
        .select(F.explode(word_triples).alias("words"))
        .filter("size(words) > 0")
    )
    code_words = nested_literal(_CODE_WORDS, "array<string>")
    sampled_words = [
        code_words[F.pmod(F.hash("id", F.lit(i)), len(_CODE_WORDS))] for i in range(3)
    ]
    code_word_groups = docs.sparkSession.range(_CODE_NAME_COUNT).select(
        F.array(*sampled_words).alias("words")
    )

    word_groups = (
        corpus_word_groups.union(code_word_groups)
        .distinct()
        .withColumn("lot", F.xxhash64("words"))
    )
    samples_by_label = F.create_map(
        F.lit(False),
        _generate_non_secret(F.col("words"), F.col("lot")),
        F.lit(True),
        _generate_random_string(F.col("lot")),
    )
    return word_groups.select(F.explode(samples_by_label).alias("is_random", "value"))
