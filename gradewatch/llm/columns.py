"""Column expressions shared by the corpus operators."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with the replacement character so Python can decode the text."""
    return F.make_valid_utf8(text.cast("string"))


def identity(*extra_cols: str) -> Column:
    """Build a deduplication key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The key is never null, so a regular equi-join on it also matches rows with a null id.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def exponential_draw(namespace: str, seed: int, key: Column) -> Column:
    """Derive a deterministic, positive standard exponential sample by hashing the arguments."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{namespace}:{seed}"), key), 12)
    return -F.log((bits + 0.5) / float(1 << 52))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
