"""Encode texts as token ids using a ``tokenizers`` JSON file."""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from gradewatch.session import ship_package

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = "<u4"

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything except Latin, Greek, Cyrillic, punctuation, symbols and emoji. In those ranges,
# the classification of letters, numbers and whitespace is the same in every Unicode version.
_OTHER_SCRIPT = re.compile(
    r"[^\x00-\u052f\u1e00-\u206f\u2190-\u27bf\ufe00-\ufe0f\U0001f300-\U0001faff]"
)
# A space after a visible ASCII character always starts a new word, so it is a safe chunk boundary.
_WORD_END = re.compile(r"[!-~](?= )")
_CHUNK_LENGTH = 1 << 15
_LONG_RUN = 1024


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END.search(text, start + _CHUNK_LENGTH):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def _extract_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer.get("add_prefix_space"), pre_tokenizer.get("use_regex", True))
        != (False, True)
        or definition.get("normalizer")
        or any(map(model.get, unsupported_options))
        or any(
            token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(non_printable)
    }
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Produces the same ids as ``tokenizers``, without special tokens, padding or truncation.

    For byte-level BPE, a ``tiktoken`` fast path produces identical ids four times as fast. Text with
    unsupported scripts, added tokens, or very long words or whitespace runs falls back to
    ``tokenizers``. With byte-level BPE, long texts are also chunked at word boundaries to bound
    memory use.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._added = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a single text."""
        chunks = _iter_chunks(text) if self._fast else [text]
        return np.concatenate(list(map(self._encode_chunk, chunks)))

    def _encode_chunk(self, text: str) -> np.ndarray:
        if self._fast and self._is_ordinary(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        encoded = self._general.encode(text, add_special_tokens=False)
        return np.array(encoded.ids, dtype=ID_TYPE)

    def _is_ordinary(self, text: str) -> bool:
        starts = range(0, len(text) - _LONG_RUN + 1, _LONG_RUN)
        segments = (text[start : start + _LONG_RUN] for start in starts)
        return (
            (text.isascii() or not _OTHER_SCRIPT.search(text))
            and not any(token in text for token in self._added)
            and all(" " in segment and not segment.isspace() for segment in segments)
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        ranks = _extract_byte_ranks(json.loads(self._definition))
        if ranks is None:
            return None
        return tiktoken.Encoding(
            "byte_bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class Tokenizer:
    """A tokenizer loaded from a file and broadcast to the executors once.

    Its ``version`` combines the file stem and a content hash. The path defaults to ``DEFAULT_FILE``
    in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_bytes()
        self.version = f"{file.stem}-{hashlib.sha256(definition).hexdigest()[:8]}"
        ship_package(spark)
        self._encoder = spark.sparkContext.broadcast(Encoder(definition.decode()))

    def encode_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Lazily encode each text as token ids. A null text yields an empty array."""
        encoder = self._encoder.value
        return (encoder.encode(text.as_py() or "") for text in texts)
