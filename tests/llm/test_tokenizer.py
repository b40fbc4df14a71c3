"""Tests that the encoder's fast path produces the same token IDs as the ``tokenizers`` library."""

import os
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewatch.llm.tokenizer import DEFAULT_FILE, Encoder, Tokenizer


def _definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(_definition(DEFAULT_FILE))


def test_every_fast_path_character_matches_reference(encoder, plain_ids):
    for character in map(
        chr, [*range(0x2800), *range(0xFE00, 0xFE10), *range(0x1F300, 0x1FB00)]
    ):
        text = (
            f"a{character}b 1{character}2 .{character}. {character} {character * 2}'s"
        )
        assert encoder.encode(text).tolist() == plain_ids(text), hex(ord(character))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text(" \n\t\r'stredlmvAÉé0.,!-=\xa0") | st.text())
def test_arbitrary_text_matches_reference(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


@pytest.mark.parametrize(
    "unit", ["a", " ", "\n", "ab ", "it's  \n 中 ", "<|endoftext|> "]
)
def test_long_repeated_text_matches_reference(encoder, plain_ids, unit):
    for repeat_count in (1000, 200_000):
        assert encoder.encode(unit * repeat_count).tolist() == plain_ids(
            unit * repeat_count
        )


def test_other_tokenizer_type_uses_fallback_path():
    definition = _definition("word_bpe_49k.json")
    expected = tokenizers.Tokenizer.from_str(definition).encode(
        "A  Test", add_special_tokens=False
    )
    assert Encoder(definition).encode("A  Test").tolist() == expected.ids


def test_raises_when_path_and_tokenizer_dir_are_unset(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer(spark)
