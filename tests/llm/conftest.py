"""Fixtures for corpus directories, the tokenizer and its reference implementation."""

import os
from collections.abc import Callable

import pytest
import tokenizers

from gradewatch.llm.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample and edge-case corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
