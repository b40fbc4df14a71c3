"""Hashed n-gram features for a batch of texts.

Each word yields four features: a word unigram and bigram, and a word shape unigram and bigram. A
shape encodes a word's case, length and punctuation, and whether it repeats the preceding words.
Shapes capture all-caps text, menus and repetition in any language, even for unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NGRAMS_PER_WORD = 4

_SLICE_BYTES = 1 << 20
# An odd multiplier that spreads any input over the upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams. ``buckets`` has one column per word; text i starts at column ``offsets[i]``."""

    buckets: np.ndarray
    offsets: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def _word_shapes(words: pa.Array) -> np.ndarray:
    trimmed = pc.utf8_trim(words, punctuation)
    lengths = pc.utf8_length(trimmed).to_numpy()
    punctuation_counts = pc.utf8_length(words).to_numpy() - lengths
    shapes = np.minimum((lengths + 1) // 2, 7) * 4 + np.minimum(punctuation_counts, 3)
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_alpha):
        shapes = 2 * shapes + predicate(trimmed).to_numpy(zero_copy_only=False)
    return shapes.astype(np.uint64)


def _hash_slice_ngrams(texts: pa.Array, bucket_bits: int) -> Ngrams:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = np.concatenate([[0], np.cumsum(is_word)])[token_lists.offsets.to_numpy()]
    encoded = tokens.filter(is_word).dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    text_starts = offsets[offsets < len(word_ids)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 1
        return shifted

    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )[word_ids]
    is_repeat = word_hashes == lag(word_hashes)
    shapes = (
        3 * (_word_shapes(vocab)[word_ids] + 1)
        + is_repeat
        + (is_repeat & lag(is_repeat))
    )
    buckets = np.empty((NGRAMS_PER_WORD, len(word_ids)), dtype=np.int32)
    ngrams = (
        word_hashes,
        word_hashes + _mix_hash(lag(word_hashes)),
        shapes,
        shapes + _mix_hash(lag(shapes)),
    )
    for row, ngram in zip(buckets, ngrams):
        row[:] = _mix_hash(ngram) >> np.uint64(65 - bucket_bits)
    # Reserve the upper half of the buckets for shapes, so rare shapes never collide with words.
    buckets[2:] += 1 << (bucket_bits - 1)
    return Ngrams(buckets, offsets)


def iter_hashed_ngrams(texts: pa.Array, bucket_bits: int) -> Iterator[Ngrams]:
    """Yield n-grams for consecutive slices of ``texts``, about 1 MB each, never splitting a text."""
    texts = texts.fill_null("")
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    bounds = [*np.unique(slice_ids, return_index=True)[1].tolist(), len(texts)]
    for start, stop in zip(bounds, bounds[1:]):
        yield _hash_slice_ngrams(texts[start:stop], bucket_bits)
