"""Binary n-gram features of a text, hashed into a fixed-size feature space.

There are three feature families. Word unigrams and bigrams capture content. N-grams of word
shapes, such as ``Aa,`` or ``A!``, capture formatting in any language. Binary features discard
n-gram counts, so the last family encodes the fraction of repeated word trigrams in steps of 10%.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railwait.llm.arrays import (
    Ragged,
    hash_ngrams,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    split_words,
)

_WORD_BITS = 18
_SHAPE_BITS = 14
_TENTHS = np.arange(1, 10)

# The start offset of each feature family, followed by the total number of features.
FEATURE_FAMILY_OFFSETS = lengths_to_offsets(
    [1 << _WORD_BITS, 1 << _SHAPE_BITS, 2 * len(_TENTHS)]
)
NUM_FEATURES = int(FEATURE_FAMILY_OFFSETS[-1])


def _shape_hashes(words: pa.Array) -> np.ndarray:
    byte_to_class = np.arange(256, dtype=np.uint8)
    for first, last in ("az", "AZ", "09"):
        byte_to_class[ord(first) : ord(last) + 1] = ord(first)
    byte_to_class[128:] = ord("a")
    data, offsets = Ragged.from_binary(words)
    char_classes = byte_to_class.take(data)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    shapes = (
        Ragged(char_classes, offsets)
        .where(is_run_start[:-1])
        .to_binary()
        .dictionary_encode()
    )
    return hash_strings(shapes.dictionary).take(shapes.indices.to_numpy())


def _hashed_ngram_features(hashes: Ragged, ngram_size: int, hash_bits: int) -> Ragged:
    ngrams = hash_ngrams(hashes, ngram_size)
    return Ragged(
        (splitmix64(ngrams.values) >> 64 - hash_bits).view(np.int64), ngrams.offsets
    )


def _repetition_features(word_hashes: Ragged) -> Ragged:
    trigrams = hash_ngrams(word_hashes, 3)
    repeat_counts = trigrams.lengths() - trigrams.distinct().lengths()
    exceeds_threshold = (
        10 * repeat_counts[:, None] > _TENTHS * trigrams.lengths()[:, None]
    )
    offsets = len(_TENTHS) * np.arange(len(repeat_counts) + 1)
    return Ragged((2 * (_TENTHS - 1) + exceeds_threshold).ravel(), offsets)


def extract_binary_features(texts: pa.Array) -> Ragged:
    """Return the sorted indices of each full text's active features. No row is empty."""
    vocabulary, (word_indices, offsets) = split_words(texts)
    word_hashes = Ragged(
        hash_strings(pc.utf8_lower(vocabulary)).take(word_indices), offsets
    )
    shape_hashes = Ragged(_shape_hashes(vocabulary).take(word_indices), offsets)
    families = [
        [
            _hashed_ngram_features(word_hashes, ngram_size, _WORD_BITS)
            for ngram_size in (1, 2)
        ],
        [
            _hashed_ngram_features(shape_hashes, ngram_size, _SHAPE_BITS)
            for ngram_size in (1, 3)
        ],
        [_repetition_features(word_hashes)],
    ]
    keys = np.concatenate(
        [
            (features.owners() * NUM_FEATURES + family_offset + features.values)
            for family_offset, family in zip(FEATURE_FAMILY_OFFSETS, families)
            for features in family
        ],
        dtype=np.min_scalar_type(len(texts) * NUM_FEATURES),
        casting="unsafe",
    )
    keys = Ragged(keys, np.array([0, len(keys)])).distinct().values
    row_offsets = np.searchsorted(
        keys, NUM_FEATURES * np.arange(len(texts) + 1, dtype=keys.dtype)
    )
    return Ragged((keys % NUM_FEATURES).astype("<i4"), row_offsets)


def unit_lengths(features: Ragged) -> np.ndarray:
    """Return per-feature weights that L2-normalize each feature family within each text."""
    family_indices = sum(
        features.values >= offset for offset in FEATURE_FAMILY_OFFSETS[1:-1]
    )
    sizes = np.bincount(
        features.owners() * len(FEATURE_FAMILY_OFFSETS) + family_indices
    )
    return np.repeat(1 / np.sqrt(np.maximum(sizes, 1), dtype=np.float32), sizes)
