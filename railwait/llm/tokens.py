"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from railwait.llm.arrays import Ragged, lengths_to_offsets, slice_by_size, split_words

# Tables store token ids as packed little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_REMEMBERED_BYTES = 32 * 1024 * 1024
_BYTES_PER_CALL = 4 * 1024

# A plain word consists of Latin letters with optional trailing punctuation. The dotted capital I
# is excluded: its lowercase form ends in a combining mark, which would merge with the punctuation.
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
_STEM_OR_PUNCTUATION_PATTERN = f"^([{_LETTERS}]+|[{_TRAILING_PUNCTUATION}]+)$"

_PROBE_TEXT = " It's  One,\ttwo\r\n3.5\x0b\x0cÉTÉ!? \u0301 ΟΣ ? " + " ".join(
    f"Word{mark} of{mark * 3}" for mark in _TRAILING_PUNCTUATION
)


class Encoder:
    """Tokenizer wrapper that returns the library's ids, caching them per word where possible.

    If a tokenizer ignores case and whitespace and splits words from punctuation, those parts can
    be encoded independently. Nearly all of them repeat, so their ids are cached. Such tokenizers
    are detected with a probe text; all others fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        vocab = self._tokenizer.get_vocab()
        id_type = pa.from_numpy_dtype(np.min_scalar_type(max(vocab.values())))
        self._word_ids = pa.array([], pa.list_(id_type))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        self._works_by_word = self._by_word(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Encode each text without adding special tokens, then append ``end_id``."""
        ids = (
            self._by_word(texts)
            if self._works_by_word
            else Ragged.from_lists(self._apart(texts))
        )
        terminated_ids = np.insert(ids.values.astype(ID_TYPE), ids.offsets[1:], end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths() + 1))

    def _by_word(self, texts: pa.Array) -> Ragged:
        vocabulary, word_indices = split_words(texts)
        parts, part_indices = _split_stems_and_punctuation(vocabulary)
        return _concat_ids(
            _concat_ids(self._ids_of_words(parts), part_indices).to_lists(),
            word_indices,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_simple = pc.match_substring_regex(
            words.take(misses), _STEM_OR_PUNCTUATION_PATTERN
        ).to_numpy(False)
        cache_indices[np.append(misses[is_simple], misses[~is_simple])] = len(
            self._words
        ) + np.arange(len(misses))
        self._remember(words.take(misses[is_simple]), words.take(misses[~is_simple]))
        return self._word_ids.take(cache_indices)

    def _remember(self, simple_words: pa.Array, others: pa.Array) -> None:
        chunks = slice_by_size(
            pc.binary_length(simple_words).to_numpy(), _BYTES_PER_CALL
        )
        new_ids = [
            *(self._together(simple_words[chunk]) for chunk in chunks),
            self._apart(others),
        ]
        self._words = pa.concat_arrays([self._words, simple_words, others])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])

    def _apart(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), self._word_ids.type)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words as one text for speed, or individually if the ids lack word boundaries."""
        text = " ".join(words.to_numpy(False))
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int64)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        if len(offsets) != len(words) + 1:
            return self._apart(words)
        return Ragged(ids, offsets).to_lists().cast(self._word_ids.type)


def _split_stems_and_punctuation(words: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct parts and two part indices per word. Only plain words are split."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    data, word_offsets = Ragged.from_binary(
        pc.if_else(is_plain, pc.ascii_lower(words), words)
    )
    part_offsets = np.repeat(word_offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(stems).to_numpy()
    parts = Ragged(data, part_offsets).to_binary().dictionary_encode()
    return parts.dictionary, Ragged(
        parts.indices.to_numpy(), 2 * np.arange(len(words) + 1)
    )


def _concat_ids(ids: pa.Array, rows: Ragged) -> Ragged:
    """For each row of indices into ``ids``, concatenate the referenced lists."""
    gathered = Ragged.from_lists(ids.take(rows.values))
    return Ragged(gathered.values, gathered.offsets[rows.offsets])
