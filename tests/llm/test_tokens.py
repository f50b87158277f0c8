from pathlib import Path
from string import punctuation

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railwait.llm import tokens
from railwait.llm.corpus import TOKENIZER, tokenizer_path
from tests.llm.texts import generate_prose, token_ids

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "́",
    "'s",
    "Σ",
    "İ",
    "<|endoftext|>",
    "ab",
    "7",
]
EDGE_CASE_FRAGMENTS += ["Éa", "The", "ß", ",", ".", "!!", "'", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def new_encoder(tokenizer_name: str) -> tokens.Encoder:
    return tokens.Encoder(Path(tokenizer_path(tokenizer_name)).read_bytes())


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    return [
        row.tolist() for row in encoder.encode(pa.array(texts, pa.string()), 9).rows()
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name):
    encoder = new_encoder(name)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*token_ids(text, name), 9] for text in texts
        ]

    assert_matches_reference()


def test_encodes_latin_characters_followed_by_ascii_punctuation():
    texts = [
        " ".join(f"A{chr(code_point)}{mark}" for mark in punctuation)
        for code_point in range(0x380)
    ]
    assert encode_texts(new_encoder(TOKENIZER), texts) == [
        [*token_ids(text), 9] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    encoder = new_encoder(TOKENIZER)
    for text in (generate_prose(300, seed % 3) for seed in range(6)):
        assert encode_texts(encoder, [text]) == [[*token_ids(text), 9]]
