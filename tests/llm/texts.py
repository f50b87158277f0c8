"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from railwait.llm.corpus import TOKENIZER, tokenizer_path
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row hash key block bucket tile leader component component_id kept count score spans ids "
    "failures measured n_words piece start length offset group content slot found quality "
    "fingerprint n_links target table cell rule_0 _salt"
).split()

_SYLLABLES = "an be co du el fi go ha in jo ku la me no or pa ri so tu ve".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: object) -> str:
    """Generate `count` words of text, with ten words per sentence and three sentences per line."""
    word_list = words(count, seed)
    sentences = [
        " ".join(word_list[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Ünïcode joins 😀 words but é ΟΔΟΣ 中文 \x00 \x1c \x85 does not split"),
    (6, generate_prose(60, "repeated row")),
    (6, generate_prose(60, "repeated row")),
    (None, generate_prose(40, "no id")),
    (-7, "  It's <|endoftext|> 3.14, isn't it?\r\n"),
    (2**62, generate_prose(60_000, "very long")),
    (8, "x" * 5_000),
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also has every column in CONFLICTING_COLUMNS."""
    return with_conflicting_columns(table(rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_same_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
