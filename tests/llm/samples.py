"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.storage.workspace import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É é\N{NO-BREAK SPACE}ß 日本語 \N{LEAF FLUTTERING IN WIND} a\0b\x1c\x85",
    "x" * 300_000,
    "line\r\nline\n\n \n \nline\n line\nline",
]

_SYLLABLES = ["ba", "ken", "lo", "mi", "nur", "pe", "ris", "so", "tan", "vé"]
_VOCABULARY = [
    "".join(_SYLLABLES[int(digit)] for digit in str(word_id))
    for word_id in range(20_000)
]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Sample synthetic words from a heavily skewed frequency distribution."""
    return [
        _VOCABULARY[int(len(_VOCABULARY) ** rng.random()) - 1] for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs count up from 0 unless ``ids`` is given."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_colliding_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names})
