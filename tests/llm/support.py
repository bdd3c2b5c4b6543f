"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOP_WORDS = {
    "en": "the of and to in is that it for as with was on by".split(),
    "es": "de la que el en y los del se las por un con no".split(),
}
_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve wé zo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc tokens count word rank place fingerprint kept spans start length piece shard bucket score ids item_id offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "two words",
    "Ünï\u00a0çödé 😀 日本語 \u2003 İß",
    "a\x00b \x0b\x0c\r\x1c c",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences that mix synthetic words with the stop words of `lang`."""
    rng = random.Random(seed)
    stop_words = STOP_WORDS[lang]
    words = []
    for position in range(n_words):
        if rng.random() < 0.4:
            word = rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def documents(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    conflicting_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(rows, schema)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row, a duplicate ID and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -2))
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(9001, 70)),
        (None, texts[0]),
        (None, generate_text(9002, 70)),
    ]
