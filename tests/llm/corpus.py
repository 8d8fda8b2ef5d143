"""Synthetic test documents, covering typical text and edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ne ru sa ti vo pe da zu fé ña gro bli".split()
_STOP_WORDS = "a of the to in is and".split()


def prose(seed: int, words: int) -> str:
    """Generate random sentences that share no long substring with those from another seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        sentences.append(rng.choice("   \n"))
        words -= length
    return "".join(sentences[:-1])


def junk(seed: int, words: int) -> str:
    """Generate low-quality text; ``seed % 3`` selects symbols, uppercase or repeated words."""
    clean_words = prose(seed, words).split()
    corrupted_variants = [
        [f"{word}###" for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        [clean_words[index - index % 10] for index in range(words)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual characters, very long text, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "ONE"),
        (905, "Ünï\x00code   ▁ 😀 中文 end\x1c."),
        (906, prose(906, 30_000)),
        (907, prose(907, 60)),
        (907, prose(907, 60)),
        (908, prose(908, 40)),
        (908, prose(909, 40)),
        (None, prose(910, 50)),
        (None, None),
        (-5, "x" * 5000),
    ]


def create_texts_table(spark: SparkSession, rows) -> DataFrame:
    return create_dataframe(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, each set to its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_names))
    )


CLASHING_COLUMNS = (
    "id",
    "version",
    "row",
    "key",
    "place",
    "draw",
    "node",
    "_result0",
    "a.b",
    "count",
)


def assert_clashing_columns_preserved(rows) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def by_id(row) -> tuple:
    """Return a sort key that orders by the first field, nulls last."""
    return row[0] is None, row[0] or 0
