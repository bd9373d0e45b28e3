"""Small corpora for the tests. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row _salt _slice _place count node size shard slot score fingerprint group rank place "
    "document lines line key words hash weight leaf cell copy base_score token rare known leaks "
    "spans evidence removed_lines component_id kept_0 sequence_id offset _ __ ___ a.b"
).split()


def documents(spark, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def vocabulary(size: int = 3000) -> list[str]:
    rng = Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = vocabulary()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def make_edge_case_rows(first_id: int = 1000, long_words: int = 40_000) -> list[tuple]:
    """Build document rows that cover edge cases.

    Includes null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and a
    fully duplicated row.
    """
    rng = Random(1)
    duplicate_text = random_text(rng, 30)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "İß 確認 😀   \0 é",
        random_text(rng, long_words),
    ]
    return [
        *enumerate(texts, first_id),
        (None, random_text(rng, 20)),
        (None, None),
        (-first_id, duplicate_text),
        (-first_id, duplicate_text),
        (-first_id, random_text(rng, 25)),
    ]
