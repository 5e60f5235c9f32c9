"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, added to the input to test for name conflicts.
CONFLICTING_COLUMNS = (
    "doc variant row kept lines place bucket class_id version score spans leaks".split()
)

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "eau oi é è ou ment elle aux ç qu".split(),
    "cc": "sch ung keit ü ß tz pf lich ä ge".split(),
    "dd": "ка ло ми ну ре ст щи вы ой да".split(),
}


def generate_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate words of one to five syllables, so that some are common and most are rare."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that conflict with internal names."""
    return frame(spark, schema, rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
