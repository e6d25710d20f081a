"""Helpers for building small test corpora. All words, languages and documents are synthetic."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "north": ("th", "er", "on", "an", "re", "he", "in", "ed", "st", "ly"),
    "south": ("qué", "ña", "ci", "os", "mu", "pa", "zo", "í", "va", "gu"),
    "east": ("ко", "жи", "ла", "ню", "ща", "ры", "фе", "до", "вэ", "ми"),
}


def prose(draw: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    translation_table = str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return make_df(
        spark,
        ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema])),
        list(rows),
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal or output columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.`name")})
