"""Helpers for generating synthetic text and document DataFrames."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

SYLLABLES = "ba den fi gor hu ja ké lom mi nös pa qui ro sul ven wa".split()

# Null, empty, blank, short, irregularly spaced, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO\nthree",
    "nul\0byte and\u00a0other\u2003spaces \x1c İSTANBUL e\u0301 ΣΟΦΟΣ 𝒳𝒴 漢字",
    "x" * 30_000,
    " ".join(f"w{i % 9_973}" for i in range(120_000)),
]

# Column names the operators use themselves, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """circle clauses copy count epochs fingerprint ids key label length offset pool predicted rank row score
    shard size source_key spans start target turn_id weight word""".split()


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int) -> str:
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."])
        for word in generate_words(rng, num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    return with_clashing_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
