"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.frames import create_local_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]

# Column names that operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "fingerprint",
        "score",
        "size",
        "spans",
        "count",
        "key",
        "row",
        "draw",
        "term",
    ),
    *("lines", "n_hit", "copies", "sample", "digest", "found", "a.b", "c`d"),
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, blank, tiny, huge and unusual texts, null ids, and a duplicate id and row."""
    duplicate_row = (-7, generate_text(-7, 90))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\x0b\x0c\n"),
        (-4, "One"),
        (-5, "﻿Été İß \x00 日本語 😀 é\r\n"),
        (-6, generate_text(-600, 60_000)),
        duplicate_row,
        duplicate_row,
        (-8, generate_text(-800, 30)),
        (-8, generate_text(-900, 30)),
        (None, generate_text(-1000, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    df = create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return df.coalesce(2).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(
    result_df: DataFrame, input_df: DataFrame, result_rows: Sequence[Sequence]
) -> None:
    """Assert the result starts with the input columns and the conflicting ones are unchanged."""
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {"own"}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
