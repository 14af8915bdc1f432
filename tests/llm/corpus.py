"""Test documents and helpers. All text is synthetic, and some rows are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.compare import run_sql

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key row row_no place copies copy kept digest keep_id size rate target fingerprint bucket shard host path
    rule verdict scores language luck start length content cuts spans value kind seq thread message _salt count
""".split()


def random_text(seed: int, n_words: int = 60, letters: str = "aeinorstlu") -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


# Nulls in every column, empty and very long texts, ties, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\n", None, None),
    (4, random_text(4), "en", None),
    (5, random_text(5), None, "web"),
    (5, random_text(5), None, "web"),
    (5, random_text(6), "en", "books"),
    (None, random_text(4), "en", "books"),
    (None, None, None, None),
    (7, random_text(7, 40_000), "en", "web"),
    (
        8,
        "Zoë\u00a0naïve\u2003\x1c\x85 \U0001f600 \x00 <|endoftext|>\x0b\x0cİß\r\n",
        "en",
        "",
    ),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(
        list(rows), "doc_id bigint, text string, lang string, source string"
    ).coalesce(2)
    extra_cols = {"n_chars": length("text").cast("bigint")} | dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, lit("extra")
    )
    return docs.withColumns(extra_cols).checkpoint()


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def sample_rows(data_dir: str) -> list[tuple]:
    return run_sql(data_dir, "SELECT doc_id, text, lang, source FROM documents")[1]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
