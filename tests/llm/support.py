"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00 ñ É 😀\x0b\x0c\r\n  \x1c\x85",
    "x" * 5000,
]
# Names that the operators use for internal columns and lambda variables, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "shard",
        "words",
        "lines",
        "line",
        "word",
        "chunks",
        "count",
        "name",
        "node",
        "i",
        "first",
    ),
    *(
        "payload",
        "header",
        "root",
        "paths",
        "layout",
        "kept",
        "digest",
        "n_words",
        "score",
        "a.b",
        "a b",
    ),
)


def make_corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(documents), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal names, including one all-null column."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(None).cast("string").alias("lang"),
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random lowercase words."""
    digit_to_letter = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(n_words)
    ]


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0d]+", text.encode().lower().decode() if fold_case else text
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)
