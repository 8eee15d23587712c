"""Substring matching using an n-gram join, so the query plan does not grow with the number of phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.sql import aliased_columns
from cuadre.operators.skew import join_null_safe

_NGRAM_SIZE = 4


def _ngrams(text: str, size: str) -> str:
    return f"transform(sequence(1, greatest(length({text}) - {size} + 1, 1)), at -> substr({text}, at, {size}))"


def find_phrase_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match each distinct ``text`` to every ``term`` it contains, along with that term's ``meaning``.

    Each term uses its rarest n-gram across the texts as a blocking key. This limits comparisons to likely
    matches, even when all terms share a prefix.
    """
    all_ngrams = f"flatten(transform(sequence(0, {_NGRAM_SIZE}), size -> {_ngrams('text', 'size')}))"
    text_ngrams = texts.selectExpr(
        "text", f"explode(array_distinct({all_ngrams})) AS gram"
    )
    ngram_counts = text_ngrams.groupBy("gram").agg(*aliased_columns(holders="count(*)"))
    term_ngrams = phrases.selectExpr(
        "*", f"explode({_ngrams('term', str(_NGRAM_SIZE))}) AS gram"
    )
    term_index = join_null_safe(term_ngrams, ngram_counts, ["gram"]).groupBy(
        "term", "meaning"
    )
    term_index = term_index.agg(
        *aliased_columns(gram="min_by(gram, struct(coalesce(holders, 0), gram))")
    )
    return (
        text_ngrams.join(term_index, "gram").filter("contains(text, term)").drop("gram")
    )


def select_longest_matches(matches: DataFrame) -> DataFrame:
    """Select each text's longest match from :func:`find_phrase_matches`, breaking ties by ascending term."""
    longest_match = "min_by(struct(term, meaning), struct(-length(term), term))"
    return (
        matches.groupBy("text")
        .agg(*aliased_columns(longest=longest_match))
        .select("text", "longest.*")
    )
