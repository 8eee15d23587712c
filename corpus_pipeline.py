"""Corpus preprocessing pipeline: quality filtering, line dedup, near-duplicate removal, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. The ``sf_dir`` directory contains ``documents.parquet`` and ``benchmark.parquet``.
If it also contains ``labels.parquet``, the quality filter learns additional offensive terms from it.

Every stage accepts null or empty text, but the quality filter drops it. Long texts are not truncated. The
near-duplicate stage also removes duplicate rows. Other columns pass through, including nulls, and empty input yields
empty output. Ties are broken by the smallest ``doc_id``; see each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.filesystem import Location
from cuadre.llm import contamination, jaccard, lines, pieces, quality
from cuadre.llm.corpus import TEXT
from cuadre.llm.queries import learned_rules, table
from cuadre.scratch import register_for_cleanup, new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.drop_low_quality(docs, quality.RULES + learned_rules(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars``.

    Drop documents that lose over 80% of their content, as near-duplicates do, or become too short for the quality rules.
    """
    cleaned = lines.drop_repeated_chunks(docs, min_words=50, min_share=0.2)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    Line dedup reduces an edited copy to mostly its edits, so modified documents are also compared on their original text.
    """
    return jaccard.drop_near_duplicates(
        docs, former=lines.get_original_texts(docs, table(spark, sf_dir, "documents"))
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return contamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``. ``round_trips`` is true if the IDs decode to the original text."""
    decoded = pieces.round_trip(docs, pieces.PieceModel.load())
    checks = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.expr(f"decoded = {TEXT}"),
    }
    return decoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared scratch directory. Its temporary files and the
    previous stage's output are then deleted.
    """
    docs = table(spark, sf_dir, "documents")
    previous_output = None
    for name, apply_stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            apply_stage(spark, docs, sf_dir).write.parquet(path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(path)
        previous_output = Location(spark, path)
        register_for_cleanup(previous_output)
    return docs
