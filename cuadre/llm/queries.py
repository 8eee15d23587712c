"""Full-table queries that run each operator with production settings, with the signature ``(spark, data_dir)``.

Long texts and id lists are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.filesystem import Location
from cuadre.functions.sql import aliased_columns, only
from cuadre.llm import (
    centroids,
    chat,
    contamination,
    jaccard,
    licenses,
    lines,
    perplexity,
    pieces,
    quality,
    substrings,
    suffixes,
    warc,
)
from cuadre.llm.words import flat
from cuadre.scratch import register_for_cleanup, new_scratch_path

_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 10 <=> 0"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        values, offsets = flat(ids)
        ids_per_doc = (
            values[start:end].astype("<u4")
            for start, end in zip(offsets[:-1], offsets[1:])
        )
        return pa.array(
            [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc],
            pa.string(),
        )

    return pieces.round_trip(
        _load_documents(spark, data_dir), pieces.PieceModel.load()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows, returning each document's word counts and a digest of the remaining text."""
    deduped_df = substrings.remove_repeated_windows(_load_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256="sha2(text, 256)"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum coverage of any item."""
    flagged_df = contamination.flag_contaminated(
        _load_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        *aliased_columns(
            item_ids="leaks.item_id", coverage="coalesce(array_max(leaks.coverage), 0D)"
        ),
    )


def learned_rules(documents: DataFrame, data_dir: str) -> tuple[quality.Rule, ...]:
    """Learn a toxic-word rule from the ``labels`` table in ``data_dir``. Return no rules if the table is missing."""
    spark = documents.sparkSession
    if not Location(spark, f"{data_dir}/labels.parquet").exists():
        return ()
    toxic_words = quality.learn_toxic_words(documents, table(spark, data_dir, "labels"))
    # A learned list includes some false positives, so require one more hit than for a curated list.
    return (quality.word_list_rule("learned_insults", toxic_words, min_hits=3),)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a keep flag per document. Base rules use the metrics; the rest run in the cascade."""
    documents = _load_documents(spark, data_dir)
    rules = quality.EXTENDED_RULES + learned_rules(documents, data_dir)
    flagged_df = quality.with_measures(quality.flag_low_quality(documents, rules))
    return flagged_df.select(
        "doc_id",
        "measures.*",
        *aliased_columns(
            base_failed="measures.n_words < 50 OR 2 * measures.n_repeat_words > measures.n_words",
            kept="NOT base_failed AND rejected_by IS NULL",
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license mentions and labels per document. The score is the highest template containment, or 0."""
    return licenses.scan_licenses(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS BIGINT) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, returning each document with its removal counts."""
    return lines.remove_repeated_chunks(_load_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and representative (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.find_near_duplicate_groups(_load_documents(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back one record per page."""
    archive_dir = new_scratch_path(spark, "archives")
    archives = warc.write_archives(
        warc.chunk_pages(table(spark, data_dir, "pages")), archive_dir
    )
    register_for_cleanup(Location(spark, archive_dir))
    return warc.build_page_records(warc.read_chunks(archives))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 90% of the corpus. The other 10% is flagged ``held_out``."""
    documents = _load_documents(spark, data_dir)
    model = perplexity.train(documents.filter(f"NOT {_HELD_OUT}"))
    return perplexity.score(documents, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings, returning each document's counts and a digest of the remaining bytes."""
    return suffixes.remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *aliased_columns(
            n_spans="CAST(size(spans) AS BIGINT)", kept_sha256="sha2(kept, 256)"
        ),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings (k=16, 3 iterations), returning assignments, distances, inertias and centroid digests."""
    clustering = centroids.cluster(table(spark, data_dir, "embeddings"))
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.members.select(F.try_sum("distance")).scalar().alias("inertia"),
        *aliased_columns(
            centroid_sha256="sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256)"
        ),
    )
    return clustering.members.join(F.broadcast(clusters), "cluster").select(
        *clustering.members.columns, *clusters.columns[1:]
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Render each ``record``, parse it back, and summarize the turns and masked text per conversation.

    Each ``part`` is rendered and parsed independently. Only the digests need to collect all parts of a ``conv_id``.
    If any part has an unrecognized layout, all metrics for the conversation are null to avoid reporting partial results.
    """
    rendered_df = chat.render(
        chat.normalize_turns(records, keys=["conv_id", "part"])
    ).drop("turns")
    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"

    def build_digest_expr(text_expr: str) -> str:
        return f"sha2(array_join(sort_array(collect_list(struct(part, {text_expr} AS text))).text, ''), 256)"

    metrics = {
        "n_turns": "sum(size(turns))",
        "turns_sha256": build_digest_expr(transcript_expr),
        "loss_chars": "sum(length(loss_text))",
        "loss_sha256": build_digest_expr("loss_text"),
        "formatted_chars": "sum(length(formatted))",
        "layout": "min_by(layout, part)",
    }
    guarded_metrics = {
        name: only(metric, "bool_and(layout IS NOT NULL)")
        for name, metric in metrics.items()
    }
    return (
        chat.parse_rendered(rendered_df)
        .groupBy("conv_id")
        .agg(*aliased_columns(**guarded_metrics))
    )
