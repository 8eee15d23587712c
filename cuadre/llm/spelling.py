"""Group rare spelling variants under frequent words at edit distance 1, using PartEnum signatures.

A word's multiset of letters is encoded as a binary vector, with one dimension for the first ``a``, one for the second
``a`` and so on. One edit flips at most two bits. PartEnum (Arasu, Ganti and Kaushik, 2006) partitions the dimensions
and enumerates all ways to omit two parts; each resulting projection of a vector is a *signature*. Vectors within
Hamming distance 2 share a signature, so an equi-join finds every such pair. Oversized signature buckets are
partitioned and enumerated recursively, with no loss of recall.

Anagrams share a vector and are never paired with each other. A pair of vectors determines which letter to delete or
substitute, so a candidate pair is verified by applying that edit to each word of one vector and looking up the result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import array, exprs, aliased_columns, with_pushdown_barrier
from cuadre.llm.corpus import settle, ensure_parallelism, select_texts
from cuadre.llm.words import (
    change_mask,
    flat,
    sizes_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)
from cuadre.operators.skew import join_null_safe

Batches = Iterator[pa.RecordBatch]

# ASCII and Latin-1 letters, as the body of a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MAX_BUCKET = 128

_NUM_PARTS = 6
# A dimension id stores a letter's code point in the low bits and its occurrence number in the high bits.
_LETTER_BITS = 21
_HASH_BASE = 0x9E3779B97F4A7C15


def extract_letter_runs(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing only A-Z.

    Null texts yield no runs, long texts are not truncated, and duplicate rows are kept. Other columns are ignored.
    """
    runs_expr = f"explode(regexp_extract_all(text, r'[{letters}]{{{max(min_length, 1)},}}+', 0)) AS run"
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_expr = (
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return (
        ensure_parallelism(select_texts(documents))
        .selectExpr("doc_id", runs_expr)
        .selectExpr("doc_id", word_expr)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Count each ``word``, and group variants among those with at least ``min_length`` letters and ``min_count`` rows.

    Two words are *neighbours* if they differ by one code point insertion, deletion or substitution. Each word gets its
    count ``n``, its neighbour count ``n_near``, and a preferred spelling ``form`` with count ``form_n``. The form is
    the most frequent neighbour (the smallest on ties) if it is at least ``dominance`` times as frequent, else null.
    Following forms transitively gives the ``root``, which identifies the group; a word without a form is its own root.

    Null words are ignored, long words are compared in full, and duplicate rows are all counted. Other columns are
    ignored, and empty input gives empty output. ``max_bucket`` caps the number of vectors joined on one signature and
    does not affect the result.
    """
    if dominance <= 1 or max_bucket < 4:
        raise ValueError(
            "A form is more frequent than its variants, and a bucket holds at least four vectors."
        )
    counts = (
        occurrences.filter(f"length(word) >= {max(min_length, 1)}")
        .groupBy("word")
        .agg(*aliased_columns(n="count(*)"))
    )
    words = settle(_index_words(counts.filter(f"n >= {min_count}")))
    vectors = settle(_build_letter_vectors(words))
    near_pairs = _find_near_word_pairs(
        words, _derive_edits(_find_candidate_vectors(vectors, max_bucket), vectors)
    )

    edges = near_pairs.selectExpr(
        "stack(2, id, other_n, other, other_id, n, word) AS (id, n, word)"
    )
    neighbours = edges.groupBy("id").agg(
        *aliased_columns(n_near="count(*)", best="min(struct(-n AS rank, word))")
    )
    word_forms = words.join(neighbours, "id", "left").select(
        "word",
        "n",
        *aliased_columns(
            n_near="coalesce(n_near, 0)",
            form_n=f"IF(-best.rank >= {dominance} * n, -best.rank, NULL)",
            form="nvl2(form_n, best.word, NULL)",
        ),
    )
    return _with_roots(settle(word_forms), dominance).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _index_words(counts: DataFrame) -> DataFrame:
    """Add each word's ``id``, sorted ``letters`` and hash fingerprint (``print``)."""

    @F.arrow_udf("long")
    def word_hash(words: pa.Array) -> pa.Array:
        _, offsets, _, prefix_sums = _compute_polynomial_hashes(words)
        return pa.array(np.diff(prefix_sums[offsets]).view(np.int64))

    index_columns = exprs(
        id="monotonically_increasing_id()",
        letters="array_join(sort_array(split(word, '')), '')",
    )
    return counts.withColumns(index_columns).withColumn("print", word_hash("word"))


def _build_letter_vectors(words: DataFrame) -> DataFrame:
    """Return each distinct ``vector`` with its ``letters``, its set ``bits`` and a 64-bit XOR ``sketch`` of them."""
    occurrences_expr = (
        "sequence(1L, length(letters) - length(replace(letters, letter)))"
    )
    dimensions_expr = f"transform({occurrences_expr}, k -> shiftleft(k, {_LETTER_BITS}) + ascii(letter))"
    bits_expr = f"flatten(transform(array_distinct(split(letters, '')), letter -> {dimensions_expr}))"
    sketch_expr = "aggregate(bits, 0L, (folded, bit) -> folded ^ shiftleft(1L, pmod(hash(bit), 64)))"
    vectors = with_pushdown_barrier(
        words.select("letters").distinct(), "bits", bits_expr
    )
    return vectors.withColumns(
        exprs(vector="monotonically_increasing_id()", sketch=sketch_expr)
    )


def _refine_signatures(vectors: DataFrame, level: int) -> DataFrame:
    """Partition the dimensions with ``level`` as the seed, and extend each ``signature`` once per choice of parts."""
    part_hash_expr = f"xxhash64(part, filter(bits, bit -> pmod(xxhash64(bit, {level}), {_NUM_PARTS}) = part))"
    part_hashes = with_pushdown_barrier(
        vectors,
        "parts",
        f"transform(sequence(0, {_NUM_PARTS - 1}), part -> {part_hash_expr})",
    )
    part_subsets = (
        ", ".join(f"parts[{i}]" for i in subset)
        for subset in combinations(range(_NUM_PARTS), _NUM_PARTS - 2)
    )
    signatures_expr = array(f"xxhash64(signature, {parts})" for parts in part_subsets)
    return part_hashes.selectExpr(
        "vector",
        "sketch",
        "size(bits) AS size",
        f"explode({signatures_expr}) AS signature",
    )


def _signatures(vectors: DataFrame, max_bucket: int) -> Iterator[DataFrame]:
    """Yield the signatures shared by 2 to ``max_bucket`` vectors at each level, refining oversized buckets further."""
    pending_df = ensure_parallelism(vectors).withColumn("signature", F.lit(0))
    for level in count():
        signatures = settle(_refine_signatures(pending_df, level))
        bucket_sizes = (
            signatures.groupBy("signature")
            .agg(*aliased_columns(members="count(*)"))
            .filter("members > 1")
        )
        shared_df = settle(
            join_null_safe(signatures, bucket_sizes, ["signature"], "inner")
        )
        yield shared_df.filter(f"members <= {max_bucket}")
        oversized_df = shared_df.filter(f"members > {max_bucket}")
        if oversized_df.isEmpty():
            return
        pending_df = oversized_df.select("vector", "signature").join(vectors, "vector")


def _find_candidate_vectors(vectors: DataFrame, max_bucket: int) -> DataFrame:
    """Self-join on signature to find candidate (``vector``, ``other``) pairs, where ``other`` is no larger."""
    signatures = reduce(DataFrame.union, _signatures(vectors, max_bucket))
    other_signatures = signatures.selectExpr(
        "signature", "vector AS other", "size AS other_size", "sketch AS other_sketch"
    )
    pairs = signatures.join(other_signatures, "signature").filter(
        "size = other_size + 1 OR size = other_size AND vector < other"
    )
    return (
        pairs.filter("bit_count(sketch ^ other_sketch) <= 2")
        .select("vector", "other")
        .distinct()
    )


def _derive_edits(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per ``letters``, list the ``removed`` and ``added`` (-1 if none) code points that give a vector within two bits.

    List lengths are bounded by the square of the alphabet size.
    """
    pairs = candidates.join(
        vectors.selectExpr("vector AS other", "bits AS other_bits"), "other"
    )
    diff_columns = exprs(
        lost="array_except(bits, other_bits)", gained="array_except(other_bits, bits)"
    )
    single_edit_pairs = (
        pairs.join(vectors, "vector").withColumns(diff_columns).filter("size(lost) = 1")
    )
    edit_expr = f"struct(lost[0] % {2**_LETTER_BITS} AS removed, nvl(get(gained, 0) % {2**_LETTER_BITS}, -1) AS added)"
    edits = single_edit_pairs.groupBy("letters").agg(
        *aliased_columns(edits=f"collect_list({edit_expr})")
    )
    return edits.select("letters", "edits.removed", "edits.added")


def _find_near_word_pairs(words: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once. Edited words are joined by hash, then matches are verified exactly."""
    word_edits = join_null_safe(
        words.select("id", "word", "letters"), edits, ["letters"], "inner"
    ).drop("letters")
    edited_hashes = word_edits.mapInArrow(
        _hash_edited_words, "id long, place int, added int, print long"
    )
    matches = edited_hashes.join(
        words.selectExpr("print", "id AS other_id", "word AS other", "n AS other_n"),
        "print",
    )
    replacement_expr = "IF(added < 0, '', substring(other, place, 1))"
    is_exact_match = f"overlay(word, {replacement_expr}, place, 1) = other AND added IN (-1, ascii({replacement_expr}))"
    return matches.join(words.select("id", "word", "n"), "id").filter(is_exact_match)


def _compute_polynomial_hashes(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the code points, word offsets, per-position powers of the hash base, and prefix sums of the hash terms."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(words)[0].decode().encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    positions = np.arange(len(code_points)) - offsets[offsets_to_segment_ids(offsets)]
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, _HASH_BASE, np.uint64))[
        positions
    ]
    return (
        code_points,
        offsets,
        powers,
        np.append(np.uint64(0), np.cumsum(code_points.view(np.uint64) * powers)),
    )


def _hash_edited_words(batches: Batches) -> Batches:
    """Hash each word with each of its edits applied at every valid position (``place``), in constant time per hash."""
    for batch in batches:
        code_points, offsets, powers, prefix_sums = _compute_polynomial_hashes(
            batch["word"]
        )
        (removed, edit_offsets), (added, _) = flat(batch["removed"]), flat(
            batch["added"]
        )
        keys, lookup_keys = (
            offsets_to_segment_ids(offsets) << _LETTER_BITS | code_points,
            offsets_to_segment_ids(edit_offsets) << _LETTER_BITS | removed,
        )
        order = np.argsort(keys)
        match_starts, match_ends = (
            np.searchsorted(keys[order], lookup_keys, side)
            for side in ("left", "right")
        )
        match_offsets = sizes_to_offsets(match_ends - match_starts)
        edit_idx = offsets_to_segment_ids(match_offsets)
        positions = order[
            match_starts[edit_idx] + np.arange(len(edit_idx)) - match_offsets[edit_idx]
        ]
        # Deleting either of two identical adjacent letters gives the same word.
        is_distinct = (added[edit_idx] >= 0) | change_mask(keys)[positions]
        positions = positions[is_distinct]
        replacements = added[edit_idx[is_distinct]]
        word_idx = keys[positions] >> _LETTER_BITS
        prefix_hash = prefix_sums[positions] - prefix_sums[offsets[word_idx]]
        suffix_hash = prefix_sums[offsets[word_idx + 1]] - prefix_sums[positions + 1]
        edited_suffix_hash = np.where(
            replacements < 0,
            suffix_hash * np.uint64(pow(_HASH_BASE, -1, 2**64)),
            suffix_hash + replacements.view(np.uint64) * powers[positions],
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(word_idx),
                "place": (positions - offsets[word_idx] + 1).astype(np.int32),
                "added": replacements.astype(np.int32),
                "print": (prefix_hash + edited_suffix_hash).view(np.int64),
            }
        )


def _with_roots(words: DataFrame, dominance: int) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so their range bounds its length."""
    links = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    max_depth = math.log(
        words.selectExpr("coalesce(max(form_n) / min(n), 1)").first()[0], dominance
    )
    for _ in range(int(max_depth).bit_length()):
        two_hop_links = join_null_safe(
            links, links.selectExpr("word AS root", "root AS beyond"), ["root"]
        )
        links = settle(
            two_hop_links.selectExpr("word", "coalesce(beyond, root) AS root")
        )
    return words.join(links, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
