"""Near-duplicate document clustering using an exact Jaccard similarity join with adaptive prefix filtering.

Shingles are sorted by ascending document frequency. If two sets overlap in at least ``a`` shingles, their first
``size - a + m`` shingles have at least ``m`` in common (Wang, Li and Feng, 2012). A larger ``m`` gives longer prefixes
but fewer false positives, so each document uses the ``m`` with the lowest estimated cost. A pair is verified only if
the number of shingles its prefixes share reaches the smaller ``m`` of the two.

Identical sets are deduplicated into one node. All pairs in a group are generated only when listing or counting edges.
Otherwise, while the posting lists would still produce many pairs, each entry is compared only with its list's leader
and the connected groups are merged. The exact join then runs on all posting lists, but only across groups, because an
edge within a group cannot change the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import exprs, aliased_columns
from cuadre.llm.corpus import (
    document_key,
    select_keyed_rows,
    select_keyed_texts,
    settle,
    select_texts,
)
from cuadre.llm.shards import SHARD_BYTES, Shards
from cuadre.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    change_mask,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pair_hash,
    window_hashes,
)
from cuadre.operators.components import connected_components_by_contraction
from cuadre.operators.skew import join_null_safe

_MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to joining one posting list entry.
_VERIFY_COST = 0.1
# Near duplicates share dozens of posting lists, so the first merge pass samples only one in every N lists.
_SAMPLED_LISTS = 8
# Number of salts used to spread duplicates of one text across join keys.
_NUM_SALTS = 256
_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, "
    "n_private long, matches long, n_probes int, shared array<long>"
)


@dataclass(frozen=True)
class _Threshold:
    """SQL filters for the Jaccard threshold ``above / below``, using integer arithmetic."""

    above: int
    below: int

    @classmethod
    def of(cls, threshold: float) -> _Threshold:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold lies in (0, 1].")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap required between two sets of the given sizes."""
        divisor = self.above + self.below
        return (
            f"(({self.above} * ({size} + {other_size}) + {divisor - 1}) DIV {divisor})"
        )

    def leaves_room(self, entry: str, other_size: str) -> str:
        """Return SQL for the positional filter on an entry, against any set of at least ``other_size`` shingles."""
        return f"{entry}.size - {entry}.position + {entry}.matches > {self.overlap(f'{entry}.size', other_size)}"

    def allows(self, left: str, right: str) -> str:
        """Return SQL for the length and positional filters on two entries of a posting list."""
        overlap = self.overlap(f"{left}.size", f"{right}.size")
        matches = f"least({left}.matches, {right}.matches)"
        remaining = (
            f"least({left}.size - {left}.position, {right}.size - {right}.position)"
        )
        return f"least({left}.size, {right}.size) >= {overlap} AND {remaining} + {matches} > {overlap}"


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``representative_id``.
    The representative is the smallest id with an identical shingle set, as used by :func:`find_similar_pairs`.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set contains the 64-bit hashes of its distinct
    ``width``-word shingles; a shorter text is a single shingle. Two documents share an edge when their Jaccard
    similarity is at least ``threshold``. Each group is a connected component, identified by its smallest id.

    Null texts and texts without words have an empty set and no edges. Long texts are not truncated. Every row counts
    as a document, including null and duplicate rows, and a group's id is null only if all its members' ids are. Other
    columns are ignored. Empty input produces empty output.
    """
    return _assign_groups(documents, width, threshold, shard_bytes).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "group_size",
        "equal.doc_id AS representative_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    former: DataFrame | None = None,
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each group found by :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated even if they contain no words.

    Cleaning can remove the very content that made a document a duplicate. To handle this, pass the ``doc_id`` and
    previous ``text`` of the modified documents as ``former``. These texts are included in the same join, and a document
    is also dropped if one of its previous versions is grouped with a smaller id.
    """
    if former is None:
        retained_keys = (
            _assign_groups(documents, width, threshold, shard_bytes)
            .filter("key = first")
            .select("key")
        )
    else:
        grouped = _assign_groups(
            select_texts(documents).union(select_texts(former)),
            width,
            threshold,
            shard_bytes,
        )
        retained_keys = _select_keys_across_versions(
            settle(grouped.select("key", "first")), documents, former
        )
    return (
        select_keyed_rows(documents)
        .join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges of the similarity graph that defines the groups of :func:`find_near_duplicate_groups`.

    Documents with identical sets are represented by their smallest id. The first DataFrame has one row per similar
    pair of representatives: ``doc_id``, a later ``other_id`` and their ``similarity``. The second has each input row's
    ``representative_id`` and ``n_links``, counting duplicates. A fully connected group has quadratically many edges.
    """
    limit = _Threshold.of(threshold)
    rows, shingle_sets = _deduplicate_sets(documents, width, limit, shard_bytes)
    edges = _find_all_edges(shingle_sets, limit)
    similarity = "common / (n_shingles + other.n_shingles - common) AS similarity"
    pairs = (
        _join_edge_endpoints(shingle_sets, edges)
        .join(shingle_sets, "node")
        .filter("key < other.key")
    )
    members = _salted_join_on_digest(
        rows, _count_edges(shingle_sets, edges), first="key", n_links="0L"
    )
    return (
        pairs.selectExpr("key.doc_id", "other.key.doc_id AS other_id", similarity),
        members.selectExpr(
            "key.doc_id", "first.doc_id AS representative_id", "n_links"
        ),
    )


def _find_all_edges(shingle_sets: DataFrame, limit: _Threshold) -> DataFrame:
    entries = _explode_prefixes(
        shingle_sets.withColumn("component", F.col("node")), limit
    ).withColumn("main", F.lit(-1))
    return settle(
        _verify_candidates(_generate_candidate_pairs(entries, limit), shingle_sets)
    )


def _join_edge_endpoints(shingle_sets: DataFrame, edges: DataFrame) -> DataFrame:
    directed_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", "common"
    )
    return directed_edges.join(
        shingle_sets.selectExpr(
            "node AS neighbour", "struct(key, rows, n_shingles) AS other"
        ),
        "neighbour",
    )


def _count_edges(shingle_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``first`` key and the per-row edge count ``n_links`` for each ``digest``."""
    neighbour_counts = (
        _join_edge_endpoints(shingle_sets, edges)
        .groupBy("node")
        .agg(*aliased_columns(partners="sum(other.rows)"))
    )
    output_columns = aliased_columns(
        first="key", n_links="rows - 1 + coalesce(partners, 0)"
    )
    return shingle_sets.join(neighbour_counts, "node", "left").select(
        "digest", *output_columns
    )


def _assign_groups(
    documents: DataFrame, width: int, threshold: float, shard_bytes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, joined with the :func:`_summarize_groups` columns for its set."""
    limit = _Threshold.of(threshold)
    rows, shingle_sets = _deduplicate_sets(documents, width, limit, shard_bytes)
    return _salted_join_on_digest(
        rows,
        _summarize_groups(
            shingle_sets, _find_similarity_components(shingle_sets, limit)
        ),
        equal="key",
        first="key",
        group_size="1L",
    )


def _select_keys_across_versions(
    grouped: DataFrame, documents: DataFrame, former: DataFrame
) -> DataFrame:
    """Select the first current ``key`` with each group's smallest id.

    Ids with a previous version that is grouped with a smaller id are excluded.
    """
    current_keys, previous_keys = (
        select_keyed_texts(df).select("key").distinct() for df in (documents, former)
    )
    duplicate_ids = (
        grouped.filter("key.doc_id > first.doc_id")
        .join(previous_keys, "key", "left_semi")
        .select("key.doc_id")
    )
    min_id_rows = (
        grouped.filter("key.doc_id <=> first.doc_id")
        .distinct()
        .join(current_keys, "key", "left_semi")
    )
    first_keys = (
        min_id_rows.groupBy("first")
        .agg(*aliased_columns(key="min(key)"))
        .select("key", "key.doc_id")
    )
    retained_keys = first_keys.filter("doc_id IS NOT NULL").join(
        duplicate_ids.distinct(), "doc_id", "left_anti"
    )
    return retained_keys.unionByName(first_keys.filter("doc_id IS NULL")).select("key")


def _summarize_groups(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return, for each ``digest``, its smallest key as ``equal`` and its group's ``first`` key and ``group_size``."""
    members = _with_component(
        shingle_sets.select("node", "digest", "key", "rows"), components
    )
    groups = members.groupBy("component").agg(
        *aliased_columns(first="min(key)", group_size="sum(rows)")
    )
    return join_null_safe(members, groups, ["component"], "inner").selectExpr(
        "digest", "key AS equal", "first", "group_size"
    )


def _salted_join_on_digest(
    rows: DataFrame, set_attributes: DataFrame, **alone: str
) -> DataFrame:
    """Join each row to its set's attributes, using the default expressions in ``alone`` for rows without a digest.

    The join key is salted, and each set's attributes are replicated only for the salts that its rows use.
    """
    salted = rows.filter("digest IS NOT NULL").withColumn(
        "salt", F.expr(f"pmod(hash(key), {_NUM_SALTS})")
    )
    replicated = (
        salted.select("digest", "salt").distinct().join(set_attributes, "digest")
    )
    joined = salted.join(replicated, ["digest", "salt"]).drop("salt")
    return joined.unionByName(rows.filter("digest IS NULL").withColumns(exprs(**alone)))


def _deduplicate_sets(
    documents: DataFrame, width: int, limit: _Threshold, shard_bytes: int
) -> tuple[DataFrame, ...]:
    """Return each row's ``key``, ``n_shingles`` and ``digest``, and one ``node`` per digest with its prefix."""
    if width < 1:
        raise ValueError("A shingle has at least one word.")
    shards = Shards.of(documents, shard_bytes)
    frequencies = shards.totals(partial(_count_shingles, width=width))
    build_profiles = partial(
        _build_profiles, width=width, above=limit.above, below=limit.below
    )
    profiles = settle(shards.apply_with(frequencies, build_profiles, _PROFILE_SCHEMA))
    profiles = profiles.withColumn("key", F.expr(document_key("text_hash")))

    set_aggs = {
        name: f"first({name})"
        for name in ("n_shingles", "n_private", "matches", "n_probes", "shared")
    }
    shingle_sets = (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_columns(key="min(key)", rows="count(*)", **set_aggs))
    )
    shingle_sets = shingle_sets.withColumns(
        exprs(node="monotonically_increasing_id()", prefix="slice(shared, 1, n_probes)")
    )
    return profiles.select("key", "n_shingles", "digest"), settle(shingle_sets)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as parallel arrays, sorted by shingle hash."""
    words = TokenizedTexts.of(texts, LOWER_CASE)
    hashes = words.hashes()
    starts = np.flatnonzero(words.window_starts(width))
    shingles = [window_hashes(hashes, width)[starts]]
    text_ids = [offsets_to_segment_ids(words.offsets)[starts]]
    for size in range(1, width):
        short_text_ids = np.flatnonzero(np.diff(words.offsets) == size)
        text_hashes = np.full(len(short_text_ids), size, np.uint64)
        for k in range(size):
            text_hashes = pair_hash(
                text_hashes, hashes[words.offsets[short_text_ids] + k]
            )
        shingles.append(text_hashes)
        text_ids.append(short_text_ids)
    shingles = np.concatenate(shingles)
    text_ids = np.concatenate(text_ids)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = text_ids[order]
    distinct_mask = change_mask(shingles, text_ids)
    return shingles[distinct_mask], text_ids[distinct_mask]


def _count_shingles(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _ = _build_shingle_sets(rows["text"], width)
    starts = np.flatnonzero(change_mask(shingles))
    return shingles[starts], np.diff(starts, append=len(shingles))


def _build_profiles(
    rows: pa.RecordBatch, frequencies: np.ndarray, width: int, above: int, below: int
) -> pa.Table:
    """Sort each document's shingles by document frequency and choose its prefix length.

    *Private* shingles occur in only one document. They sort first and can never match, so they are only counted. A
    document with too many of them cannot reach the threshold, so it gets no shingles and a null ``digest``.
    """
    shingles, text_ids = _build_shingle_sets(rows["text"], width)
    doc_freq = frequencies[np.cumsum(change_mask(shingles)) - 1]
    size = np.bincount(text_ids, minlength=len(rows))
    n_private = np.bincount(text_ids[doc_freq == 1], minlength=len(rows))
    min_overlap = -(-size * above // below)
    can_match = (size > 0) & (size - n_private >= min_overlap)

    shared_indices = np.flatnonzero((doc_freq > 1) & can_match[text_ids])
    shared_indices = shared_indices[
        np.lexsort((doc_freq[shared_indices], text_ids[shared_indices]))
    ]
    shared = shingles[shared_indices].view(np.int64)
    offsets = sizes_to_offsets((size - n_private) * can_match)

    # Against sets of the same size, a prefix joins one entry per occurrence of its shingles in other documents, and at
    # most one in `matches` of those is a candidate. Prefixes therefore extend over rare shingles, but not frequent ones.
    matches = np.minimum(
        np.arange(1, _MAX_MATCHES + 1), np.maximum(min_overlap, 1)[:, None]
    )
    n_probes = ((size - min_overlap - n_private)[:, None] + matches) * can_match[
        :, None
    ]
    same_size_overlap = -(-2 * size * above // (above + below))
    n_indexed = np.maximum(n_probes - (same_size_overlap - min_overlap)[:, None], 0)
    cumulative_entries = sizes_to_offsets(doc_freq[shared_indices] - 1)
    n_entries = (
        cumulative_entries[offsets[:-1, None] + n_indexed]
        - cumulative_entries[offsets[:-1, None]]
    )
    min_cost_index = np.arange(len(rows)), np.argmin(
        n_entries * (1 + _VERIFY_COST * size[:, None] / matches), axis=1
    )

    digests = [None] * len(rows)
    private_sums = np.zeros(len(rows), np.uint64)
    np.add.at(private_sums, text_ids, shingles * (doc_freq == 1))
    for i in np.flatnonzero(can_match):
        digests[i] = xxhash.xxh3_128_digest(
            shared[offsets[i] : offsets[i + 1]], seed=int(private_sums[i])
        )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "n_shingles": size,
            "digest": pa.array(digests, pa.binary()),
            "n_private": n_private,
            "matches": matches[min_cost_index],
            "n_probes": n_probes[min_cost_index].astype(np.int32),
            "shared": to_list_array(shared, offsets),
        }
    )


def _find_similarity_components(
    shingle_sets: DataFrame, limit: _Threshold
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    sampled_entries = _explode_prefixes(
        shingle_sets.withColumn("component", F.col("node")), limit
    ).filter(f"token % {_SAMPLED_LISTS} = 0")
    edges = settle(
        _verify_candidates(
            _generate_leader_pairs(
                sampled_entries.join(
                    settle(_summarize_posting_lists(sampled_entries)), "token"
                ),
                limit,
            ),
            shingle_sets,
        )
    )
    components = _compute_connected_components(edges)
    prev_n_pairs = float("inf")
    while True:
        entries = _explode_prefixes(_with_component(shingle_sets, components), limit)
        posting_stats = settle(_summarize_posting_lists(entries))
        n_pairs, n_entries = posting_stats.selectExpr(
            "coalesce(sum(pairs), 0)", "coalesce(sum(entries), 0)"
        ).first()
        if n_pairs == 0:
            return components
        postings = settle(
            entries.join(posting_stats, "token").filter(
                limit.leaves_room("entry", "smallest")
            )
        )
        shingle_sets = settle(
            shingle_sets.join(
                postings.select("entry.node").distinct(), "node", "left_semi"
            )
        )
        # Compare against leaders as long as each pass halves the pair count, then finish with the exact join.
        use_exact_join = n_pairs <= 2 * n_entries or n_pairs > prev_n_pairs / 2
        new_edges = settle(
            _verify_candidates(
                (
                    _generate_candidate_pairs(postings, limit)
                    if use_exact_join
                    else _generate_leader_pairs(postings, limit)
                ),
                shingle_sets,
            )
        )
        if not new_edges.isEmpty():
            edges = edges.unionByName(new_edges)
            components = _compute_connected_components(edges)
        if use_exact_join:
            return components
        prev_n_pairs = n_pairs


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    return settle(connected_components_by_contraction(edges))


def _with_component(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    return shingle_sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _explode_prefixes(shingle_sets: DataFrame, limit: _Threshold) -> DataFrame:
    """Return one row per prefix shingle. The smaller set of a pair needs only the shingles flagged as ``indexed``."""
    entry = "struct(position / n_shingles AS depth, n_private, node, n_shingles AS size, position, matches)"
    is_indexed = (
        f"position < n_shingles - {limit.overlap('n_shingles', 'n_shingles')} + matches"
    )
    return (
        shingle_sets.selectExpr("*", "posexplode(prefix) AS (probe, token)")
        .withColumn("position", F.expr("n_private + probe"))
        .select("token", "component", *aliased_columns(entry=entry, indexed=is_indexed))
    )


def _summarize_posting_lists(entries: DataFrame) -> DataFrame:
    """Return the ``main`` group, ``leader`` and number of ``pairs`` for each posting list spanning multiple groups.

    The main group is the one with the most entries. Its leader is the entry with the smallest fraction of rarer
    shingles, and hence the least unique text. ``smallest`` is the minimum set size in the list.
    """
    component_stats = entries.groupBy("token", "component")
    component_stats = component_stats.agg(
        *aliased_columns(
            n="count(*)",
            n_indexed="count_if(indexed)",
            leader="min(entry)",
            size="min(entry.size)",
        )
    )
    top_component = "min(struct(-n AS rank, leader, component, n, n_indexed))"
    token_aggs = aliased_columns(
        top=top_component,
        entries="sum(n)",
        all_indexed="sum(n_indexed)",
        smallest="min(size)",
    )
    n_pairs = "1D * (all_indexed - top.n_indexed) * entries + 1D * top.n_indexed * (entries - top.n)"
    return (
        component_stats.groupBy("token")
        .agg(*token_aggs)
        .select(
            "token",
            "entries",
            "smallest",
            "top.leader",
            *aliased_columns(main="top.component", pairs=n_pairs),
        )
        .filter("pairs > 0")
    )


def _generate_leader_pairs(postings: DataFrame, limit: _Threshold) -> DataFrame:
    """Pair each set with the leaders it co-occurs with often enough, always including its most frequent leader.

    A set may lead only some of the posting lists that the pair shares, so a low count does not rule out a match.
    """
    cooccurrences = postings.filter("component <> main").selectExpr(
        "leader AS one", "entry AS other"
    )
    is_best = (
        "row_number() OVER (PARTITION BY neighbour ORDER BY meetings DESC, node) = 1"
    )
    return (
        _counted(cooccurrences, limit)
        .withColumn("is_best", F.expr(is_best))
        .filter("meetings >= matches OR is_best")
    )


def _generate_candidate_pairs(postings: DataFrame, limit: _Threshold) -> DataFrame:
    """Return all cross-group pairs with enough prefix matches. The join skips pairs within a list's main group."""
    smaller = postings.filter("indexed").selectExpr(
        "token", "component = main AS in_main", "component", "entry AS one"
    )
    in_main_expr = (
        "explode(IF(component = main, array(false), array(false, true))) AS in_main"
    )
    larger = postings.selectExpr(
        "token", in_main_expr, "component AS other_component", "entry AS other"
    )
    is_ordered = (
        "one.size < other.size OR one.size = other.size AND one.node < other.node"
    )
    cooccurrences = smaller.join(larger, ["token", "in_main"]).filter(
        f"component <> other_component AND ({is_ordered})"
    )
    return _counted(cooccurrences, limit).filter("meetings >= matches")


def _counted(meetings: DataFrame, limit: _Threshold) -> DataFrame:
    """Count each pair's co-occurrences that pass the length and positional filters, as ``meetings``.

    Also return the required number of prefix ``matches`` and the minimum overlap, ``needed``.
    """
    return (
        meetings.filter(limit.allows("one", "other"))
        .groupBy(
            *aliased_columns(
                node="one.node",
                neighbour="other.node",
                needed=limit.overlap("one.size", "other.size"),
            )
        )
        .agg(
            *aliased_columns(
                meetings="count(*)", matches="min(least(one.matches, other.matches))"
            )
        )
    )


def _verify_candidates(candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the candidate pairs whose full sets meet the threshold, with their intersection size as ``common``."""
    return (
        candidates.join(
            shingle_sets.selectExpr("node AS neighbour", "shared AS other_shared"),
            "neighbour",
        )
        .join(shingle_sets.select("node", "shared"), "node")
        .withColumn("common", F.size(F.array_intersect("shared", "other_shared")))
        .filter("common >= needed")
        .select("node", "neighbour", "common")
    )
