"""Deduplication of repeated line sequences using content-defined chunking.

A rolling hash over neighbouring line hashes is computed at every line break, and chunk boundaries are placed at its
local minima. Each boundary therefore depends only on nearby lines: a passage is chunked the same way wherever it
occurs, and inserting a line affects only the surrounding chunks. Lines are hashed once, and the search reads no text:

1. Fingerprint the chunks and mark all but the first occurrence of each fingerprint as duplicates.
2. Passages rarely align with chunk boundaries, so make an exact pass over the remaining lines and those bordering them.
   Fingerprint their *runs*, the shortest passages that start or end at each line. A passage is the union of its runs.
3. Fetch only the chunks and runs that share a fingerprint, compare them byte for byte, and keep the first occurrence.

All comparisons are aggregations with a map-side combine and emit only first occurrences. Chunks are never join keys,
so even one shared by a third of the corpus sends its reducer only one row per task. No Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import (
    aliased_columns,
    only,
    named_struct,
    with_pushdown_barrier,
)
from cuadre.llm.corpus import select_keyed_rows, select_keyed_texts, let, settle

_COUNT_COLUMNS = ("n_lines", "n_removed_lines", "n_removed_chunks")
_LINES = r"split(make_valid_utf8(text), '\n')"
_FINGERPRINTS = "posexplode(spans.fingerprint) AS (number, fingerprint)"
# Powers of two up to the number of lines, in descending order.
_BINARY_STEPS = (
    "transform(sequence(length(bin(size(hashes))) - 1, 0), k -> shiftleft(1, k))"
)


def remove_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, window: int = 2, min_chars: int = 32
) -> DataFrame:
    """Remove from ``text`` all lines of any passage that also occurs earlier in the corpus.

    A passage is ``min_lines`` or more complete lines with at least ``min_chars`` non-whitespace characters. Passages
    are ordered by ``doc_id`` and then by starting line, so the first occurrence of a line is always kept. Chunks
    average about twice ``min_lines`` lines, with boundaries chosen by a rolling hash over ``window`` lines.
    The columns ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks`` are added or overwritten; the last counts only
    chunks that duplicate an earlier chunk. All rows and other columns are preserved.

    Null and empty texts are unchanged and have no lines. Long texts are not truncated. A text becomes empty if all its
    lines are removed. Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text count
    as one document and get the same result. Invalid UTF-8 is replaced with U+FFFD. Empty input produces empty output.
    """
    cleaned = _deduplicate_lines(documents, min_lines, window, min_chars)
    input_columns = [
        name for name in documents.columns if name.lower() not in _COUNT_COLUMNS
    ]
    return cleaned.select(*map(_restore_column, input_columns), *_COUNT_COLUMNS)


def drop_repeated_chunks(
    documents: DataFrame,
    min_lines: int = 2,
    window: int = 2,
    min_chars: int = 32,
    min_words: int = 1,
    min_share: float = 0,
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_chunks`, but omit the counts and drop documents that become too short.

    A document is dropped if it retains fewer than ``min_words`` words or less than ``min_share`` of its bytes.
    Documents with no lines removed are always kept.
    """
    cleaned = _deduplicate_lines(documents, min_lines, window, min_chars)
    has_min_words = rf"kept RLIKE r'^(?:\s*+\S++){{{min_words}}}'"
    has_min_share = f"octet_length(kept) >= {min_share}D * n_bytes"
    retained = cleaned.filter(
        f"n_removed_lines = 0 OR {has_min_words} AND {has_min_share}"
    )
    return retained.select(*map(_restore_column, documents.columns))


def get_original_texts(documents: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and original ``text`` of each document that has had lines removed.

    An original matches a document if it has the same id and contains all the remaining lines. Null ids and ids shared
    by different documents never match. Changes are detected by hash, so only modified texts are compared.
    """
    keys_by_id = (
        select_keyed_texts(documents).filter("NOT key.unnamed").groupBy("key.doc_id")
    )
    current_keys = keys_by_id.agg(
        *aliased_columns(now="min(key)", is_unique="min(key) = max(key)")
    ).filter("is_unique")
    original_keys = (
        select_keyed_texts(originals)
        .filter("NOT key.unnamed")
        .select("key", "key.doc_id")
        .distinct()
    )
    changed_keys = settle(
        original_keys.join(current_keys, "doc_id")
        .filter("key <> now")
        .select("key", "now")
    )
    changed_texts = (
        select_keyed_texts(documents)
        .toDF("now", "rest")
        .join(changed_keys, "now")
        .dropDuplicates(["key"])
    )
    contains_all_lines = rf"size(array_except(split(rest, '\n'), {_LINES})) = 0"
    matched_originals = (
        select_keyed_texts(originals)
        .join(changed_texts, "key")
        .filter(contains_all_lines)
        .dropDuplicates(["key"])
    )
    return settle(matched_originals.select("key.doc_id", "text"))


def chunk_line_hashes(hashes: str, min_lines: int, window: int) -> str:
    """Return SQL that splits an array of line hashes into chunks, each with a starting ``line`` and ``n_lines``."""
    # Cyclic polynomial hash (buzhash): each earlier line's hash is rotated by one more bit.
    lagged_hashes = (f"coalesce(get(hashes, i - {lag}), 0L)" for lag in range(window))
    rolling_hash = " ^ ".join(
        f"(shiftleft({h}, {lag}) | shiftrightunsigned({h}, {64 - lag}))"
        for lag, h in enumerate(lagged_hashes)
    )
    is_local_min = " AND ".join(
        f"rolled[i] < rolled[i - {k}] AND rolled[i] <= rolled[i + {k}]"
        for k in range(1, min_lines)
    )
    is_boundary = f"IF(i BETWEEN {min_lines} AND size(hashes) - {min_lines}, {is_local_min}, i IN (0, size(hashes)))"
    return let(
        f"transform(slice(cuts, 2, size(cuts)), (next, k) -> {named_struct(line='cuts[k]', n_lines='next - cuts[k]')})",
        hashes=hashes,
        rolled=f"transform(hashes, (newest, i) -> {rolling_hash})",
        cuts=f"filter(sequence(0, size(hashes)), i -> {is_boundary})",
    )


def find_duplicate_spans(
    documents: DataFrame, min_lines: int = 2, window: int = 2, min_chars: int = 32
) -> DataFrame:
    """Return the ``chunks`` and ``runs`` with a duplicated fingerprint per ``key``, including first occurrences.

    Runs contained in a chunk that duplicates an earlier one are excluded. Documents without duplicate spans are omitted.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError(
            "A chunk has at least two lines, and the rolling hash covers 1 to 64."
        )
    line_metadata = select_keyed_texts(documents).selectExpr(
        "key", f"inline(array({_outline(min_lines, window, min_chars)}))"
    )
    chunked = _with_first_occurrences(
        settle(line_metadata.dropDuplicates(["key"])), _FINGERPRINTS
    )
    runs = _fingerprint_runs(
        _runs_outside_repeats(_spans_except("firsts"), min_lines, min_chars), min_lines
    )
    candidates = settle(
        chunked.select(
            "key", *aliased_columns(chunks=_spans_except("unshared"), runs=runs)
        )
    )
    candidates = _with_first_occurrences(
        candidates.withColumnRenamed("runs", "spans"), _FINGERPRINTS
    )
    duplicates = with_pushdown_barrier(
        candidates, "runs", _spans_except("unshared")
    ).filter("size(chunks) + size(runs) > 0")
    return settle(duplicates.select("key", "chunks", "runs"))


def _outline(min_lines: int, window: int, min_chars: int) -> str:
    """Return SQL for a text's line ``hashes``, character count prefix sums (``chars``) and removable chunk ``spans``."""
    capped_char_count = rf"IF(line RLIKE r'^(?:\s*+\S){{{min_chars}}}', {min_chars}L, length(regexp_replace(line, r'\s', '')))"
    prefix_sum_step = (
        "transform(sums, (own, i) -> own + coalesce(get(sums, i - step), 0L))"
    )
    is_removable = f"span.n_lines >= {min_lines} AND chars[span.line + span.n_lines] - chars[span.line] >= {min_chars}"
    fingerprint = f"xxhash64(transform({_span_line_indices('span')}, i -> hashes[i]))"
    span = named_struct(
        line="span.line", n_lines="span.n_lines", fingerprint=fingerprint
    )
    spans = f"transform(filter({chunk_line_hashes('hashes', min_lines, window)}, span -> {is_removable}), span -> {span})"
    return let(
        named_struct(hashes="hashes", chars="chars", spans=spans),
        lines=_LINES,
        hashes="transform(lines, line -> xxhash64(line))",
        chars=f"aggregate({_BINARY_STEPS}, array(0L) || transform(lines, line -> {capped_char_count}), (sums, step) -> {prefix_sum_step})",
    )


def _runs_outside_repeats(repeats: str, min_lines: int, min_chars: int) -> str:
    """Return SQL for the runs not contained in any duplicate chunk, as half-open ranges ``[line, next)``.

    A run inside a duplicate chunk is removed along with the chunk and can never be a first occurrence.
    """

    def binary_search(start: str, sign: str, predicate: str) -> str:
        next_position = f"far {sign} step"
        return f"aggregate(steps, {start}, (far, step) -> IF({predicate.format(next_position)}, {next_position}, far))"

    def find_run_endpoints(sign: str) -> str:
        last_below_min = binary_search(
            f"i {sign} {min_lines - 1}",
            sign,
            f"abs(get(chars, {{}}) - here) < {min_chars}",
        )
        return f"transform(chars, (here, i) -> {last_below_min} {sign} 1)"

    forward_runs = (
        f"transform(ends, (next, line) -> {named_struct(line='line', next='next')})"
    )
    backward_runs = f"transform({find_run_endpoints('-')}, (line, next) -> {named_struct(line='line', next='next')})"
    forward_runs = f"filter({forward_runs}, run -> run.next < size(chars))"
    backward_runs = f"filter({backward_runs}, run -> get(ends, run.line) <> run.next)"
    preceding_chunk_index = binary_search(
        "-1", "+", "get(repeats, {}).line <= run.line"
    )
    return let(
        f"filter({forward_runs} || {backward_runs}, run -> run.next > coalesce(get(repeat_ends, {preceding_chunk_index}), 0))",
        steps=_BINARY_STEPS,
        repeats=repeats,
        repeat_ends="transform(repeats, chunk -> chunk.line + chunk.n_lines)",
        ends=find_run_endpoints("+"),
    )


def _fingerprint_runs(runs: str, min_lines: int) -> str:
    """Return SQL that maps each run to a removable span, with a fingerprint of the entire run.

    The total size of the runs extending into a sequence of blank lines is quadratic in that sequence's length. To avoid
    this cost, fingerprints are built from hashes of power-of-two windows, and a run that only adds a blank line to a
    shorter run gets a span covering just that line.
    """
    next_level = "transform(levels[k], (own, i) -> xxhash64(own, get(levels[k], i + shiftleft(1, k))))"
    max_run_length = (
        "coalesce(array_max(transform(runs, run -> run.next - run.line)), 2)"
    )
    has_leading_blank = f"n > {min_lines} AND chars[run.line] = chars[run.line + 1]"
    has_trailing_blank = f"n > {min_lines} AND chars[run.next] = chars[run.next - 1]"
    span = named_struct(
        line=f"IF({has_trailing_blank}, run.next - 1, run.line)",
        n_lines=f"IF({has_leading_blank} OR {has_trailing_blank}, 1, n)",
        fingerprint="xxhash64(n, windows[k][run.line], windows[k][run.next - shiftleft(1, k)])",
    )
    return let(
        f"transform(runs, run -> {let(span, n='run.next - run.line', k='length(bin(n)) - 1')})",
        runs=runs,
        doublings=f"sequence(0, length(bin({max_run_length})) - 2)",
        windows=f"aggregate(doublings, array(hashes), (levels, k) -> levels || array({next_level}))",
    )


def _deduplicate_lines(
    documents: DataFrame, min_lines: int, window: int, min_chars: int
) -> DataFrame:
    """Return each input ``row`` with its deduplicated text (``kept``) and the count columns."""
    candidates = find_duplicate_spans(documents, min_lines, window, min_chars)
    candidates = candidates.select(
        "key", *aliased_columns(spans="chunks || runs", n_chunks="size(chunks)")
    )
    # Force a sort-merge join: duplicate spans compress so well that on-disk size underestimates the broadcast size.
    rows = (
        select_keyed_texts(documents)
        .repartition("key")
        .dropDuplicates(["key"])
        .join(candidates.hint("merge"), "key", "left")
    )
    span_contents = named_struct(
        number="k",
        fingerprint="span.fingerprint",
        content=_concat_lines(_span_line_indices("span")),
    )
    span_contents = only(
        let(f"transform(spans, (span, k) -> {span_contents})", lines=_LINES),
        "spans IS NOT NULL",
    )
    rows = _with_first_occurrences(rows, f"inline({span_contents})")

    result = named_struct(
        kept=_concat_lines("staying"),
        n_bytes="octet_length(text)",
        n_lines="IF(text = '', 0L, size(lines))",
        n_removed_lines="CAST(size(lines) - size(staying) AS BIGINT)",
        n_removed_chunks="CAST(size(filter(later, k -> k < n_chunks)) AS BIGINT)",
    )
    removed_indices = (
        f"flatten(transform(later, k -> {_span_line_indices('spans[k]')}))"
    )
    retained_indices = f"array_except(sequence(0, size(lines) - 1), {removed_indices})"
    result = let(
        result,
        lines=_LINES,
        later=_span_indices_except("firsts"),
        staying=retained_indices,
    )
    cleaned = with_pushdown_barrier(rows, "result", result).select("key", "result.*")
    # Join the other columns last so that both passes over the texts reuse the same shuffle.
    return (
        select_keyed_rows(documents)
        .withColumn("has_text", F.col("row.text").isNotNull())
        .join(cleaned, "key")
    )


def _with_first_occurrences(rows: DataFrame, compared: str) -> DataFrame:
    """Add the indices of spans that are first occurrences (``firsts``) and of spans that are unique (``unshared``).

    ``compared`` is a SQL generator expression that yields each span's index (``number``) and the fields to compare.
    """
    occurrences = rows.selectExpr("key", compared)
    grouped = occurrences.groupBy(*occurrences.drop("key", "number").columns)
    first_occurrences = grouped.agg(
        *aliased_columns(first="min(struct(key, number))", n="count(*)")
    ).select("first.*", "n")
    index_aggs = aliased_columns(
        firsts="collect_list(number)",
        unshared=f"collect_list({only('number', 'n = 1')})",
    )
    return rows.join(
        first_occurrences.repartition("key").groupBy("key").agg(*index_aggs),
        "key",
        "left",
    )


def _span_indices_except(excluded_indices: str) -> str:
    return f"array_except(coalesce(transform(spans, (span, k) -> k), array()), coalesce({excluded_indices}, array()))"


def _spans_except(excluded_indices: str) -> str:
    return f"transform({_span_indices_except(excluded_indices)}, k -> spans[k])"


def _span_line_indices(span: str) -> str:
    return f"sequence({span}.line, {span}.line + {span}.n_lines - 1)"


def _concat_lines(line_indices: str) -> str:
    return rf"concat_ws('\n', transform({line_indices}, i -> lines[i]))"


def _restore_column(name: str) -> Column:
    return (
        F.expr("IF(has_text, kept, NULL)")
        if name.lower() == "text"
        else F.col("row")[name]
    ).alias(name)
