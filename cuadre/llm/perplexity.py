"""Score texts with a class-based bigram language model (Brown et al., 1992).

``P(word | previous) = P(class | previous class) * P(word | class)``. Exchange clustering moves each word to the class
that most increases the class bigram likelihood. It is initialised by quickly clustering the frequent words, with all
rare words in one class; later sweeps reassign every word from its own contexts, using the same criterion. Unknown
words belong to the initial rare-word class, and the end-of-text token has its own class. Per-word counts use additive
smoothing, and transitions are smoothed towards the class unigram distribution.

Counts and classes cover all training text and are stored in a Spark table. Only the most frequent words (the head)
are broadcast, up to a configurable limit. The others (the tail) are looked up with a join, where adaptive query
execution handles the skew from words that are rare in training but common in the scored texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import aliased_columns
from cuadre.llm.corpus import settle, ensure_parallelism, select_texts
from cuadre.llm.shards import (
    SIDE_OUTPUT_BUCKET,
    Shards,
    assign_buckets,
    pack_requests,
    reply,
    split_side_output,
    unpack_column,
)
from cuadre.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    flat,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
)
from cuadre.scratch import scratch_scope, materialize

Batches = Iterator[pa.RecordBatch]

# Words are represented as 64-bit hashes; this value marks the end of a text.
END_TOKEN = 0
# Initial clustering numbers the frequent words from 2. Symbols 0 and 1 stay fixed in classes 0 and 1 during it.
_END_SYMBOL, _RARE_SYMBOL, _FIXED = 0, 1, 2
# Number of slices a task pre-aggregates before emitting partial counts.
_SLICES_PER_PARTIAL_COUNT = 16
# Number of words whose move gains are computed in one vectorised block.
_WORDS_PER_BLOCK = 256


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``counts`` has every token's ``word``, ``n`` and ``word_class``; ``head`` has the top tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float
    head: np.ndarray
    head_counts: np.ndarray
    head_classes: np.ndarray
    transitions: np.ndarray

    @property
    def mass(self) -> float:
        """The smoothed total token count, including one extra vocabulary entry for all unknown words."""
        return self.n_tokens + self.smoothing * (self.n_distinct + 1)

    def log_lift(self) -> np.ndarray:
        """Return ``log10(P(class | previous class) / P(class))``, the class term added to a word's unigram score."""
        class_probs = np.zeros(len(self.transitions))
        np.add.at(
            class_probs,
            self.head_classes,
            (self.head_counts + self.smoothing) / self.mass,
        )
        class_probs[_RARE_SYMBOL] += 1 - class_probs.sum()
        scaled_counts = np.divide(
            self.transitions,
            class_probs,
            out=np.zeros_like(self.transitions),
            where=class_probs > 0,
        )
        prior = len(class_probs)
        return np.log10(
            (scaled_counts + prior)
            / (self.transitions.sum(axis=1, keepdims=True) + prior)
        )


def train(
    documents: DataFrame,
    n_classes: int = 32,
    clustered_words: int = 8192,
    sweeps: int = 6,
    smoothing: float = 0.1,
    head_words: int = 2**19,
    full_sweeps: int = 2,
) -> ClassModel:
    """Train a model by counting all words in the documents and assigning each to a class.

    The ``clustered_words`` most frequent words are first clustered into ``n_classes`` over ``sweeps`` iterations, with
    all others in one extra class. Each of the ``full_sweeps`` then reassigns every word to the best of these classes.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Null text is treated as empty,
    duplicate rows are counted each time, and frequency ties are broken by hash. A model trained on no documents has
    an empty vocabulary and assigns every text a log probability of 0. At most ``head_words`` words plus the end token
    are collected to the driver.
    """
    if n_classes < 1 or full_sweeps < 1 or smoothing <= 0:
        raise ValueError(
            "There is at least one class and one sweep of all words, and the smoothing is positive."
        )
    texts = ensure_parallelism(select_texts(documents).select("text"))
    counts = settle(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(*aliased_columns(n="sum(n)"))
    )

    # A log-scale histogram (fewer than 600 bins) gives the head's frequency cutoff without sorting the vocabulary.
    bin_expr = "floor(8 * log2(n))"
    histogram = sorted(
        counts.groupBy(F.expr(bin_expr)).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    cumulative_words = np.cumsum([size for _, size, _ in histogram])
    cutoff_bin = max(
        (
            row[0]
            for row, n_words in zip(histogram, cumulative_words)
            if n_words > head_words
        ),
        default=-1,
    )
    head_filter = f"{bin_expr} > {cutoff_bin} OR word = {END_TOKEN}"

    frequent = _collect_by_frequency(counts.where(head_filter))["word"].to_numpy()[
        1 : clustered_words + 1
    ]
    classes, _ = _cluster_frequent_words(
        _count_neighbours(texts, frequent), len(frequent), n_classes, sweeps
    )
    counts, transitions = _cluster_all_words(
        Shards.of(documents), frequent, classes, n_classes + _FIXED, full_sweeps
    )
    head = _collect_by_frequency(counts.where(head_filter))
    return ClassModel(
        counts=counts,
        n_tokens=sum(total for _, _, total in histogram),
        n_distinct=sum(size for _, size, _ in histogram),
        smoothing=smoothing,
        head=head["word"].to_numpy(),
        head_counts=head["n"].to_numpy(),
        head_classes=head["word_class"].to_numpy(),
        transitions=transitions,
    )


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each text in full, including its end token.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10
    probabilities ``unigram_score`` (without classes) and ``score`` (with classes), and the per-token ``perplexity``.
    A null or empty text has only the end token. Rows are scored independently, including null and duplicate rows.
    Other columns are ignored, and empty input produces empty output.
    """
    log_lift = model.log_lift()

    @F.arrow_udf("double")
    def compute_tail_lift(
        prev_classes: pa.Array,
        next_classes: pa.Array,
        places: pa.Array,
        classes: pa.Array,
    ) -> pa.Array:
        return pa.array(
            _sum_tail_log_lift(prev_classes, next_classes, places, classes, log_lift),
            pa.float64(),
        )

    tables = model.head, model.head_counts, model.head_classes, log_lift
    score_head = partial(
        _score_head_words,
        tables=documents.sparkSession.sparkContext.broadcast(tables),
        added=model.smoothing,
    )
    schema = (
        "doc_id long, n_tokens long, head_log double, lift double, rest array<long>"
    )
    scored = ensure_parallelism(select_texts(documents)).mapInArrow(
        score_head, f"{schema}, before array<int>, after array<int>"
    )
    scored = materialize(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rest": F.size("rest")}
        )
    )

    tail_matches = (
        scored.selectExpr("row", "posexplode(rest) AS (place, word)")
        .join(model.counts, "word")
        .groupBy("row")
    )
    matches_expr = "collect_list(struct(place, word_class))"
    tail_matches = tail_matches.agg(
        *aliased_columns(
            n_found="count(*)",
            found_log=f"sum(log10(n + {model.smoothing}D))",
            found=matches_expr,
        )
    )
    scored = scored.join(tail_matches, "row", "left")
    scored = scored.withColumn(
        "rest_lift",
        compute_tail_lift("before", "after", "found.place", "found.word_class"),
    )
    n_unknown_expr = "(n_rest - coalesce(n_found, 0))"
    log_counts_expr = f"head_log + coalesce(found_log, 0D) + {n_unknown_expr} * log10({model.smoothing}D)"
    return scored.select(
        "doc_id",
        "n_tokens",
        *aliased_columns(
            n_known=f"n_tokens - {n_unknown_expr}",
            unigram_score=f"{log_counts_expr} - n_tokens * log10({model.mass}D)",
            score="unigram_score + lift + rest_lift",
            perplexity="pow(10, -score / n_tokens)",
        ),
    )


def _collect_by_frequency(counts: DataFrame) -> pa.Table:
    """Collect word counts to the driver, with the end token first and then words by descending frequency."""
    words = counts.toArrow()
    return words.take(
        np.lexsort(
            (
                words["word"],
                -words["n"].to_numpy(),
                words["word"].to_numpy() != END_TOKEN,
            )
        )
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's tokens as a flat array, with the offsets of each text."""
    words = TokenizedTexts.of(batch["text"], LOWER_CASE)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _tokens_to_symbols(tokens: np.ndarray, frequent: pd.Index) -> np.ndarray:
    return np.where(
        tokens == END_TOKEN, _END_SYMBOL, frequent.get_indexer(tokens) + _FIXED
    )


def _compute_partial_counts(
    values: Iterator[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for group in batched(values, _SLICES_PER_PARTIAL_COUNT):
        yield np.unique(np.concatenate(group), return_counts=True)


def _count_words(batches: Batches) -> Batches:
    for words, counts in _compute_partial_counts(
        _tokenize(batch)[0] for batch in slice_batches(batches)
    ):
        yield pa.record_batch({"word": words, "n": counts})


def _count_neighbours(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Count each symbol's successors and predecessors, encoding predecessors as ``~other``.

    A row has at most two entries per neighbouring symbol, regardless of how often its own symbol occurs.
    """

    def count_bigrams(batches: Batches) -> Batches:
        index = pd.Index(frequent)
        sequences = (
            _tokens_to_symbols(_tokenize(batch)[0], index)
            for batch in slice_batches(batches)
        )
        # Each slice finishes with an end token, so rolling gives its first text the same start context as the others.
        for pairs, counts in _compute_partial_counts(
            np.roll(symbols, 1) << 32 | symbols for symbols in sequences
        ):
            yield pa.record_batch({"pair": pairs, "n": counts})

    bigrams = (
        rows.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .agg(*aliased_columns(n="sum(n)"))
    )
    bigrams = bigrams.selectExpr(
        "CAST(shiftright(pair, 32) AS INT) AS a",
        "CAST(pair & 2147483647 AS INT) AS b",
        "n",
    )
    edges = bigrams.selectExpr(
        "stack(2, a, b, b, ~a) AS (symbol, other)", "n"
    ).repartition("symbol")
    adjacency_lists = edges.groupBy("symbol").agg(
        *aliased_columns(entries="collect_list(struct(other, n))")
    )
    return settle(
        adjacency_lists.selectExpr(
            "symbol", "entries.other AS others", "entries.n AS counts"
        )
    )


def _cluster_frequent_words(
    neighbours: DataFrame, n_words: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the highest-likelihood assignment seen, with its class bigram counts.

    Tasks reassign words in parallel against the same snapshot of the counts. Only half of the words may move in each
    sweep, to prevent oscillation (Uszkoreit and Brants, 2008).
    """
    size = n_classes + _FIXED
    classes = np.append(np.arange(_FIXED), np.arange(n_words) % n_classes + _FIXED)
    update_groups = np.append(
        np.full(_FIXED, -1), np.random.default_rng(0).permutation(n_words) % 2
    )
    history = [(classes, _count_transitions(neighbours, classes, size))]
    for sweep in range(sweeps):
        classes, transitions = history[-1]
        find_moves = partial(
            _find_best_classes,
            classes=classes,
            transitions=transitions,
            may_move=update_groups == sweep % 2,
        )
        moves = neighbours.mapInArrow(find_moves, "symbol int, target long").toArrow()
        classes = classes.copy()
        classes[moves["symbol"].to_numpy()] = moves["target"].to_numpy()
        history.append((classes, _count_transitions(neighbours, classes, size)))
    return max(history, key=lambda state: log_likelihood(state[1]))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _xlogx(transitions).sum() - 2 * _xlogx(transitions.sum(axis=1)).sum()


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _iter_class_profiles(
    batch: pa.RecordBatch, classes: np.ndarray, size: int
) -> Iterator[tuple]:
    """Yield each symbol with its successor counts by class, predecessor counts by class and self-loop count."""
    (neighbours, offsets), (counts, _) = flat(batch["others"]), flat(batch["counts"])
    profile_index = np.append(classes, classes[::-1] + size)
    for symbol, start, end in zip(
        batch["symbol"].to_numpy(), offsets[:-1], offsets[1:]
    ):
        profile = np.bincount(
            profile_index[neighbours[start:end]], counts[start:end], 2 * size
        )
        yield symbol, profile[:size], profile[size:], counts[start:end][
            neighbours[start:end] == symbol
        ].sum()


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros((size, size))
        for batch in batches:
            for symbol, next_counts, _, _ in _iter_class_profiles(batch, classes, size):
                totals[classes[symbol]] += next_counts
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    return _collect_transition_matrix(
        neighbours.mapInArrow(aggregate_partition, "cell long, n double"), size
    )


def _collect_transition_matrix(counts: DataFrame, size: int) -> np.ndarray:
    cells = counts.groupBy("cell").agg(*aliased_columns(n="sum(n)")).toArrow()
    transitions = np.zeros(size * size)
    transitions[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return transitions.reshape(size, size)


def _find_best_classes(
    batches: Batches, classes: np.ndarray, transitions: np.ndarray, may_move: np.ndarray
) -> Batches:
    for batch in batches:
        batch = batch.filter(may_move[batch["symbol"].to_numpy()])
        targets = [
            _FIXED
            + np.argmax(
                compute_move_gains(
                    transitions, classes[symbol], next_counts, prev_counts, self_loops
                )[_FIXED:]
            )
            for symbol, next_counts, prev_counts, self_loops in _iter_class_profiles(
                batch, classes, len(transitions)
            )
        ]
        yield pa.record_batch(
            {"symbol": batch["symbol"], "target": pa.array(targets, pa.int64())}
        )


def compute_move_gains(
    transitions: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class after removing it from ``current_class``."""
    next_counts = next_counts.copy()
    prev_counts = prev_counts.copy()
    base_counts = transitions.copy()
    occurrences = next_counts.sum()
    next_counts[current_class] -= self_loops
    prev_counts[current_class] -= self_loops
    base_counts[current_class, :] -= next_counts
    base_counts[:, current_class] -= prev_counts
    base_counts[current_class, current_class] -= self_loops
    # A class gains the word's successors in its row and its predecessors in its column. The diagonal gains both.
    cell_gains = (
        _xlogx(base_counts + next_counts)
        + _xlogx(base_counts.T + prev_counts)
        - _xlogx(base_counts)
        - _xlogx(base_counts.T)
    )
    np.fill_diagonal(
        cell_gains,
        _xlogx(base_counts.diagonal() + next_counts + prev_counts + self_loops)
        - _xlogx(base_counts.diagonal()),
    )
    class_totals = transitions.sum(axis=1)
    class_totals[current_class] -= occurrences
    return cell_gains.sum(axis=1) - 2 * (
        _xlogx(class_totals + occurrences) - _xlogx(class_totals)
    )


def _cluster_all_words(
    shards: Shards, frequent: np.ndarray, classes: np.ndarray, size: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering on the full vocabulary, starting from the given classes.

    Each shard counts its words' neighbours by class. Each word bucket aggregates these counts and replies with the
    best classes, which the shards use to recount. Returns a DataFrame of ``word``, ``n`` and ``word_class``, and the
    class bigram counts.
    """
    count_contexts = partial(
        _count_contexts,
        frequent=frequent,
        classes=classes,
        size=size,
        buckets=shards.count,
    )
    shard_counts = shards.ask(partial(count_contexts, moved=None))
    outer_scope = copy_context()
    for sweep in range(sweeps):
        # The context counts are large and needed for only one sweep, but the moves must outlive this scratch scope.
        with scratch_scope():
            contexts, transitions = _counted(shard_counts, size)
            moves = outer_scope.run(
                settle,
                shards.answer(
                    contexts, partial(_reassign_classes, transitions=transitions)
                ),
            )
        shard_counts = shards.ask(
            partial(count_contexts, final=sweep == sweeps - 1), moves
        )
    with scratch_scope():
        contexts, transitions = _counted(shard_counts, size)
        vocabulary = shards.gather(
            contexts, _build_vocabulary, "word long, n long, word_class int"
        )
        return outer_scope.run(settle, vocabulary), transitions


def _count_contexts(
    rows: pa.RecordBatch,
    moved: np.ndarray | None,
    frequent: np.ndarray,
    classes: np.ndarray,
    size: int,
    buckets: int,
    final: bool = False,
) -> pa.Table:
    """Count a shard's class bigrams and word contexts, first applying the class assignments in ``moved``, if any.

    Each word has ``sizes`` entries in ``cells`` and ``counts``. A cell index is the class of a successor, ``size`` plus
    the class of a predecessor, or ``2 * size`` for a self-loop. If ``final`` is set, all words are emitted, each with
    a single total.
    """
    word_ids, words = pd.factorize(_tokenize(rows)[0].view(np.uint64), sort=True)
    symbols = _tokens_to_symbols(words.view(np.int64), pd.Index(frequent))
    is_word = symbols != _END_SYMBOL
    word_classes = classes[symbols].astype(np.int32)
    if moved is not None:
        word_classes[is_word] = moved
    token_classes = word_classes[word_ids]
    width = 2 * size + 1
    if final:
        output_ids, entries, counts = (
            np.arange(len(words)),
            np.arange(len(words)) * width,
            np.bincount(word_ids),
        )
    else:
        output_ids = np.flatnonzero(is_word)
        positions = np.flatnonzero(is_word[word_ids])
        row_starts = word_ids[positions] * width
        context_cells = (
            row_starts + token_classes[positions + 1],
            row_starts + size + token_classes[positions - 1],
            row_starts[word_ids[positions] == word_ids[positions + 1]] + 2 * size,
        )
        entries, counts = np.unique(np.concatenate(context_cells), return_counts=True)

    def append_cell_counts(
        table: pa.Table, cells: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        table = table.append_column(
            "cells", to_list_array(cells.astype(np.int32), offsets)
        )
        return table.append_column(
            "counts", to_list_array(counts.astype(np.int32), offsets)
        )

    sizes = np.bincount(entries // width)[output_ids].astype(np.int32)
    bucket_ids = assign_buckets(words[output_ids], buckets)
    requests = pack_requests(
        rows,
        bucket_ids,
        keys=words[output_ids].view(np.int64),
        classes=word_classes[output_ids],
        sizes=sizes,
    )
    requests = append_cell_counts(
        requests,
        entries % width,
        counts,
        sizes_to_offsets(sizes)[flat(requests["keys"].combine_chunks())[1]],
    )
    bigrams = np.bincount(np.roll(token_classes, 1) * size + token_classes)
    side_output = pack_requests(rows, np.full(1, SIDE_OUTPUT_BUCKET, np.int32))
    side_output = append_cell_counts(
        side_output, np.arange(len(bigrams)), bigrams, np.array([0, len(bigrams)])
    )
    return pa.concat_tables([requests, side_output], promote_options="default")


def _counted(contexts: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Materialise all shards' counts and return the word contexts and the aggregated class bigram matrix."""
    word_contexts, bigrams = split_side_output(
        settle(contexts), cells="array<int>", counts="array<int>"
    )
    return word_contexts, _collect_transition_matrix(
        bigrams.selectExpr("inline(arrays_zip(cells, counts)) AS (cell, n)"), size
    )


def _reassign_classes(contexts: pa.Table, transitions: np.ndarray) -> pa.Table:
    """Find the best class for each word in a bucket and return it to the requesting shards."""
    size = len(transitions)
    width = 2 * len(transitions) + 1
    _, first_indices, word_ids = np.unique(
        unpack_column(contexts, "keys"), return_index=True, return_inverse=True
    )
    entries = np.repeat(
        word_ids, unpack_column(contexts, "sizes")
    ) * width + unpack_column(contexts, "cells")
    order = np.argsort(entries)
    classes = unpack_column(contexts, "classes")[first_indices]
    entries = entries[order]
    counts = unpack_column(contexts, "counts")[order]
    for start in range(0, len(classes), _WORDS_PER_BLOCK):
        block_classes = classes[start : start + _WORDS_PER_BLOCK]
        block = slice(
            *np.searchsorted(
                entries, [start * width, (start + len(block_classes)) * width]
            )
        )
        profiles = np.bincount(
            entries[block] - start * width, counts[block], len(block_classes) * width
        ).reshape(-1, width)
        gains = compute_sparse_move_gains(
            transitions,
            block_classes,
            profiles[:, :size],
            profiles[:, size:-1],
            profiles[:, -1],
        )
        # Exclude empty classes: a singleton class maximises any word's gain, so all words would move there at once.
        gains[:, ~transitions.any(axis=1)] = -np.inf
        block_classes[:] = _RARE_SYMBOL + gains[:, _RARE_SYMBOL:].argmax(axis=1)
    return reply(contexts, classes[word_ids])


def compute_sparse_move_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Batched :func:`compute_move_gains` with one row per word, visiting only the classes adjacent to each word."""
    is_current = current_classes[:, None] == np.arange(len(transitions))
    occurrences = next_counts.sum(axis=1, keepdims=True)
    loops_by_class = is_current * self_loops[:, None]
    next_counts = next_counts - loops_by_class
    prev_counts = prev_counts - loops_by_class

    def compute_gain(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _xlogx(counts + added) - _xlogx(counts)

    diagonal_counts = next_counts + prev_counts + self_loops[:, None]
    gains = compute_gain(
        transitions.diagonal() - is_current * diagonal_counts, diagonal_counts
    )
    gains -= 2 * compute_gain(
        transitions.sum(axis=1) - is_current * occurrences, occurrences
    )
    for counts, neighbour_counts, opposite_counts in (
        (transitions.T, next_counts, prev_counts),
        (transitions, prev_counts, next_counts),
    ):
        word_ids, neighbour_classes = np.nonzero(neighbour_counts)
        entry_ids, added, base_counts, is_same_class = (
            np.arange(len(word_ids)),
            neighbour_counts[word_ids, neighbour_classes],
            counts[neighbour_classes],
            neighbour_classes == current_classes[word_ids],
        )
        base_counts[entry_ids, current_classes[word_ids]] -= added
        base_counts[is_same_class] -= opposite_counts[word_ids[is_same_class]]
        cell_gains = compute_gain(base_counts, added[:, None])
        cell_gains[entry_ids, neighbour_classes] = 0
        unique_word_ids, starts = np.unique(word_ids, return_index=True)
        gains[unique_word_ids] += np.add.reduceat(cell_gains, starts)
    return gains


def _build_vocabulary(contexts: pa.Table) -> pa.Table:
    words, first_indices, word_ids = np.unique(
        unpack_column(contexts, "keys"), return_index=True, return_inverse=True
    )
    counts = np.bincount(word_ids, unpack_column(contexts, "counts")).astype(np.int64)
    return pa.table(
        {
            "word": words,
            "n": counts,
            "word_class": unpack_column(contexts, "classes")[first_indices],
        }
    )


def _score_head_words(batches: Batches, tables: Broadcast, added: float) -> Batches:
    """Sum the log counts of each text's head words and the log lift between them, and emit tail words as ``rest``.

    The ``before`` and ``after`` columns hold the classes adjacent to each tail word, or -1 for another tail word.
    """
    head, counts, classes, log_lift = tables.value
    index = pd.Index(head)
    log_lift = np.pad(log_lift, (0, 1))
    log_counts = np.append(np.log10(counts + added), 0)
    classes = np.append(classes, -1).astype(np.int32)
    for batch in slice_batches(batches):
        tokens, offsets = _tokenize(batch)
        head_indices = index.get_indexer(tokens)
        text_ids = offsets_to_segment_ids(offsets)
        tail_positions = np.flatnonzero(head_indices < 0)
        token_classes = classes[head_indices]
        prev_classes = np.roll(token_classes, 1)
        tail_offsets = np.searchsorted(tail_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "head_log": np.bincount(text_ids, log_counts[head_indices]),
                "lift": np.bincount(text_ids, log_lift[prev_classes, token_classes]),
                "rest": to_list_array(tokens[tail_positions], tail_offsets),
                "before": to_list_array(prev_classes[tail_positions], tail_offsets),
                "after": to_list_array(
                    np.roll(token_classes, -1)[tail_positions], tail_offsets
                ),
            }
        )


def _sum_tail_log_lift(
    prev_classes: pa.Array,
    next_classes: pa.Array,
    places: pa.Array,
    classes: pa.Array,
    log_lift: np.ndarray,
) -> np.ndarray:
    """Sum each text's log lift over bigrams with a tail word. Tail words at ``places`` have known ``classes``."""
    (prev_classes, offsets), (next_classes, _), (places, match_offsets) = (
        flat(prev_classes),
        flat(next_classes),
        flat(places),
    )
    tail_classes = np.full(len(prev_classes), _RARE_SYMBOL)
    tail_classes[offsets[offsets_to_segment_ids(match_offsets)] + places] = flat(
        classes
    )[0]
    incoming_lift = log_lift[
        np.where(prev_classes < 0, np.roll(tail_classes, 1), prev_classes), tail_classes
    ]
    return np.bincount(
        offsets_to_segment_ids(offsets),
        incoming_lift
        + np.where(next_classes < 0, 0, log_lift[tail_classes, next_classes]),
        len(offsets) - 1,
    )
