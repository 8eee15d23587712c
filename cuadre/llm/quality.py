"""Heuristic quality rules, applied as a short-circuit cascade, in native Spark SQL only.

Each rule is profiled on a sample. The rules are then chained in one ``CASE``, ordered by additional rejections per
unit of cost, so evaluation stops at the first rule that rejects a document. The sample affects only the rule order,
never whether a document is rejected. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import (
    array,
    case_when,
    is_in,
    aliased_columns,
    named_struct,
    with_pushdown_barrier,
)
from cuadre.llm.corpus import TEXT, let, ensure_parallelism, select_texts
from cuadre.scratch import materialize

# Common English insults.
TOXIC_WORDS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumbass",
        "idiot",
        "imbecile",
        "jerk",
    ),
    *("loser", "moron", "pathetic", "scum", "scumbag", "stupid", "trash", "worthless"),
)

_WORDS = rf"regexp_extract_all({TEXT}, r'\S+', 0)"
_LINES = rf"filter(split({TEXT}, '\n'), line -> line RLIKE r'\S')"
_HAS_LETTER = r"(word BETWEEN 'a' AND 'z' OR word RLIKE r'\p{L}')"
_NORMALIZED_WORD = "lower(rtrim('.,;:!?', word))"

# Minimum toxic-to-clean ratios for a learned word: by document count (odds) and by share of each class (lift).
_MIN_ODDS, _MIN_LIFT = 3, 20

# Sorting makes duplicate trigrams adjacent, keeping the cost near linear in text length. Trigrams are first sorted as
# packed integers (hash in the high bits, position in the low bits); only those sharing a hash are compared as text.
_REPEATED_WORD_COUNT = let(
    "size(array_distinct(flatten(transform(twins.start, i -> array(i, i + 1, i + 2)))))",
    stamps="""sort_array(transform(sequence(0, size(words) - 3),
        i -> shiftleft(CAST(hash(words[i], words[i + 1], words[i + 2]) AS BIGINT), 32) + i))""",
    hashes="transform(stamps, stamp -> shiftright(stamp, 32))",
    suspects="filter(stamps, (stamp, j) -> hashes[j] IN (get(hashes, j - 1), get(hashes, j + 1)))",
    phrases="""sort_array(transform(transform(suspects, stamp -> CAST(stamp & 2147483647 AS INT)),
        i -> named_struct('text', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'start', i)))""",
    twins="filter(phrases, (phrase, j) -> phrase.text IN (get(phrases, j - 1).text, get(phrases, j + 1).text))",
)

# Text metrics, as SQL expressions over a text's `words` and non-blank `lines`.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": f"regexp_count({TEXT}, '[#*$%&|<>]')",
    "n_dup_lines": "(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": f"IF(size(words) < 4, 0, {_REPEATED_WORD_COUNT})",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` is a SQL predicate over the row, ``words`` and ``lines``; a null result passes."""

    name: str
    rejects: str


def word_list_rule(
    name: str, blocklist: Sequence[str], min_hits: int = 2, min_share: float = 0.005
) -> Rule:
    """Build a rule that rejects texts whose matches in the lower-case ``blocklist`` reach both count and share limits."""
    # Check prefixes first: few words match, so most skip trimming and lower-casing.
    prefix_length = min([3, *map(len, blocklist)])
    prefixes = {
        "".join(letters)
        for word in blocklist
        for letters in product(*({c, c.upper()} for c in word[:prefix_length]))
    }
    is_blocked = is_in(_NORMALIZED_WORD, blocklist)
    hits_expr = f"size(filter(words, word -> {is_in(f'left(word, {prefix_length})', sorted(prefixes))} AND {is_blocked}))"
    return Rule(
        name, f"{hits_expr} >= greatest({min_hits}, {min_share}D * size(words))"
    )


def learn_toxic_words(
    documents: DataFrame, labels: DataFrame, labelled_rows: int = 10_000
) -> list[str]:
    """Learn words in any language that predict the ``toxic`` label, for use with :func:`word_list_rule`.

    Uses at most ``labelled_rows`` ids, sampled by hash. There is no other size limit: all predictive words are
    returned, sorted by descending odds and then by word. Texts are deduplicated and never truncated. Label rows
    containing a null are ignored, and an id with multiple labels is toxic if any of them is. Other columns are
    ignored. Returns an empty list unless both toxic and clean documents are present.
    """
    sampled_labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(toxic AS BOOLEAN) AS toxic"
    ).dropna()
    sampled_labels = (
        sampled_labels.groupBy("doc_id")
        .agg(*aliased_columns(toxic="bool_or(toxic)"))
        .sort(F.xxhash64("doc_id"))
        .limit(labelled_rows)
    )
    examples = materialize(
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not (n_toxic and n_clean):
        return []
    words_expr = f"explode(array_distinct(transform(array_distinct({_WORDS}), word -> {_NORMALIZED_WORD}))) AS word"
    word_odds = (
        examples.selectExpr("toxic", words_expr).filter("word <> ''").groupBy("word")
    )
    word_odds = word_odds.agg(
        *aliased_columns(odds="count_if(toxic) / (count_if(NOT toxic) + 1)")
    )
    toxic_words = word_odds.filter(
        F.col("odds") >= max(_MIN_ODDS, _MIN_LIFT * n_toxic / n_clean)
    )
    return [row.word for row in toxic_words.sort(F.desc("odds"), "word").collect()]


BASE_RULES = (
    Rule("too_short", "size(words) < 50"),
    Rule("repeated_phrases", f"2L * {MEASURES['n_repeat_words']} > size(words)"),
)
# Mostly the thresholds published for the Gopher and C4 corpora, excluding the English-specific ones.
EXTENDED_RULES = (
    Rule(
        "word_length",
        f"abs({MEASURES['word_chars']} - 6.5D * size(words)) > 3.5D * size(words)",
    ),
    Rule("symbols", f"10L * {MEASURES['n_symbols']} > size(words)"),
    Rule("repeated_lines", f"2L * {MEASURES['n_dup_lines']} > size(lines)"),
    Rule(
        "few_letters",
        f"5L * size(filter(words, word -> NOT {_HAS_LETTER})) > size(words)",
    ),
    Rule(
        "bullet_lines",
        r"size(filter(lines, line -> line RLIKE r'^\s*[-*•]\s')) > 0.9D * size(lines)",
    ),
    Rule(
        "cut_off_lines",
        r"size(filter(lines, line -> right(line, 8) RLIKE r'(\.{3}|…)\s*$')) > 0.3D * size(lines)",
    ),
    Rule("placeholder", f"{TEXT} RLIKE '(?i)lorem ipsum'"),
    word_list_rule("insults", TOXIC_WORDS),
)
RULES = BASE_RULES + EXTENDED_RULES


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: each rule's run time, and document counts per combination of fired rules."""

    nanoseconds: Mapping[Rule, int]
    outcomes: Mapping[frozenset[Rule], int]

    def order(self) -> list[Rule]:
        """Order the rules greedily by additional rejections per unit of cost, breaking ties by lower cost, then name."""
        ordered_rules: list[Rule] = []

        def sort_key(rule: Rule) -> tuple[float, int, str]:
            new_rejections = sum(
                n
                for fired, n in self.outcomes.items()
                if rule in fired and fired.isdisjoint(ordered_rules)
            )
            return (
                -new_rejections / max(self.nanoseconds[rule], 1),
                self.nanoseconds[rule],
                rule.name,
            )

        while remaining := self.nanoseconds.keys() - set(ordered_rules):
            ordered_rules.append(min(remaining, key=sort_key))
        return ordered_rules


def profile_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` documents, timing each evaluation with the JVM clock."""
    if not rules:
        return RuleProfile({}, {})
    sample = documents.sample(
        fraction=min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    clock_expr = "CAST(reflect('java.lang.System', 'nanoTime') AS BIGINT)"
    runs_expr = array(
        named_struct(
            before=clock_expr, fired=f"({rule.rejects}) IS TRUE", after=clock_expr
        )
        for rule in rules
    )
    timings = sample.selectExpr(
        f"explode(array({let(runs_expr, words=_WORDS, lines=_LINES)})) AS runs"
    )
    durations_expr = array(
        f"sum(runs[{i}].after - runs[{i}].before)" for i in range(len(rules))
    )
    outcomes = (
        timings.groupBy("runs.fired")
        .agg(F.count("*"), F.expr(durations_expr))
        .collect()
    )
    return RuleProfile(
        {
            rule: sum(durations[i] for _, _, durations in outcomes)
            for i, rule in enumerate(rules)
        },
        {
            frozenset(rule for rule, hit in zip(rules, fired) if hit): n
            for fired, n, _ in outcomes
        },
    )


def flag_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Add ``rejected_by``: the name of a rule that rejects the document, or null if none does.

    If several rules match, the first in the profiled order is reported. Null text is treated as empty, and therefore
    too short; long texts are not truncated. All rows are kept and evaluated independently, including null and duplicate
    rows. Other columns pass through, but an existing ``rejected_by`` is replaced. Empty input produces empty output.
    """
    return with_pushdown_barrier(
        ensure_parallelism(documents),
        "rejected_by",
        _build_rule_cascade(documents, rules, sample_rows),
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Return the rows that :func:`flag_low_quality` would not reject, unchanged."""
    return ensure_parallelism(documents).filter(
        f"{_build_rule_cascade(documents, rules, sample_rows)} IS NULL"
    )


def with_measures(documents: DataFrame) -> DataFrame:
    """Add or replace ``measures``, a struct of the :data:`MEASURES`. All are 0 for a null or empty text."""
    measures = named_struct(
        **{name: f"CAST({expr} AS BIGINT)" for name, expr in MEASURES.items()}
    )
    return with_pushdown_barrier(
        documents, "measures", let(measures, words=_WORDS, lines=_LINES)
    )


def _build_rule_cascade(
    documents: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> str:
    ordered_rules = profile_rules(documents, rules, sample_rows).order()
    return let(
        case_when({rule.rejects: rule.name for rule in ordered_rules}),
        words=_WORDS,
        lines=_LINES,
    )
