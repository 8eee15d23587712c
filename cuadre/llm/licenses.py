"""License notice detection using an exact set-containment join of text blocks and templates, in native Spark SQL.

A *token* is a shingle of consecutive words, so words that merely occur in the same paragraph do not match. A block
matches a template when it contains at least a given fraction of the template's distinct tokens. Tokens are sorted by
ascending block frequency across the corpus. A matching block must then contain one of the template's first few tokens
(prefix filter), enough template tokens in total (length filter), and enough of them from the first common token
onward (positional filter). The remaining candidates are verified exactly, so there are no false negatives.

Texts are read once and never shuffled. The size of all collected or broadcast data is bounded by the templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import (
    array,
    is_in,
    literal,
    lookup,
    aliased_columns,
    named_struct,
)
from cuadre.llm.corpus import let, ensure_parallelism, select_texts
from cuadre.scratch import materialize

# License names mapped to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from the standard notices of common licenses, keyed by label.
TEMPLATES = {
    "agpl": [
        "GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "under the Apache License",
        "Apache License, Version 2.0; you may not use this file except in compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gfdl": [
        "copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"
    ],
    "gpl": [
        "licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines and after lines that end a sentence, so that a line-wrapped notice stays in one block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    width: int = 2,
) -> DataFrame:
    """Find the license phrases and notices in each document. Words are lowercased sequences of letters and digits.

    For each input row, return ``doc_id``, ``n_words`` and three sorted arrays: ``mentions`` (the ``start`` word index
    and ``label`` of each phrase), ``notices`` (the ``block`` index, ``label`` and ``containment`` of each template
    match, using ``width``-word shingles) and the distinct ``labels`` from both. Every template that matches a block
    appears in ``notices``, but it contributes no label if a higher-containment match covers most of its matched shingles.

    Null texts are treated as empty and produce empty arrays. Long texts are not truncated. Each row is scanned
    independently, including null and duplicate rows. Other columns are ignored. Empty input produces empty output.
    """
    template_sets = [
        (label, _build_shingles(notice, width))
        for label, notices in templates.items()
        for notice in notices
    ]
    if not (
        0 < threshold <= 1
        and template_sets
        and all(tokens for _, tokens in template_sets)
        and all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "The threshold lies in (0, 1], there are templates, each has shingles, and phrases words."
        )
    vocabulary = sorted(set().union(*(tokens for _, tokens in template_sets)))
    min_containment = Fraction(str(threshold))
    min_tokens = min(
        math.ceil(min_containment * len(tokens)) for _, tokens in template_sets
    )

    scanned = materialize(
        _scan(
            ensure_parallelism(select_texts(documents)),
            phrases,
            vocabulary,
            min_tokens,
            width,
        )
    )
    blocks = scanned.selectExpr("row", "inline(blocks)")
    notices = _containment_join(
        blocks,
        template_sets,
        _sort_by_block_frequency(blocks, vocabulary),
        min_containment,
    )
    overlaps = "2 * size(array_intersect(rival.common, m.common)) > size(m.common)"
    best_matches = f"filter(matches, m -> NOT exists(matches, rival -> rival.containment > m.containment AND {overlaps}))"
    notice_structs = f"transform(matches, m -> {named_struct(block='block', label='m.label', containment='m.containment')})"
    block_matches = notices.groupBy("row", "block").agg(
        *aliased_columns(matches="collect_list(struct(label, containment, common))")
    )
    document_matches = block_matches.groupBy("row").agg(
        *aliased_columns(
            found=f"sort_array(flatten(collect_list({notice_structs})))",
            named=f"flatten(collect_set({best_matches}.label))",
        )
    )
    labels = "sort_array(array_union(mentions.label, coalesce(named, array())))"
    return scanned.join(document_matches, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        *aliased_columns(notices="coalesce(found, array())", labels=labels),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _build_shingles(text: str, width: int) -> set[str]:
    return set(map(" ".join, zip(*(_tokenize(text)[k:] for k in range(width)))))


def _scan(
    rows: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: Sequence[str],
    min_tokens: int,
    width: int,
) -> DataFrame:
    """Extract each text's phrase mentions, and the template tokens of blocks containing at least ``min_tokens``."""
    tokenized_blocks = f"transform(split(lower(text), r'{_BLOCK_END_PATTERN}'), part -> regexp_extract_all(part, r'{_WORD_PATTERN}', 0))"
    is_token_start = is_in(
        "word", sorted({token.partition(" ")[0] for token in vocabulary})
    )
    shingle_words = ", ".join(f"get(part, k + {offset})" for offset in range(width))
    shingles = f"transform(part, (word, k) -> IF({is_token_start}, concat_ws(' ', {shingle_words}), NULL))"
    block_struct = named_struct(
        block="i",
        tokens=f"array_distinct(filter({shingles}, token -> {is_in('token', vocabulary)}))",
    )
    result_struct = named_struct(
        n_words="CAST(size(words) AS BIGINT)",
        mentions=_find_mentions(phrases),
        blocks=f"filter(transform(parts, (part, i) -> {block_struct}), block -> size(block.tokens) >= {min_tokens})",
    )
    scanned = rows.selectExpr(
        "doc_id",
        f"inline(array({let(result_struct, parts=tokenized_blocks, words='flatten(parts)')}))",
    )
    return scanned.withColumn("row", F.monotonically_increasing_id())


def _find_mentions(phrases: Mapping[str, str]) -> str:
    is_phrase_start = is_in(
        "words[i]", sorted({_tokenize(phrase)[0] for phrase in phrases})
    )
    starts = f"IF(size(words) = 0, array(), filter(sequence(0, size(words) - 1), i -> {is_phrase_start}))"
    mention_arrays = ["CAST(array() AS ARRAY<STRUCT<start: BIGINT, label: STRING>>)"]
    for phrase, label in phrases.items():
        matches_phrase = " AND ".join(
            f"get(words, i + {k}) = {literal(word)}"
            for k, word in enumerate(_tokenize(phrase))
        )
        mention = named_struct(start="CAST(i AS BIGINT)", label=literal(label))
        mention_arrays.append(
            f"transform(filter(starts, i -> {matches_phrase}), i -> {mention})"
        )
    return let(f"sort_array(flatten({array(mention_arrays)}))", starts=starts)


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the template tokens by ascending block frequency, breaking ties lexicographically."""
    block_counts = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )
    return sorted(vocabulary, key=lambda token: (block_counts.get(token, 0), token))


def _containment_join(
    blocks: DataFrame,
    template_sets: Sequence[tuple[str, set[str]]],
    sorted_tokens: Sequence[str],
    min_containment: Fraction,
) -> DataFrame:
    rank_by_token = {token: i for i, token in enumerate(sorted_tokens)}
    prefix_rows, prefix_tokens = [], set()
    for label, tokens in template_sets:
        ranks = sorted(rank_by_token[token] for token in tokens)
        min_overlap = math.ceil(min_containment * len(tokens))
        for rank in ranks[: len(ranks) - min_overlap + 1]:
            prefix_rows.append(
                f"({rank}, {literal(label)}, {min_overlap}, {array(map(str, ranks))})"
            )
            prefix_tokens.add(sorted_tokens[rank])
    prefixes = blocks.sparkSession.sql(
        f"VALUES {', '.join(prefix_rows)} AS prefixes(token, label, needed, template)"
    )

    probes = (
        blocks.filter(f"exists(tokens, word -> {is_in('word', sorted(prefix_tokens))})")
        .selectExpr(
            "row",
            "block",
            f"sort_array(transform(tokens, word -> {lookup('word', rank_by_token)})) AS ranks",
        )
        .selectExpr("*", "posexplode_outer(ranks) AS (position, token)")
    )
    return (
        probes.join(F.broadcast(prefixes), "token")
        .filter("size(ranks) >= needed AND size(ranks) - position >= needed")
        .withColumn("common", F.array_intersect("ranks", "template"))
        # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first.
        .filter("token = common[0] AND size(common) >= needed")
        .selectExpr(
            "row",
            "block",
            "label",
            "common",
            "size(common) / size(template) AS containment",
        )
    )
