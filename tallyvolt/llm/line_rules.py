"""Boilerplate removal and quality filtering based on per-host line frequency.

Menus, footers and templates repeat within a site, while prose does not. Lines are normalized and
hashed, their document frequency is computed per host, frequent lines are removed, and documents
with too little remaining text are rejected. The evaluation shuffles only hashes, not text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sort_array,
    split,
    struct,
)
from xxhash import xxh3_64_intdigest

from tallyvolt.llm.steps import (
    join_as_struct,
    job_steps,
    materialize_result,
    temp_column_name,
    expand_struct,
)
from tallyvolt.llm.texts import coverage_mask, apply_text_udf, text_hash, ngram_hashes
from tallyvolt.operators.joins import skew_lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_PUNCTUATION = string.punctuation.encode()
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_DDL = (
    ", ".join(f"{name} long" for name in _MEASURES)
    + ", lines array<struct<number: int, hash: long, words: int>>"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents, or in more
    than ``max_host_share`` of them and at least ``min_documents``.

    A document is rejected if it loses more than ``max_removed_share`` of its words. It fails the
    base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them are in repeated n-grams.
    """

    max_documents: int = 100
    max_host_share: float = 0.01
    min_documents: int = 5
    max_removed_share: float = 0.8
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_documents(
    docs: DataFrame, host: str, rules: LineRules = LineRules()
) -> DataFrame:
    """Return each document's quality metrics, 0-based ``removed_lines`` and ``kept`` flag.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    5-grams that occur more than once in the text). ``base_failed`` depends only on these metrics.

    Line comparison ignores ASCII case, ASCII punctuation, whitespace and digit values. Identical
    texts count as one document per host, so duplicates do not cause each other's lines to be
    removed. Null hosts are grouped as one host, and ids may be null. Null and empty texts have no
    words and fail; long texts are not truncated. Empty input returns no rows, and other columns
    are ignored.
    """
    keys = ["host", "text_hash"]
    profiled = docs.select(
        "doc_id",
        col(host).alias("host"),
        text_hash().alias("text_hash"),
        apply_text_udf(_profile_text, _PROFILE_DDL).alias("profile"),
    )
    with job_steps(docs.sparkSession) as steps:
        profiles = steps.keep(profiled.select("doc_id", *keys, "profile.*"))
        # Wrap the host in an array to make it a null-safe key for the salted joins.
        profiles = profiles.withColumn("site", array("host"))
        removals = _find_lines_to_remove(profiles, rules, steps)
        joined = skew_lookup_join(
            profiles.drop("lines"), removals, ["site", "text_hash"], "left"
        )
        n_words = col("n_words")
        n_removed = coalesce("removal.words", lit(0))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        result = joined.select(
            "doc_id",
            *keys,
            *_MEASURES,
            base_failed.alias("base_failed"),
            (~base_failed & (n_removed <= rules.max_removed_share * n_words)).alias(
                "kept"
            ),
            n_removed.alias("n_removed_words"),
            coalesce("removal.lines", array().cast("array<int>")).alias(
                "removed_lines"
            ),
        )
        return materialize_result(result, "line-verdicts")


def clean_documents(
    docs: DataFrame, host: str, rules: LineRules = LineRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and no frequent lines."""
    passed = evaluate_documents(docs, host, rules).filter("kept")
    removals = passed.select("host", "text_hash", "removed_lines").distinct()
    temp_col = temp_column_name()
    valid_docs = join_as_struct(
        docs, removals, {"host": col(host), "text_hash": text_hash()}, temp_col, "inner"
    )
    removed_lines = col(temp_col)["removed_lines"]
    lines = F.filter(
        split("text", "\n"), lambda _, i: ~array_contains(removed_lines, i)
    )
    return expand_struct(
        valid_docs, struct(array_join(lines, "\n").alias("text"))
    ).drop(temp_col)


def _find_lines_to_remove(
    profiles: DataFrame, rules: LineRules, steps: Steps
) -> DataFrame:
    def count_documents() -> Column:
        return count_distinct("text_hash")

    all_lines = profiles.select("site", "text_hash", inline("lines"))
    host_totals = profiles.groupBy("site").agg(count_documents().alias("all"))
    doc_freq = col("documents")
    line_counts = all_lines.groupBy("site", "hash").agg(
        count_documents().alias("documents")
    )
    candidates = steps.keep(
        line_counts.filter(
            doc_freq >= min(rules.min_documents, rules.max_documents + 1)
        )
    )
    is_frequent = (doc_freq > rules.max_documents) | (
        doc_freq > rules.max_host_share * col("all")
    )
    frequent = steps.keep(
        skew_lookup_join(candidates, host_totals, "site")
        .filter(is_frequent)
        .select("site", "hash")
    )
    removed = skew_lookup_join(
        all_lines, frequent, ["site", "hash"], "left_semi"
    ).distinct()
    line_numbers = sort_array(collect_list("number")).alias("lines")
    removal = struct(F.sum("words").alias("words"), line_numbers)
    return removed.groupBy("site", "text_hash").agg(removal.alias("removal"))


def _profile_text(text: bytes) -> tuple:
    words = text.split()
    lines, seen = [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if n_words := len(line.split()):
            seen.add(line)
            normalized = b"".join(
                line.lower().translate(_DIGITS_AS_ZERO, _PUNCTUATION).split()
            )
            lines.append((line_number, xxh3_64_intdigest(normalized) >> 1, n_words))
    return (
        len(words),
        len(text.translate(None, _UTF8_CONTINUATION + string.whitespace.encode())),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(seen),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = ngram_hashes(words, REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(hashes, repeated))
    return int(coverage_mask(starts, starts + REPEAT_WINDOW, len(words)).sum())
