"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def ngrams(words: Sequence, width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def license_names(doc_id: int | None, text: str | None) -> tuple:
    words = terms(text)
    matches = [
        (start, label)
        for name, label in _LICENSE_LABELS.items()
        for start, ngram in enumerate(ngrams(words, len(name.split())))
        if " ".join(ngram) == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first_and_last = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *first_and_last, ",".join(labels)


def mix_targets(
    docs: Sequence[tuple], budget_ratio: float = 1.5, max_epochs: float = 2
) -> dict:
    word_counts: Counter = Counter()
    for _, text, source in docs:
        word_counts[source] += len(split_on_whitespace(text))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, budget = {}, budget_ratio * sum(word_counts.values())
    while weights:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = [
            source
            for source in shares
            if shares[source] > max_epochs * word_counts[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = max_epochs * word_counts[source]
            budget -= targets[source]
            del weights[source]
    return targets


def remove_repeated_spans(docs: Sequence[tuple], length: int = 50) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    first_doc_by_span: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_span.setdefault(data[start : start + length], doc_id)
    rows = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_span[data[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
        deduped = bytes(byte for byte, removed in zip(data, mask) if not removed)
        rows.append(
            (
                doc_id,
                len(data),
                sum(mask),
                len(re.findall(b"\1+", mask)),
                sha256(deduped),
            )
        )
    return rows


def duplicate_clusters(docs: Sequence[tuple], threshold_pct: int = 75) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in docs:
        words = split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))
        shingle_sets.append(set(ngrams(words, min(5, len(words)))) if words else set())
    postings = defaultdict(list)
    clusters = [{i} for i in range(len(docs))]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            index for s in shingles for index in postings[s]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
        for shingle in shingles:
            postings[shingle].append(i)
    member_ids = [
        [docs[i][0] for i in members if docs[i][0] is not None] for members in clusters
    ]
    return [
        (doc[0], len(s), min(ids, default=None))
        for doc, s, ids in zip(docs, shingle_sets, member_ids)
    ]


def text_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(words, 5))
    starts = [
        start for start, ngram in enumerate(ngrams(words, 5)) if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(5)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated,
        failed,
    )


def contamination(docs: Sequence[tuple], items: Sequence[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for ngram in ngrams(words, min(10, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    for doc_id, text, *_ in docs:
        words, hit_positions, matched_ids = terms(text), set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        ids = sorted(
            str(matched_id) for matched_id in matched_ids if matched_id is not None
        )
        digest = sha256(",".join(ids).encode())
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(ids),
                digest,
                bool(hit_positions),
            )
        )
    return rows


def archive_records(pages: Sequence[tuple]) -> list[tuple]:
    def sort_key(page: tuple) -> tuple:
        return page[0] is not None, page[0] or 0, page[1] is not None, page[1] or ""

    responses: dict[str, tuple] = {}
    for page in sorted(pages, key=sort_key):
        responses[page[2] or ""] = page
    rows = []
    for page in pages:
        payload = (page[2] or "").encode()
        response = responses[page[2] or ""]
        is_revisit = len(payload) >= 1000 and sort_key(page) != sort_key(response)
        type_and_ref = ("revisit", response[0]) if is_revisit else ("response", None)
        rows.append(
            (page[0], len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return rows
