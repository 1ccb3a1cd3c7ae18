"""Detect benchmark contamination in a corpus using a positional inverted index.

The index stores one posting per word of the corpus. Each window (n-gram) of a benchmark item is
looked up by its two rarest terms: their posting lists are shifted by the terms' offsets in the
window and intersected. The few remaining candidates are verified word by word. Everything runs in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyvolt.llm.steps import (
    CheckpointStore,
    join_as_struct,
    broadcast_if_small,
    is_broadcastable,
    job_steps,
    materialize_result,
    temp_column_name,
    expand_struct,
)
from tallyvolt.llm.texts import TERM_PATTERN, terms, text_or_empty
from tallyvolt.operators.frames import create_small_df
from tallyvolt.operators.joins import skew_lookup_join, skew_inner_join

# Sentinel appended to each document. Words are never empty, so no phrase can match it.
_END_MARKER = ""


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with the ``term``, ``doc`` and ``position`` of every word.

    ``doc`` is a 64-bit hash of the document's id and text. ``term`` is a short hash of the
    lowercased word; a collision only costs an extra verification. An additional posting marks the
    end of each document, and its position gives the document's length.

    Each corpus partition becomes an index segment, so frequent terms are spread across all segments
    and no shuffle is needed. Postings are streamed unsorted: a search fetches all its posting lists
    in one join, and sorting by term would buffer one row per word of the partition.
    """
    # Compute the key in a separate projection to avoid rehashing the full text for every word.
    keyed_docs = docs.select(_doc_key().alias("doc"), "text")
    tokens = array_append(
        regexp_extract_all(_fold_case("text"), lit(TERM_PATTERN), 0), _END_MARKER
    )
    words = keyed_docs.select("doc", posexplode(tokens).alias("position", "word"))
    return words.select(_hash_term(col("word")).alias("term"), "doc", "position")


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return ``n_words`` per ``doc``, given any subset of the index that has the end markers."""
    end_markers = index.filter(_is_end_marker())
    return end_markers.groupBy("doc").agg(
        F.max("position").cast("long").alias("n_words")
    )


def find_matches(
    docs: DataFrame,
    index: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    slop: int = 0,
    term_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc``, ``start``, ``length`` and ``item_id`` for each match of a benchmark window.

    A window is ``width`` consecutive terms of an item, or the whole item if it is shorter. With
    ``slop`` 0, only exact phrases match. Otherwise proximity matching applies: the window's rarest
    term determines the start, and every other term must be within ``slop`` words of its expected
    position. ``is_exact`` flags the exact phrase matches.

    If the index's ``count`` for each benchmark ``term`` is already available, pass it as
    ``term_counts`` to skip one of the two index scans.
    """
    if width < 1 or slop < 0:
        raise ValueError("width must be positive, and slop not negative")
    with job_steps(docs.sparkSession) as steps:
        windows, n_windows = steps.keep_counted(
            _build_benchmark_windows(benchmark, width)
        )
        phrases = windows.select("phrase", "words").distinct()
        if term_counts is None:
            term_counts = (
                _prefilter_postings(index, benchmark, steps).groupBy("term").count()
            )
        # There is at most one count per word of each window, plus one for the end marker.
        rarest_terms = steps.keep(
            _select_rarest_terms(
                phrases, broadcast_if_small(term_counts, n_windows * width + 1)
            )
        )
        candidates = steps.keep(
            _intersect_postings(index, rarest_terms, n_windows, slop, steps)
        )
        matches = _verify_candidates(
            docs,
            candidates,
            broadcast_if_small(rarest_terms, n_windows * width),
            slop,
            steps,
        )
        phrase_items = broadcast_if_small(
            windows.select("phrase", "item_id"), n_windows
        )
        return materialize_result(
            matches.join(phrase_items, "phrase").drop("phrase"), "matches"
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``n_near`` and ``item_ids``.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the items of those
    matches as sorted, distinct strings. ``n_near`` counts the words covered by any match within
    ``slop``, exact or not.

    Null or empty document and item texts have no words and match nothing; long texts are not
    truncated. Each row is evaluated on its own text, even if its id is null or duplicated. Items
    that share an id count as one. Items with a null id contribute to the word counts but are not
    listed. An empty benchmark produces no matches, and an empty corpus produces no rows. Existing
    columns with the same names as the output columns are overwritten.
    """
    with job_steps(docs.sparkSession) as steps:
        index = steps.keep(build_postings(docs))
        term_counts, end_markers = _get_term_counts_and_end_markers(
            _prefilter_postings(index, benchmark, steps), steps
        )
        matches = find_matches(docs, index, benchmark, width, slop, term_counts)
        lengths = get_document_lengths(end_markers)
        doc_stats = materialize_result(
            lengths.join(_aggregate_matches(matches), "doc", "left"), "contamination"
        )
    # Put the join key in its own column so the text is shuffled only if it is used downstream.
    key_col = temp_column_name()
    stats_col = temp_column_name()
    joined = join_as_struct(
        docs.withColumn(key_col, _doc_key()),
        doc_stats,
        {"doc": col(key_col)},
        stats_col,
    )
    stats = col(stats_col)
    results = struct(
        coalesce(stats["n_words"], lit(0)).alias("n_words"),
        coalesce(stats["n_hit"], lit(0)).alias("n_hit"),
        coalesce(stats["n_near"], lit(0)).alias("n_near"),
        coalesce(stats["item_ids"], array().cast("array<string>")).alias("item_ids"),
    )
    return expand_struct(joined, results).drop(key_col, stats_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows in which ``mark_contamination`` would find no match, keeping all columns."""
    with job_steps(docs.sparkSession) as steps:
        matches = find_matches(
            docs, steps.keep(build_postings(docs)), benchmark, width, slop
        )
    contaminated_keys = matches.select("doc").distinct()
    return join_as_struct(
        docs, contaminated_keys, {"doc": _doc_key()}, temp_column_name(), "left_anti"
    )


def _doc_key() -> Column:
    return xxhash64("doc_id", text_or_empty())


def _fold_case(column: str) -> Column:
    """Lowercase and normalise final sigma, the only letter whose lowercase depends on context."""
    return replace(lower(column), lit("ς"), lit("σ"))


def _hash_term(folded_word: Column) -> Column:
    return F.hash(folded_word).bitwiseAND(2**31 - 1)


def _is_end_marker() -> Column:
    return col("term") == _hash_term(lit(_END_MARKER))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    def count_covered_words(condition: Column) -> Column:
        spans = collect_set(when(condition, struct("start", "length")))
        positions = transform(
            spans, lambda span: sequence(span.start, span.start + span["length"] - 1)
        )
        return size(array_distinct(flatten(positions))).cast("long")

    item_ids = collect_set(when(col("is_exact"), col("item_id").cast("string")))
    return matches.groupBy("doc").agg(
        count_covered_words(col("is_exact")).alias("n_hit"),
        count_covered_words(lit(True)).alias("n_near"),
        sort_array(item_ids).alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct windows as a ``words`` array and a ``phrase`` hash."""
    items = benchmark.select("item_id", terms().alias("all")).filter(size("all") > 0)
    starts = sequence(lit(1), greatest(size("all") - width + 1, lit(1)))
    words = explode(transform(starts, lambda start: F.slice("all", start, width)))
    windows = items.select("item_id", words.alias("words")).distinct()
    return windows.withColumn("phrase", unhex(md5(array_join("words", " "))))


def _prefilter_postings(
    index: DataFrame, benchmark: DataFrame, steps: CheckpointStore
) -> DataFrame:
    """Filter the index to benchmark terms and end markers, unless that would require a shuffle."""
    end_marker = create_small_df(index.sparkSession, [(_END_MARKER,)], "word string")
    words = benchmark.select(explode(terms()).alias("word")).union(end_marker)
    distinct_terms = words.select(
        _hash_term(_fold_case("word")).alias("term")
    ).distinct()
    query_terms, n_terms = steps.keep_counted(distinct_terms)
    return (
        _filter_postings_by_terms(index, query_terms, n_terms)
        if is_broadcastable(n_terms)
        else index
    )


def _get_term_counts_and_end_markers(
    index: DataFrame, steps: CheckpointStore
) -> tuple[DataFrame, DataFrame]:
    """Return the ``count`` per ``term`` and the end marker postings, using a single index scan."""
    term_stats = index.groupBy(
        "term", when(_is_end_marker(), col("doc")).alias("doc")
    ).agg(count("*").alias("count"), F.max("position").alias("position"))
    term_stats = steps.keep(term_stats)
    term_counts = term_stats.groupBy("term").agg(F.sum("count").alias("count"))
    return term_counts, term_stats.filter(_is_end_marker()).drop("count")


def _select_rarest_terms(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each phrase with its ``rarest`` and ``second`` rarest term.

    Phrases containing a term that is absent from the corpus are dropped.
    """
    phrase_terms = phrases.select(
        "phrase", "words", posexplode("words").alias("offset", "word")
    )
    phrase_terms = phrase_terms.withColumn("term", _hash_term(_fold_case("word")))
    by_frequency = sort_array(collect_list(struct("count", "word", "offset", "term")))
    ranked = (
        phrase_terms.join(term_counts, "term")
        .groupBy("phrase", "words")
        .agg(by_frequency.alias("terms"))
    )
    rarest = get("terms", 0)
    second_rarest = coalesce(get("terms", 1), rarest)
    return ranked.filter(size("terms") == size("words")).select(
        "phrase", "words", rarest.alias("rarest"), second_rarest.alias("second")
    )


def _filter_postings_by_terms(
    index: DataFrame, query_terms: DataFrame, max_rows: int
) -> DataFrame:
    """Return the postings for the given terms. Even a large benchmark has few distinct terms."""
    distinct_terms = query_terms.select("term").distinct()
    if is_broadcastable(max_rows) or is_broadcastable(distinct_terms.count()):
        return index.join(broadcast(distinct_terms), "term", "left_semi")
    return skew_lookup_join(index, distinct_terms, "term", "left_semi")


def _intersect_postings(
    index: DataFrame,
    rarest_terms: DataFrame,
    n_windows: int,
    slop: int,
    steps: CheckpointStore,
) -> DataFrame:
    """Return candidate starts where a phrase's two rarest terms occur at the expected offsets."""
    query_terms = rarest_terms.select(
        explode(array("rarest.term", "second.term")).alias("term")
    )
    postings = steps.keep(_filter_postings_by_terms(index, query_terms, 2 * n_windows))
    first_terms = rarest_terms.select(
        "phrase", "rarest.term", "rarest.offset", "second"
    )
    if is_broadcastable(n_windows):
        first_matches = postings.join(broadcast(first_terms), "term")
    else:
        first_matches = skew_inner_join(postings, first_terms, ["term"])
    starts = first_matches.select(
        "doc", "phrase", (col("position") - col("offset")).alias("start"), "second"
    )
    expected_position = col("start") + col("second.offset")
    probes = starts.filter(col("start") >= 0).select(
        "doc",
        "phrase",
        "start",
        col("second.term").alias("term"),
        explode(sequence(expected_position - slop, expected_position + slop)).alias(
            "position"
        ),
    )
    second_postings = _filter_postings_by_terms(
        postings, rarest_terms.select("second.term"), n_windows
    )
    candidates = probes.join(second_postings, ["doc", "position", "term"], "left_semi")
    return candidates.select("doc", "phrase", "start").distinct()


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    phrases: DataFrame,
    slop: int,
    steps: CheckpointStore,
) -> DataFrame:
    """Return the candidates whose full phrase matches the document text within ``slop``."""
    with_words = candidates.join(phrases.select("phrase", "words"), "phrase")
    by_doc = with_words.groupBy("doc").agg(
        collect_list(struct("phrase", "start", "words")).alias("places")
    )
    by_doc, n_docs = steps.keep_counted(by_doc)
    candidate_keys = broadcast_if_small(by_doc.select("doc"), n_docs)
    keyed_docs = docs.select(_doc_key().alias("doc"), "text")
    candidate_docs = keyed_docs.join(candidate_keys, "doc", "left_semi").join(
        by_doc, "doc"
    )
    # Explode a single-element array to stop the optimiser from re-tokenising the text per word.
    tokenised = candidate_docs.select(
        "doc", "places", explode(array(terms())).alias("all")
    )

    def is_match(candidate: Column) -> Column:
        def is_within_slop(word: Column, offset: Column) -> Column:
            positions = sequence(
                candidate["start"] + offset - slop, candidate["start"] + offset + slop
            )
            return exists(
                positions, lambda position: get("all", position).eqNullSafe(word)
            )

        in_bounds = candidate["start"] + size(candidate["words"]) <= size("all")
        return in_bounds & array_min(transform(candidate["words"], is_within_slop))

    def add_exact_flag(candidate: Column) -> Column:
        doc_words = F.slice("all", candidate["start"] + 1, size(candidate["words"]))
        return candidate.withField("is_exact", doc_words == candidate["words"])

    matches = tokenised.select(
        "doc", inline(transform(F.filter("places", is_match), add_exact_flag))
    )
    length = size("words").alias("length")
    return matches.select("doc", "phrase", "start", length, "is_exact").distinct()
