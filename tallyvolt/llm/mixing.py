"""Weighted mixing of data sources, with an exact word budget per source.

Each document gets a deterministic pseudorandom key. A source is read in key order for as many full
epochs as its budget allows, followed by a partial epoch that stops at the exact word where the
budget runs out. That cutoff is found with distributed prefix sums. Only keys and sizes are
shuffled: the plan has one row per source with its cutoff key, and is joined to the texts in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyvolt.llm.prefix_sums import with_exclusive_prefix_sum
from tallyvolt.llm.steps import (
    CheckpointStore,
    join_as_struct,
    is_broadcastable,
    job_steps,
    materialize_result,
    temp_column_name,
    expand_struct,
)
from tallyvolt.llm.texts import WORD_PATTERN, whitespace_word_count, text_or_empty
from tallyvolt.operators.joins import skew_lookup_join

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
WeightingStrategy = Callable[[DataFrame, CheckpointStore], DataFrame]


def weights_by_name(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up each source's weight by name, falling back to ``default``."""

    def add_weights(sources: DataFrame, _: CheckpointStore) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(default)).cast("double")
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin in source code point order, nulls last."""

    def add_weights(sources: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
        rank_input_df = sources.withColumns(
            {"unnamed": isnull("source"), "one": lit(1)}
        )
        ranked_df = with_exclusive_prefix_sum(
            rank_input_df, [], ["unnamed", "source"], "one", checkpoints
        )
        weight_index = (col("before") % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_index)
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    A budget of ``total`` times the corpus word count is split across sources by weight, with each
    source capped at ``max_epochs`` epochs.
    """

    weighing: WeightingStrategy
    total: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def allocate_word_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the words ``taken`` per row.

    Budget that exceeds a source's epoch cap is redistributed to the other sources by weight.
    Sources without a positive weight contribute nothing. Per source, ``taken`` sums to the rounded
    target.

    Null and empty texts have size 0, a null source is treated as its own source, and ids may be
    null. Duplicate rows (same id and text) get equal allocations; if the cutoff falls on them, the
    total may be short by less than one word per row. Texts are counted in full regardless of
    length. Results are deterministic under any partitioning. Empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    key = xxhash64(lit(config.seed), "doc_id", text_or_empty())
    size = whitespace_word_count()
    with job_steps(docs.sparkSession) as checkpoints:
        doc_sizes = docs.select("source", key.alias("key"), size.alias("size"))
        copy_count = F.count("*").alias("copies")
        key_sizes = checkpoints.keep(
            doc_sizes.groupBy("source", "key").agg(
                F.sum("size").alias("size"), copy_count
            )
        )
        source_sizes = key_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources, n_sources = checkpoints.keep_counted(
            config.weighing(checkpoints.keep(source_sizes), checkpoints)
        )
        plan_df = materialize_result(
            _compute_epoch_cutoffs(
                key_sizes,
                _compute_source_targets(sources, config),
                n_sources,
                checkpoints,
            ),
            "mix-plan",
        )

    plan_col = temp_column_name()
    stats_col = temp_column_name()
    # Recomputing word counts is cheaper than shuffling the texts to join them with their sizes.
    doc_stats = struct(key.alias("key"), size.alias("size"))
    joined_df = _join_source_stats(docs, plan_df, n_sources, plan_col).withColumn(
        stats_col, doc_stats
    )
    plan, doc = col(plan_col), col(stats_col)
    partial_epoch_words = (
        when(doc["key"] < plan["key"], doc["size"])
        .when(doc["key"] == plan["key"], plan["words"])
        .otherwise(0)
    )
    allocation = struct(
        doc["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["epochs"] * doc["size"] + partial_epoch_words).alias("taken"),
    )
    return expand_struct(joined_df, allocation).drop(plan_col, stats_col)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with one row per document and zero-based ``epoch`` that uses it.

    The document at a source's budget cutoff is truncated after its last allocated word, and
    documents with no words are dropped. An existing ``epoch`` column is overwritten, and all other
    columns are preserved.
    """
    row_col = temp_column_name()
    allocated_df = allocate_word_budget(
        docs.select("doc_id", "source", "text", struct("*").alias(row_col)), config
    )
    size, taken = col("size"), col("taken")
    epochs = sequence(lit(0).cast("long"), call_function("div", taken - 1, size))
    exploded_df = allocated_df.filter(taken > 0).withColumn("epoch", explode(epochs))
    remaining_words = taken - col("epoch") * size
    text = when(remaining_words >= size, col("text")).otherwise(
        _first_words(col("text"), remaining_words)
    )
    row = col(row_col).withField("text", text).withField("epoch", col("epoch"))
    return exploded_df.select(row.alias(row_col)).select(f"{row_col}.*")


def _first_words(text: Column, count: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, count.cast("int")), "")


def _source_group_keys() -> dict[str, Column]:
    return {"source": col("source")}


def _join_source_stats(
    df: DataFrame, sources: DataFrame, n_sources: int, output_col: str
) -> DataFrame:
    """Add the matching ``sources`` row as a struct, using a broadcast or salted join against skew."""
    if is_broadcastable(n_sources):
        return join_as_struct(df, broadcast(sources), _source_group_keys(), output_col)
    # Wrapping the source in an array makes nulls compare equal, giving a null-safe salted join key.
    join_key = array("source").alias("boxed")
    keyed_df = df.select(join_key, struct("*").alias("row"))
    lookup_df = sources.select(join_key, struct("*").alias(output_col))
    return skew_lookup_join(keyed_df, lookup_df, "boxed", "left").select(
        "row.*", output_col
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Words per unit of weight are increased until the sources below their cap absorb the remaining
    budget.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(config.max_epochs)).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.open_weight is None:
            break
        next_words_per_weight = (
            config.total * totals.words - totals.given
        ) / totals.open_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.select(
        "source", "source_size", least(weight * words_per_weight, cap).alias("target")
    )


def _compute_epoch_cutoffs(
    key_sizes: DataFrame,
    targets: DataFrame,
    n_sources: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return each source's full epoch count, and the key and word where its partial epoch ends."""
    budget = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {"epochs": call_function("div", budget, divisor), "rest": budget % divisor}
    )
    prefix_sums = with_exclusive_prefix_sum(
        key_sizes, ["source"], ["key"], "size", checkpoints
    )
    joined_df = _join_source_stats(prefix_sums, budgets, n_sources, "budget")
    remaining_words = col("budget.rest") - col("before")
    cutoffs = joined_df.filter(
        (remaining_words > 0) & (remaining_words <= col("size"))
    ).select(
        "source",
        "key",
        call_function("div", remaining_words, col("copies")).alias("words"),
    )
    return join_as_struct(budgets, cutoffs, _source_group_keys(), "cut").select(
        "source", "source_size", "target", "epochs", "cut.key", "cut.words"
    )
