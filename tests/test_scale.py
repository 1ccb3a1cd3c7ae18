"""Test query plans and shuffles: column pruning, predicate pushdown and skew handling."""

from __future__ import annotations

from itertools import accumulate
from math import ceil
from operator import lshift

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyvolt.audits.source import resolve_replacement_chains
from tallyvolt.layout import LANDING_SCHEMA
from tallyvolt.operators import joins
from tallyvolt.operators.frames import create_small_df, spread
from tallyvolt.operators.joins import skew_lookup_join, skew_inner_join
from tallyvolt.operators.key_sketch import NUM_SLOTS, sketch_join_keys, slot_index
from tallyvolt.operators.ordered import (
    reverse_order,
    get_keys_at_ranks,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tallyvolt.operators.xml import parse_archives
from tallyvolt.queries import checks, figures, intake, steps
from tallyvolt.sources.snapshot import Snapshot
from tests import brute_force, samples
from tests.compare import assert_rows

NUM_ROWS = 120_000
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def explain_query(spark, query, data_dir, capsys):
    with samples.settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        query(spark, data_dir).explain()
    return capsys.readouterr().out


def test_flattening_prunes_read_schema_to_totals_fields(spark, small_tables, capsys):
    read_schema = explain_query(
        spark, steps.build_batches, small_tables, capsys
    ).partition("ReadSchema")[2]
    assert "vBCIBSCBS" in read_schema
    assert not any(field in read_schema for field in ("det:", "infCpl", "xNome"))


def test_key_range_filter_is_pushed_down(spark, small_tables, capsys):
    pushed_filters = explain_query(
        spark, steps.delete_key_range, small_tables, capsys
    ).partition("PushedFilters")[2]
    assert "GreaterThan(id_nf3e,5170000001)" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        intake.parse_source_xml,
        checks.reconcile_source_target,
        checks.reconcile_daily_totals,
    ],
)
def test_xml_is_parsed_once_and_python_udf_input_is_prefiltered(
    spark, small_tables, capsys, query
):
    plan = explain_query(spark, query, small_tables, capsys)
    assert plan.count("from_xml(") == 1
    (python_node,) = [
        line for line in plan.splitlines() if "Python" in line or "Arrow" in line
    ]
    assert "ArrowEvalPython [rewrite(CASE WHEN ((RLIKE(xml_text" in python_node


@pytest.mark.parametrize("query", [checks.audit_sample, figures.top_issuers_by_month])
def test_rank_limits_apply_before_the_shuffle(spark, small_tables, capsys, query):
    plan = explain_query(spark, query, small_tables, capsys)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def test_large_archive_members_are_parsed_in_parallel(spark, monkeypatch):
    monkeypatch.setattr("tallyvolt.operators.xml.LARGE_ARCHIVE_BYTES", 50_000)
    archives = {
        f"list/{name}.tar": samples.build_tar(
            (f"{key}.xml", samples.xml_with_value(key)) for key in keys
        )
        for name, keys in {"large": range(200), "small": range(200, 203)}.items()
    }
    landing_rows = [
        samples.landing_row(path, content) for path, content in archives.items()
    ]
    parsed_df = parse_archives(samples.frame(spark, LANDING_SCHEMA, landing_rows))
    assert_rows(parsed_df.select("_nsu"), [(str(key),) for key in range(203)])
    assert (
        max(get_partition_sizes(parsed_df))
        <= ceil(200 / spark.sparkContext.defaultParallelism) + 3
    )


def make_skewed_df(spark, hot_key):
    """Return a DataFrame where half the rows have `hot_key` and the rest have distinct odd keys."""
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_lookup_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = make_skewed_df(spark, 2 if how == "left_anti" else 3)
    lookup_df = spark.range(0, NUM_ROWS, 3).selectExpr("int(id) AS key", "1 AS found")
    with samples.settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        joined_df = skew_lookup_join(skewed_df, lookup_df, "key", how)
        baseline_df = skewed_df.join(lookup_df, "key", how)
        assert max(get_partition_sizes(baseline_df)) > NUM_ROWS / 2
        assert max(get_partition_sizes(joined_df)) < NUM_ROWS / 4
        assert joined_df.columns == baseline_df.columns
        assert (
            joined_df.exceptAll(baseline_df).isEmpty()
            and joined_df.count() == baseline_df.count()
        )


def test_skew_inner_join_distributes_hot_keys_from_both_sides(spark):
    with samples.settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        sizes = get_partition_sizes(
            skew_inner_join(make_skewed_df(spark, 1), make_skewed_df(spark, 3), ["key"])
        )
    assert sum(sizes) == 3 * NUM_ROWS // 2
    assert max(sizes) < sum(sizes) / 3


def test_skew_inner_join_emits_each_pair_once_for_shared_hot_key(spark, monkeypatch):
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 10)
    left_df = spark.range(60, numPartitions=6).select(
        lit(1).alias("key"), col("id").alias("a")
    )
    right_df = spark.range(50, numPartitions=5).select(
        lit(1).alias("key"), col("id").alias("b")
    )
    assert_rows(
        skew_inner_join(left_df, right_df, ["key"]),
        [(1, a, b) for a in range(60) for b in range(50)],
    )


@pytest.mark.parametrize(("documents", "receipts"), [(3_000, 3_000), (40_000, 200)])
def test_skew_inner_join_distributes_high_fanout_key_from_single_partition(
    spark, documents, receipts
):
    def make_join_input(hot_key_count, name):
        key = greatest(col("id") - hot_key_count + 1, lit(0))
        return spark.range(hot_key_count + 20_000, numPartitions=1).select(
            key.alias("key"), lit(name)
        )

    sizes = get_partition_sizes(
        skew_inner_join(
            make_join_input(documents, "left"),
            make_join_input(receipts, "right"),
            ["key"],
        )
    )
    assert sum(sizes) == documents * receipts + 20_000
    assert max(sizes) < sum(sizes) / 3


def test_sketch_detects_heavy_hitter_smaller_than_average_slot(spark):
    num_unique_keys = 1_000 * NUM_SLOTS
    key = xxhash64(least("id", lit(num_unique_keys)))
    slots = sketch_join_keys(spark.range(num_unique_keys + 300), key, lit(False))
    heavy_slot = (
        spark.range(num_unique_keys, num_unique_keys + 1)
        .select(slot_index(key))
        .first()[0]
    )
    assert [slot.number for slot in slots if slot.has_heavy_key] == [heavy_slot]
    assert (
        len(slots) == NUM_SLOTS
        and sum(slot.right_rows for slot in slots) == num_unique_keys + 300
    )


def test_skew_inner_join_groups_by_key_only_in_hot_slots(spark, monkeypatch):
    uniform_df = spark.range(NUM_ROWS).toDF("key")
    grouped_key_counts = []
    original_group_by = type(uniform_df).groupBy

    def spy_group_by(df, *columns):
        if any(isinstance(column, str) and column == "key" for column in columns):
            grouped_key_counts.append(df.select("key").distinct().count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(uniform_df), "groupBy", spy_group_by)
    skew_inner_join(uniform_df, uniform_df, ["key"])
    assert grouped_key_counts == []
    skew_inner_join(make_skewed_df(spark, 1), uniform_df, ["key"])
    assert (
        len(grouped_key_counts) == 1
        and grouped_key_counts[0] < 2 * NUM_ROWS / NUM_SLOTS
    )


def test_row_index_is_independent_of_input_order(spark):
    df = spark.range(500, numPartitions=1).select((col("id") % 50).alias("value"))
    ascending_df, descending_df = (
        joins._add_row_index(df.sortWithinPartitions(sort_key))
        for sort_key in ("value", -df.value)
    )
    assert_rows(ascending_df, descending_df.collect())


def test_archives_in_a_table_are_scanned_and_unpacked_once(spark, small_tables, capsys):
    def parse_landing_files(spark, data_dir):
        return parse_archives(Snapshot(spark, data_dir).landing_files())

    plan = explain_query(spark, parse_landing_files, small_tables, capsys)
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1


POSITIONS = st.builds(lshift, st.integers(-8, 7), st.sampled_from([0, 17, 40, 60]))


@given(st.sets(POSITIONS, min_size=10, max_size=40))
def test_running_aggregates_span_block_boundaries(spark, positions):
    sorted_positions = sorted(positions | {2**63 - 1, -(2**63)})
    values = [position % 11 for position in sorted_positions]
    df = create_small_df(
        spark, zip(sorted_positions, values), "position bigint, value bigint"
    )
    position = col("position")
    value = col("value")
    forward_df = with_running_aggregates(
        df, position, {"sum": running_sum(value), "max": running_max(value)}
    )
    sums = [0, *accumulate(values)]
    maxima = [None, *accumulate(values, max)]
    assert_rows(forward_df, zip(sorted_positions, values, sums, maxima))
    backward_df = with_running_aggregates(
        df, reverse_order(position), {"later": running_sum(value)}
    )
    assert_rows(
        backward_df,
        zip(sorted_positions, values, (sums[-1] - total for total in sums[1:])),
    )
    ranks = [1, 5, 5, len(sorted_positions)]
    assert get_keys_at_ranks(df, "position", ranks) == [
        sorted_positions[rank - 1] for rank in ranks
    ]


def test_resolves_long_chains_cycles_and_chains_into_cycles(spark):
    links = {f"chain {n}": f"chain {n - 1}" if n else None for n in range(300)}
    links |= {f"ring {n}": f"ring {(n + 1) % 6}" for n in range(6)}
    links |= {f"tail {n}": f"tail {n - 1}" if n else "ring 0" for n in range(9)}
    links |= {"itself": "itself", "orphan": "unknown", "child": "orphan"}
    links_df = create_small_df(
        spark, links.items(), "invoice_id string, replaces_id string"
    )
    assert_rows(resolve_replacement_chains(links_df), brute_force.resolve_chains(links))
