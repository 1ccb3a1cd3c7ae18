"""Test the reload semantics shared by DataFrame, Parquet and database targets."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyvolt.layout import KEY, LOADED_AT, REMOVAL_SCHEMA, TOTALS_SCHEMA
from tallyvolt.operators.scopes import (
    IdList,
    KeyRange,
    NoScope,
    reload_slice,
    build_time_scope,
)
from tallyvolt.storage.bucketed import BucketedTable
from tests import samples
from tests.compare import assert_rows

OLD = datetime(2024, 2, 1)
NEW = datetime(2024, 3, 1)
STORED_KEYS = range(1, 8)

# Each case is (scope, batch keys, retained stored keys). Key 7 has a null receipt time.
CASES = {
    "lower bound stays and upper goes": (KeyRange(2, 5), [3, 4, 5], [1, 2, 6, 7]),
    "key that is not sent again is lost": (KeyRange(2, 5), [3, 5], [1, 2, 6, 7]),
    "repeats in the batch stay": (KeyRange(2, 5), [3, 3, 4, 5], [1, 2, 6, 7]),
    "row outside the scope piles up": (KeyRange(2, 5), [3, 6], [1, 2, 6, 7]),
    "empty range": (KeyRange(5, 5), [5], STORED_KEYS),
    "both ends of a period go": ("time", [2, 4], [1, 5, 6, 7]),
    "bounds ignore missing times": ("time", [2, 7], [1, 3, 4, 5, 6, 7]),
    "batch without times only appends": ("time", [7], STORED_KEYS),
    "odd ids do no harm": ([2, 2, 5, 99, None], [2, 6], [1, 3, 4, 6, 7]),
    "empty batch deletes nothing": ([2, 5], [], STORED_KEYS),
    "no scope": (NoScope(), [3], STORED_KEYS),
}


def receipt_time_for(key):
    return None if key == 7 else datetime(2024, 1, 1 + key % 28, microsecond=1)


def make_totals_df(spark, keys, loaded_at):
    rows = [samples.total(key, receipt_time_for(key), loaded_at) for key in keys]
    return samples.frame(spark, TOTALS_SCHEMA, rows)


def make_scope(spark, scope_spec, batch_keys):
    if scope_spec == "time":
        timestamps = [
            receipt_time_for(key) for key in batch_keys if receipt_time_for(key)
        ]
        return build_time_scope(
            min(timestamps, default=None), max(timestamps, default=None)
        )
    if isinstance(scope_spec, list):
        return IdList(
            samples.frame(spark, REMOVAL_SCHEMA, [{KEY: key} for key in scope_spec])
        )
    return scope_spec


def assert_table_contents(df, old_keys, new_keys):
    expected = [(key, OLD) for key in old_keys] + [(key, NEW) for key in new_keys]
    assert_rows(df.select(KEY, LOADED_AT), expected)


@pytest.mark.parametrize("case", CASES)
def test_reload_slice_replaces_rows_in_scope(spark, case):
    scope_spec, batch_keys, retained_keys = CASES[case]
    target_df = make_totals_df(spark, STORED_KEYS, OLD)
    batch_df = make_totals_df(spark, batch_keys, NEW)
    assert_table_contents(
        reload_slice(target_df, batch_df, make_scope(spark, scope_spec, batch_keys)),
        retained_keys,
        batch_keys,
    )


KEYS = st.lists(st.integers(-9, 9), max_size=10)
RELOADS = st.tuples(st.integers(-10, 10), st.integers(-10, 10), KEYS)


@example(stored=[-4, 1, 2, 7], first=(0, 2, [1, 4, 8]), second=(3, 8, [-4, 5, 9]))
@given(stored=KEYS, first=RELOADS, second=RELOADS)
def test_concurrent_reloads_are_serializable(
    spark, tmp_path_factory, stored, first, second
):
    table = BucketedTable(
        spark, str(tmp_path_factory.mktemp("race") / "totals"), width=3
    )
    table.replace_all(make_totals_df(spark, stored, OLD))
    with (
        table.begin_reload(
            make_totals_df(spark, second[2], NEW), KeyRange(*second[:2])
        ) as outer_reload,
        table.begin_reload(
            make_totals_df(spark, first[2], NEW), KeyRange(*first[:2])
        ) as inner_reload,
    ):
        commit_counts = [inner_reload.commit(), outer_reload.commit()]

    expected = [(key, OLD) for key in stored]
    for (lo, hi, batch_keys), counts in zip((first, second), commit_counts):
        retained_rows = [
            row for row in expected if not (batch_keys and lo < row[0] <= hi)
        ]
        assert (counts.deleted, counts.inserted) == (
            len(expected) - len(retained_rows),
            len(batch_keys),
        )
        expected = retained_rows + [(key, NEW) for key in batch_keys]
    assert_rows(table.read().select(KEY, LOADED_AT), expected)
