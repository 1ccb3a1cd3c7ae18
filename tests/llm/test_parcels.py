"""Tests that packed records are routed correctly and parcel count scales linearly with senders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyvolt.llm import parcels

RECORD_DTYPE = np.dtype([("value", "<i8")])


def send_to_all_routes(spark, routes):
    """From each sender, shuffle two records to every route and one non-parcel row to itself."""
    router = parcels.ShuffleRouter(routes, RECORD_DTYPE, rising=("value",))
    schema = pa.schema({"route": pa.int32(), "sender": pa.int64(), "body": pa.binary()})
    batches = []
    for sender in range(routes):
        values = parcels.records(
            RECORD_DTYPE, value=1_000 * sender + np.arange(2 * routes)
        )
        parcel_columns = router.addressed(np.arange(2 * routes) // 2, sender, values)
        batches.append(parcels.build_record_batch(schema, **parcel_columns))
        batches.append(
            parcels.build_record_batch(schema, route=[sender], body=[b"note"])
        )
    shuffled_df = router.delivered(
        spark.createDataFrame(pa.Table.from_batches(batches))
    )
    return router, shuffled_df.withColumn("task", spark_partition_id()).collect()


@pytest.mark.parametrize(("routes", "fan_out"), [(1, 2), (7, 7), (7, 3), (11, 3)])
def test_routing_is_independent_of_shuffle_count(spark, monkeypatch, routes, fan_out):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    router, rows = send_to_all_routes(spark, routes)
    assert sorted(row.task for row in rows if row.sender is None) == list(range(routes))
    for route in range(routes):
        route_rows = [
            row for row in rows if row.task == route and row.sender is not None
        ]
        senders, values = router.opened((row.sender, row.body) for row in route_rows)
        expected = [
            (i, 1_000 * i + 2 * route + n) for i in range(routes) for n in (0, 1)
        ]
        assert list(zip(senders, values["value"])) == expected


def test_parcel_count_scales_linearly_with_senders(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    for routes in (4, 16):
        _, rows = send_to_all_routes(spark, routes)
        assert sum(row.sender is not None for row in rows) <= 4 * routes


@pytest.mark.parametrize("routes", [1_024, 1_025, 40_000, 1_100_000])
def test_parcels_per_sender_do_not_exceed_max_fan_out(routes):
    values = parcels.records(RECORD_DTYPE, value=np.arange(routes))
    sent = parcels.ShuffleRouter(routes, RECORD_DTYPE).addressed(
        np.arange(routes), 5 << 36, values
    )
    assert len(sent["body"]) <= parcels.MAX_FAN_OUT
