"""Shuffle billions of small records as compressed payloads, one row per sender-receiver pair.

Using one row per n-gram or text position would cost several times the size of the corpus. However,
senders and receivers both grow with the corpus, so the number of pairs grows quadratically. With
many partitions, records are therefore regrouped in a multi-stage shuffle, where each stage narrows
the range of destination partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

# Maximum payloads per sender; with more, they would be too small to compress well.
MAX_FAN_OUT = 1_024


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into one structured array."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def pack(values: np.ndarray, rising: Sequence[str] = ()) -> bytes:
    """Compress records, transposing them into byte planes so unused high bytes compress well.

    Ascending fields listed in ``rising`` are delta-encoded, leaving fewer significant bytes.
    """
    encoded = values.copy()
    for name in rising:
        encoded[name][1:] -= values[name][:-1]
    planes = encoded.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(body: bytes, dtype: np.dtype, rising: Sequence[str] = ()) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        dtype.itemsize, -1
    )
    values = planes.T.copy().reshape(-1).view(dtype)
    for name in rising:
        values[name] = values[name].cumsum()
    return values


def unpack_all(
    payloads: Iterable[tuple[int, bytes]], dtype: np.dtype, rising: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into parallel arrays of senders and records, ordered by sender."""
    sorted_payloads = sorted(payloads)
    chunks = [unpack(body, dtype, rising) for _, body in sorted_payloads]
    senders = np.array([sender for sender, _ in sorted_payloads], np.int64)
    buffer = b"".join(chunk.view(np.uint8) for chunk in chunks)
    return np.repeat(senders, [len(chunk) for chunk in chunks]), np.frombuffer(
        buffer, dtype
    )


def assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return each key's range index, splitting the uint64 space into ``num_ranges`` equal ranges."""
    return (keys >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)


class ShuffleRouter:
    """Routes records of a single dtype to ``num_routes`` partitions.

    Up to ``MAX_FAN_OUT`` routes need only one shuffle. With more, senders address ranges of
    consecutive routes, and each task in a range repacks the payloads of a subset of senders for
    the smaller ranges within it. Two shuffles support a million routes, and three a billion. The
    delivered records and their order do not depend on the number of shuffles.

    Rows with a null or negative ``sender`` are not payloads and reach their ``route`` unchanged.
    """

    def __init__(self, num_routes: int, dtype: np.dtype, rising: Sequence[str] = ()):
        num_shuffles = next(n for n in count(1) if MAX_FAN_OUT**n >= num_routes)
        fan_out = next(n for n in count(1) if n**num_shuffles >= num_routes)
        self.routes = num_routes
        self._stretch, *self._later_stretches = (
            fan_out**level for level in reversed(range(num_shuffles))
        )
        self._layout, self._rising = dtype, rising
        if self._later_stretches:
            self._layout = np.dtype([*dtype.descr, ("route", "<i4"), ("sender", "<i8")])
            self._rising = (*rising, "route", "sender")

    def addressed(
        self, routes: np.ndarray, sender: int, values: np.ndarray
    ) -> dict[str, list]:
        """Pack records, which must be sorted by route, into ``route``, ``sender`` and ``body``."""
        if not self._later_stretches:
            return self._packed(routes, sender, values)
        fields = {name: values[name] for name in values.dtype.names}
        tagged_records = records(self._layout, **fields, route=routes, sender=sender)
        salt = xxh3_64_intdigest(str(sender).encode())
        return self._packed(
            _select_task_in_range(tagged_records["route"], self._stretch, salt),
            sender,
            tagged_records,
        )

    def delivered(self, rows: DataFrame, route_range: range | None = None) -> DataFrame:
        """Shuffle rows into one partition per route, optionally for one range from ``shares``."""
        stretch = self._stretch
        num_routes = len(route_range) if route_range else self.routes
        if route_range:
            rows = rows.filter(col("route").between(route_range[0], route_range[-1]))
        for next_stretch in self._later_stretches:
            repack = partial(self._repack, stretch=next_stretch)
            rows = _repartition_by_route(rows, num_routes, stretch).mapInArrow(
                repack, rows.schema
            )
            stretch = next_stretch
        return _repartition_by_route(rows, num_routes, stretch)

    def shares(self, max_ranges: int) -> list[range]:
        """Split the routes into at most ``max_ranges`` ranges that can be shuffled sequentially."""
        step = ceil(self.routes / self._stretch / max_ranges) * self._stretch
        return [range(start, start + step) for start in range(0, self.routes, step)]

    def opened(
        self, payloads: Iterable[tuple[int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode payloads into parallel arrays of original senders and records, ordered by sender."""
        senders, values = unpack_all(payloads, self._layout, self._rising)
        if not self._later_stretches:
            return senders, values
        values = _sort_by_field(values, "sender")
        return values["sender"], values

    def _packed(
        self, routes: np.ndarray, sender: int, values: np.ndarray
    ) -> dict[str, list]:
        starts = run_starts(routes)
        bodies = [pack(chunk, self._rising) for chunk in np.split(values, starts)[1:]]
        return {
            "route": routes[starts].tolist(),
            "sender": [sender] * len(bodies),
            "body": bodies,
        }

    def _repack(
        self, batches: Iterator[pa.RecordBatch], stretch: int
    ) -> Iterator[pa.RecordBatch]:
        received = []
        for batch in batches:
            payloads, passthrough_rows = split_payloads(batch)
            received += payloads
            yield passthrough_rows
        if received:
            partition_id = TaskContext.get().partitionId()
            values = _sort_by_field(
                unpack_all(received, self._layout, self._rising)[1], "route"
            )
            repacked = self._packed(
                _select_task_in_range(values["route"], stretch, partition_id),
                partition_id,
                values,
            )
            yield build_record_batch(passthrough_rows.schema, **repacked)


def split_payloads(
    batch: pa.RecordBatch,
) -> tuple[list[tuple[int, bytes]], pa.RecordBatch]:
    """Split a batch into its ``(sender, body)`` payloads and the remaining rows."""
    is_payload = batch["sender"].fill_null(-1).to_numpy() >= 0
    payload_rows = batch.filter(is_payload)
    return list(
        zip(payload_rows["sender"].to_pylist(), payload_rows["body"].to_pylist())
    ), batch.filter(~is_payload)


def _repartition_by_route(rows: DataFrame, num_routes: int, stretch: int) -> DataFrame:
    num_partitions = num_routes + -num_routes % stretch
    return rows.repartitionById(num_partitions, col("route") % num_partitions)


def _select_task_in_range(routes: np.ndarray, stretch: int, salt: int) -> np.ndarray:
    """Return the task that ``salt`` selects within each route's range of ``stretch`` routes."""
    return routes // stretch * stretch + salt % stretch


def _sort_by_field(values: np.ndarray, field: str) -> np.ndarray:
    return values.take(np.argsort(values[field], kind="stable"))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the other schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
