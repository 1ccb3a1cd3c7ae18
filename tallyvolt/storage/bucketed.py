"""A table range-partitioned by key into buckets, so that a reload rewrites only a few of them.

If rows have a receipt time, each version also records a time range covering each bucket,
so that a time-based reload can prune the buckets outside its scope.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    raise_error,
)
from pyspark.sql.types import StructType

from tallyvolt.layout import KEY, RECEIVED_AT
from tallyvolt.operators.frames import (
    cast_to_schema,
    repartition_for_write,
    create_small_df,
    union_by_name,
)
from tallyvolt.operators.scopes import IdList, Scope
from tallyvolt.storage.target import (
    MissingKeyError,
    ReloadCounts,
    Target,
    IdempotencyMarker,
)
from tallyvolt.storage.versioned import (
    CommitConflictError,
    Version,
    VersionedTable,
    StagedWrite,
)

BUCKET = "bucket"
DENSE_BUCKET_WIDTH = 10_000_000
ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 8
MAX_COMMIT_ATTEMPTS = 20
MAX_KEY_SPANS = 32

# Maps each bucket folder to its min and max receipt time as ISO strings; empty if all are null.
BucketTimeRanges = Mapping[str, list[str]]
_TIME_RANGES_PROPERTY = "receipt times"


def estimate_bucket_width(df: DataFrame, key: str = KEY) -> int:
    """Estimate from the key density a width that gives a few million rows per bucket.

    Extreme keys are ignored, or one outlier would put all other keys into a single bucket.
    """
    count, key_range = df.agg(
        F.count(key), percentile_approx(key, [0.02, 0.98], 200)
    ).first()
    if not count:
        return DENSE_BUCKET_WIDTH
    num_buckets = max(MIN_BUCKETS, count // ROWS_PER_BUCKET)
    return max(DENSE_BUCKET_WIDTH, (key_range[1] - key_range[0]) // num_buckets)


def bucket_of(key: str, width: int) -> Column:
    """Return floor(key / width) in integer arithmetic, as keys can exceed a double's precision."""
    return expr(f"`{key}` div {width} - int(`{key}` % {width} < 0)")


class BucketedTable(Target):
    """A versioned table with a non-null integer key.

    An insert-only change adds a folder to a bucket instead of rewriting it. Once a bucket has
    ``max_folders``, they are compacted into one. Concurrent writers are supported.

    ``width`` is the number of keys per bucket, applied when the table is created or overwritten.
    By default it is estimated from the key density.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = KEY,
        width: int | None = None,
        max_folders: int = 16,
    ):
        self.key = key
        self._new_width = width
        self.max_folders = max_folders
        self.versions = VersionedTable(spark, path, BUCKET)

    def exists(self) -> bool:
        return self.versions.exists()

    def version(self) -> Version:
        """Return the latest version. Reuse it across reads for a consistent snapshot."""
        return self.versions.version()

    def width(self) -> int:
        """Return the number of consecutive keys per bucket."""
        return self.version().properties["width"]

    def replace_all(self, df: DataFrame) -> BucketedTable:
        """Create or overwrite the table with the given rows."""
        width = self._new_width or estimate_bucket_width(df, self.key)
        clustered_df = self._clustered(df, width)
        write = self.versions.write(clustered_df)
        properties = {
            "width": width,
            _TIME_RANGES_PROPERTY: self._spans_of(write, clustered_df.schema),
        }
        self.versions.adopt(write, clustered_df.schema, properties=properties)
        return self

    def create_if_missing(self, template_df: DataFrame) -> BucketedTable:
        """Create an empty table with the schema of ``template_df`` if none exists."""
        if not self.exists():
            width = self._new_width or DENSE_BUCKET_WIDTH
            schema = template_df.withColumn(BUCKET, bucket_of(self.key, width)).schema
            with suppress(CommitConflictError):
                self.versions.commit(Version(0, schema, properties={"width": width}))
        return self

    def read(
        self, version: Version | None = None, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        names = None if buckets is None else _folder_names(buckets)
        return self.versions.read(version, names).drop(BUCKET)

    def matching(self, scope: Scope, version: Version | None = None) -> DataFrame:
        """Return the rows in scope, pruning buckets that cannot contain a match."""
        version = version or self.version()
        width = version.properties["width"]
        if isinstance(scope, IdList):
            candidate_buckets = self.stored_buckets_of(scope.ids, version)
        else:
            stored_buckets = map(_parse_bucket_number, version.partitions)
            in_key_range = (
                n
                for n in stored_buckets
                if scope.may_reach(n * width, (n + 1) * width - 1)
            )
            candidate_buckets = {
                n for n in in_key_range if _bucket_may_overlap_scope(scope, version, n)
            }
        return scope.matches(self.read(version, candidate_buckets))

    def around(self, keys_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Return all stored rows with keys in ``keys_df``, and possibly rows between those keys.

        Only the matching buckets are read. Their key ranges are pushed down to the scan to skip
        files and pages, so looking up a few recent keys is cheap regardless of bucket size.
        """
        version = version or self.version()
        key_ranges_df = keys_df.groupBy(self.bucket_column(version)).agg(
            F.min(self.key), F.max(self.key)
        )
        bucket_ranges = _filter_to_stored_buckets(key_ranges_df, version).collect()
        merged_ranges = _merge_ranges(
            sorted(row[1:] for row in bucket_ranges), MAX_KEY_SPANS
        )
        predicates = (
            f"`{self.key}` BETWEEN {first}L AND {last}L"
            for first, last in merged_ranges
        )
        return self.read(version, [row[0] for row in bucket_ranges]).filter(
            " OR ".join(predicates) or "false"
        )

    def count_by_bucket(self, version: Version | None = None) -> DataFrame:
        """Count the rows stored in each bucket's folders."""
        return self.versions.read(version).groupBy(BUCKET).count()

    def buckets_of(self, keys_df: DataFrame, version: Version) -> set[int]:
        """Return the buckets that the given keys map to."""
        buckets_df = keys_df.select(self.bucket_column(version)).distinct()
        return {row[0] for row in buckets_df.collect() if row[0] is not None}

    def stored_buckets_of(self, keys_df: DataFrame, version: Version) -> set[int]:
        """Restrict ``buckets_of`` to stored buckets, so outlier keys cannot inflate the result."""
        buckets_df = keys_df.select(self.bucket_column(version)).distinct()
        return {
            row[0] for row in _filter_to_stored_buckets(buckets_df, version).collect()
        }

    def has(self, marker: IdempotencyMarker) -> bool:
        return self.exists() and _is_marker_committed(self.version(), marker)

    @contextmanager
    def begin_reload(
        self, batch_df: DataFrame, scope: Scope
    ) -> Iterator[_BucketReload]:
        pending = _BucketReload(self.create_if_missing(batch_df), batch_df, scope)
        try:
            pending.catch_up(self.version())
            yield pending
        finally:
            self.versions.discard(pending.uncommitted_writes)

    def append(self, df: DataFrame, marker: IdempotencyMarker | None = None) -> None:
        """Append rows in a single commit, reading them only once."""
        self.create_if_missing(df).extend(lambda version: df, marker)

    def extend(
        self,
        build_rows: Callable[[Version], DataFrame],
        marker: IdempotencyMarker | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows built from the latest version, rebuilding them on a commit conflict.

        ``compact`` may reduce the rows of buckets that are rewritten for reaching ``max_folders``.
        """

        def plan_append(base: Version) -> tuple[set[int], DataFrame]:
            buckets_to_compact = {
                _parse_bucket_number(name)
                for name, writes in base.partitions.items()
                if len(writes) >= self.max_folders
            }
            new_df = build_rows(base)
            if buckets_to_compact:
                new_df = compact(self.read(base, buckets_to_compact)).unionByName(
                    new_df
                )
            return buckets_to_compact, new_df

        self._replace_buckets(plan_append, marker)

    def rewrite(
        self,
        get_affected_keys: Callable[[Version], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        marker: IdempotencyMarker | None = None,
    ) -> int:
        """Rewrite the buckets containing the affected keys by applying ``transform`` to their rows.

        Both callbacks run again on a commit conflict. Returns the number of buckets rewritten.
        """

        def plan_rewrite(base: Version) -> tuple[set[int], DataFrame | None]:
            buckets = self.buckets_of(get_affected_keys(base), base)
            return buckets, transform(self.read(base, buckets)) if buckets else None

        return self._replace_buckets(plan_rewrite, marker)

    def _replace_buckets(
        self,
        build_plan: Callable[[Version], tuple[set[int], DataFrame | None]],
        marker: IdempotencyMarker | None,
    ) -> int:
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = self.version()
            if _is_marker_committed(base, marker):
                return 0
            buckets, df = build_plan(base)
            if df is None:
                return 0
            write = self.write(df, base)
            cleared_version = base.without(_folder_names(buckets))
            new_version = _extend_time_ranges(
                cleared_version, self._spans_of(write, base.schema)
            ).including(write)
            try:
                self.commit(new_version, marker)
            except CommitConflictError:
                self.versions.discard([write])
            else:
                return len(buckets)
        raise CommitConflictError(f"other writers keep changing {self.versions.path}")

    def commit(self, new_version: Version, *markers: IdempotencyMarker | None) -> None:
        """Commit a new version together with its idempotency markers."""
        self.versions.commit(
            new_version.noting(
                {
                    _marker_property_name(marker): marker.step
                    for marker in markers
                    if marker
                }
            )
        )

    def write(self, df: DataFrame, base: Version) -> StagedWrite:
        """Stage rows in new bucket folders, cast to the schema of ``base``, without committing."""
        typed_df = cast_to_schema(df, base.schema[:-1])
        return self.versions.write(self._clustered(typed_df, base.properties["width"]))

    def bucket_column(self, version: Version) -> Column:
        """Return the bucket number expression for the bucket width of ``version``."""
        return bucket_of(self.key, version.properties["width"]).alias(BUCKET)

    def _spans_of(self, write: StagedWrite, schema: StructType) -> BucketTimeRanges:
        if RECEIVED_AT not in schema.names or not write.partitions:
            return {}
        staged_df = self.versions.read(Version(0, schema).including(write))
        time_ranges = (
            staged_df.groupBy(BUCKET)
            .agg(F.min(RECEIVED_AT), F.max(RECEIVED_AT))
            .collect()
        )
        return {
            _folder_name(bucket): _serialize_time_range(*time_range)
            for bucket, *time_range in time_ranges
        }

    def _clustered(self, df: DataFrame, width: int) -> DataFrame:
        null_key_error = raise_error(lit(f"{self.key} must not be null"))
        bucketed_df = df.withColumn(
            BUCKET, coalesce(bucket_of(self.key, width), null_key_error)
        )
        return repartition_for_write(bucketed_df, BUCKET, self.key)


class _BucketReload:
    """A reload that stages its files before committing.

    On a commit conflict, the scope is re-evaluated against the new version and only the buckets
    changed by the other writer are staged again. Concurrent reloads are serializable: the result
    is the same as running them sequentially in commit order.
    """

    def __init__(self, table: BucketedTable, batch_df: DataFrame, scope: Scope):
        self._table = table
        self._batch = batch_df
        self._scope = scope
        self._base: Version | None = None
        self._counts = ReloadCounts()
        self._spans: BucketTimeRanges = {}
        self.uncommitted_writes: set[StagedWrite] = set()
        # Per bucket: the writes whose retained rows were copied, and the resulting staged write.
        self._prepared: dict[int, tuple[list[str], StagedWrite]] = {}

    def catch_up(self, base: Version) -> None:
        """Stage any files still needed to commit on top of ``base``."""
        if self._base is not None and self._base.number == base.number:
            return
        if (
            self._base is not None
            and self._base.properties["width"] != base.properties["width"]
        ):
            self._prepared = {}
        self._base, self._counts = base, self._count(base)
        replaced_writes = {
            bucket: self._replaced_writes(bucket) for bucket in self._counts.by_bucket
        }
        self._prepared = {
            bucket: prepared
            for bucket, prepared in self._prepared.items()
            if prepared[0] == replaced_writes.get(bucket)
        }
        pending_buckets = [
            bucket for bucket in replaced_writes if bucket not in self._prepared
        ]
        if not pending_buckets:
            return
        existing_df = self._table.read(
            base, [bucket for bucket in pending_buckets if replaced_writes[bucket]]
        )
        new_df = self._batch
        if self._prepared:
            new_df = new_df.filter(
                self._table.bucket_column(base).isin(pending_buckets)
            )
        write = self._table.write(
            self._scope.survivors(existing_df).unionByName(new_df), base
        )
        self.uncommitted_writes.add(write)
        self._prepared.update(
            {bucket: (replaced_writes[bucket], write) for bucket in pending_buckets}
        )

    def commit(self, *markers: IdempotencyMarker | None) -> ReloadCounts:
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = self._table.version()
            if any(_is_marker_committed(base, marker) for marker in markers):
                return ReloadCounts()
            self.catch_up(base)
            with suppress(CommitConflictError):
                if self._prepared:
                    self._table.commit(self._changed_version(), *markers)
                self.uncommitted_writes -= self._writes_in_use()
                return self._counts
        raise CommitConflictError(
            f"other writers keep changing {self._table.versions.path}"
        )

    def _count(self, base: Version) -> ReloadCounts:
        bucket_col = self._table.bucket_column(base)
        deletes_df = self._table.matching(self._scope, base)
        received_at = (
            col(RECEIVED_AT) if RECEIVED_AT in base.schema.names else lit(None)
        )
        inserts_df = self._batch.select(
            bucket_col, received_at.cast("timestamp_ntz").alias("time")
        )
        changes_df = union_by_name(
            [deletes_df.select(bucket_col), inserts_df.withColumn("is_new", lit(True))]
        )
        aggregates = (
            count_if(isnull("is_new")),
            F.count("is_new"),
            F.min("time"),
            F.max("time"),
        )
        bucket_stats = changes_df.groupBy(BUCKET).agg(*aggregates).collect()
        by_bucket = {
            bucket: (deletes, inserts) for bucket, deletes, inserts, *_ in bucket_stats
        }
        self._spans = {
            _folder_name(bucket): _serialize_time_range(*time_range)
            for bucket, _, _, *time_range in bucket_stats
        }
        if None in by_bucket:
            raise MissingKeyError(
                f"{by_bucket[None][1]} rows of the batch have no {self._table.key}"
            )
        deleted, inserted = (
            sum(counts[i] for counts in by_bucket.values()) for i in (0, 1)
        )
        return (
            ReloadCounts(deleted, inserted, by_bucket) if inserted else ReloadCounts()
        )

    def _replaced_writes(self, bucket: int) -> list[str]:
        writes = self._base.partitions.get(_folder_name(bucket), [])
        has_deletes = self._counts.by_bucket[bucket][0] > 0
        return writes if has_deletes or len(writes) >= self._table.max_folders else []

    def _writes_in_use(self) -> set[StagedWrite]:
        return {write for _, write in self._prepared.values()}

    def _changed_version(self) -> Version:
        replaced_buckets = [
            bucket
            for bucket, (replaced_writes, _) in self._prepared.items()
            if replaced_writes
        ]
        new_version = _extend_time_ranges(self._base, self._spans).without(
            _folder_names(replaced_buckets)
        )
        for write in self._writes_in_use():
            write_buckets = [
                b
                for b, (_, staged_write) in self._prepared.items()
                if staged_write is write
            ]
            new_version = new_version.including(
                write, only=_folder_names(write_buckets)
            )
        return new_version


def _filter_to_stored_buckets(df: DataFrame, version: Version) -> DataFrame:
    bucket_rows = ((_parse_bucket_number(name),) for name in version.partitions)
    stored_buckets_df = create_small_df(df.sparkSession, bucket_rows, f"{BUCKET} long")
    return df.join(stored_buckets_df, BUCKET, "left_semi")


def _merge_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``max_ranges``, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: max_ranges - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def _serialize_time_range(
    min_time: datetime | None, max_time: datetime | None
) -> list[str]:
    return [
        time.isoformat(timespec="microseconds") for time in (min_time, max_time) if time
    ]


def _extend_time_ranges(version: Version, new_ranges: BucketTimeRanges) -> Version:
    """Extend the time ranges of buckets with new rows, skipping stored buckets that have none."""
    existing_ranges = version.properties.get(_TIME_RANGES_PROPERTY, {})
    time_ranges = {
        name: time_range
        for name, time_range in existing_ranges.items()
        if name in version.partitions
    }
    for name, time_range in new_ranges.items():
        if name in time_ranges or name not in version.partitions:
            times = sorted([*time_ranges.get(name, []), *time_range])
            time_ranges[name] = times[:1] + times[-1:]
    return version.noting({_TIME_RANGES_PROPERTY: time_ranges})


def _bucket_may_overlap_scope(scope: Scope, version: Version, bucket: int) -> bool:
    time_range = version.properties.get(_TIME_RANGES_PROPERTY, {}).get(
        _folder_name(bucket)
    )
    return time_range is None or scope.may_reach_times(
        tuple(map(datetime.fromisoformat, time_range)) or None
    )


def _marker_property_name(marker: IdempotencyMarker) -> str:
    return f"last step of {marker.writer}"


def _is_marker_committed(version: Version, marker: IdempotencyMarker | None) -> bool:
    return (
        marker is not None
        and version.properties.get(_marker_property_name(marker)) == marker.step
    )


def _folder_name(bucket: int) -> str:
    return f"{BUCKET}={bucket}"


def _folder_names(buckets: Iterable[int]) -> Collection[str]:
    return {_folder_name(bucket) for bucket in buckets}


def _parse_bucket_number(folder_name: str) -> int:
    return int(folder_name.removeprefix(f"{BUCKET}="))
