"""Manifests that track pending landed files so that no load ingests the same input twice.

Archives are never moved or deleted. Before processing pending archives, a job writes a manifest of
the whole landing folder. The load commits the manifest name to the target together with its rows,
which marks every file in the manifest as consumed. Only the last loaded manifest is ever read::

    <mode>/lists/<name>/     path, modification time, size and pending flag of each file
    <mode>/state/            the last loaded manifest, and the one a load is about to commit

A load *claims* its manifest before committing and *settles* the claim afterwards. If it is
interrupted in between, the next load settles the claim by checking the target. No extraction may
start until then.

An archive is retired once all its invoices are found in the totals, whichever job loaded them::

    retired/<name>/          path and modification time of each archive, as Parquet

An archive redelivered under the same name has a new modification time and becomes pending again.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallyvolt.functions.times import timestamp_literal
from tallyvolt.operators.archives import is_archive, only_archives
from tallyvolt.sources.extractions import archive_origin
from tallyvolt.sources.landing import FILE_IDENTITY_COLUMNS, LISTING_SCHEMA, LandingArea
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.target import Target, IdempotencyMarker
from tallyvolt.storage.versioned import VersionedTable
from tallyvolt.storage.workspace import generate_unique_name

_RETIRED_SCHEMA = StructType(
    [LISTING_SCHEMA["file_path"], LISTING_SCHEMA["modified_at"]]
)


class LoadInDoubtError(RuntimeError):
    """Raised when a load was interrupted mid-commit and only the target records the outcome."""


@dataclass(frozen=True)
class ArchiveManifest:
    """Point-in-time summary of a mode's pending input: the ``archives`` count and ``origins``.

    ``extraction`` is the number of the mode's latest extraction at that time.
    """

    mode: str
    name: str
    archives: int
    origins: Sequence[int]
    extraction: int


@dataclass(frozen=True)
class ArchiveManifestStore:
    """Stores manifests of the ``landing`` archives under ``root``. Never opens an archive."""

    landing: LandingArea
    root: str

    def pending(self, mode: str, target: Target | None = None) -> DataFrame:
        """List the mode's archives that are neither consumed nor retired."""
        return only_archives(self.waiting_files(mode, "*", target))

    def waiting_files(
        self, mode: str, pattern: str, target: Target | None = None
    ) -> DataFrame:
        """List the files whose name matches ``pattern`` and that are neither consumed nor retired.

        If ``target`` is given, a manifest committed there by an interrupted load counts as consumed
        even though its claim is still open. This is read-only, so it is safe to call during a load.
        """
        files = self._all_files(mode, target)
        return files.filter(col("is_waiting") & _file_name_matches(pattern)).drop(
            "is_waiting"
        )

    def take_pending(
        self, mode: str, extraction: int, pattern: str, cutoff: datetime | None
    ) -> ArchiveManifest | None:
        """Write and return a manifest, or return None if no pending file name matches ``pattern``.

        Pending files modified after ``cutoff`` (UTC) are left for the next manifest.
        """
        name = generate_unique_name()
        observation = Observation()
        is_pending = col("is_waiting")
        files = self._all_files(mode)
        if cutoff:
            files = files.filter(
                ~is_pending | (col("modified_at") <= timestamp_literal(cutoff))
            )
        files.observe(
            observation,
            count_if(is_pending & _file_name_matches(pattern)).alias("matching"),
            count_if(is_pending & is_archive()).alias("archives"),
            collect_set(when(is_pending & is_archive(), archive_origin())).alias(
                "origins"
            ),
        ).write.parquet(self._list(mode, name))
        metrics = observation.get
        if not metrics["matching"]:
            FileSystemClient(self.landing.spark, self.root).remove_own(
                self._list(mode, name)
            )
            return None
        return ArchiveManifest(
            mode, name, metrics["archives"], sorted(metrics["origins"]), extraction
        )

    def archives_of(self, manifest: ArchiveManifest) -> DataFrame:
        """List the archives that were pending when the manifest was written."""
        files = self._read_list(manifest.mode, manifest.name)
        return only_archives(files).filter("is_waiting").drop("is_waiting")

    def mark_of(self, manifest: ArchiveManifest) -> IdempotencyMarker:
        """Return the idempotency marker a load commits with its rows to consume the manifest."""
        root = FileSystemClient(self.landing.spark, self.root).qualified(self.root)
        return IdempotencyMarker(f"{root}/{manifest.mode}", manifest.name)

    def claim(self, manifest: ArchiveManifest) -> None:
        """Record that a load is about to commit the manifest's marker."""
        claim = {"list": asdict(manifest), "mark": asdict(self.mark_of(manifest))}
        self._state(manifest.mode).note({"claim": claim})

    def settle(self, mode: str, target: Target) -> None:
        """Resolve any open claim, consuming its manifest only if the target has its marker."""
        if claim := self._state(mode).properties().get("claim"):
            if target.has(IdempotencyMarker(**claim["mark"])):
                self.use_up(ArchiveManifest(**claim["list"]))
            else:
                self._state(mode).note({"claim": None})

    def use_up(self, manifest: ArchiveManifest) -> None:
        changes = {
            "used": manifest.name,
            "extraction": manifest.extraction,
            "claim": None,
        }
        self._state(manifest.mode).note(changes)

    def require_settled(self, mode: str) -> None:
        if self._state(mode).properties().get("claim"):
            raise LoadInDoubtError(
                f"a load of mode {mode} has not ended; let it end or run it again"
            )

    def loaded_extraction(self, mode: str) -> int:
        """Return the number of the last extraction whose receipts a load consumed, or 0 if none."""
        return self._state(mode).properties().get("extraction", 0)

    def unretired(self, mode: str) -> DataFrame:
        """List the mode's archives that are not retired, whether or not they have been loaded."""
        return self.without_retired(only_archives(self.landing.listing(mode)))

    def without_retired(self, files: DataFrame) -> DataFrame:
        """Filter out the rows of ``files`` that refer to retired archives."""
        if not self._has_retired():
            return files
        return files.join(self._retired(), _RETIRED_SCHEMA.names, "left_anti").select(
            *files.columns
        )

    def retire(self, archives: DataFrame) -> None:
        """Retire archives not yet retired. Rows are independent, so a partial write is safe."""
        to_retire = self.without_retired(archives.select(*_RETIRED_SCHEMA.names))
        if not to_retire.isEmpty():
            to_retire.write.parquet(f"{self.root}/retired/{generate_unique_name()}")

    def _all_files(self, mode: str, target: Target | None = None) -> DataFrame:
        files = self.landing.listing(mode).withColumn("is_waiting", lit(True))
        processed_listings = [self._retired().distinct()] if self._has_retired() else []
        if last_consumed := self._last_used(mode, target):
            processed_listings.append(
                self._read_list(mode, last_consumed).select(*FILE_IDENTITY_COLUMNS)
            )
        for listing in processed_listings:
            files = files.join(
                listing.withColumn("is_done", lit(True)), listing.columns, "left"
            )
            files = files.withColumn(
                "is_waiting", col("is_waiting") & isnull("is_done")
            )
            files = files.select(*LISTING_SCHEMA.names, "is_waiting")
        return files

    def _last_used(self, mode: str, target: Target | None) -> str | None:
        state = self._state(mode).properties()
        claim = state.get("claim")
        if (
            claim
            and target is not None
            and target.has(IdempotencyMarker(**claim["mark"]))
        ):
            return claim["list"]["name"]
        return state.get("used")

    def _has_retired(self) -> bool:
        return bool(
            FileSystemClient(self.landing.spark, self.root).last_name(
                f"{self.root}/retired"
            )
        )

    def _retired(self) -> DataFrame:
        reader = self.landing.spark.read.schema(_RETIRED_SCHEMA)
        return reader.parquet(f"{escape_glob(self.root)}/retired/*")

    def _state(self, mode: str) -> VersionedTable:
        return VersionedTable(self.landing.spark, f"{self.root}/{mode}/state", "list")

    def _read_list(self, mode: str, name: str) -> DataFrame:
        schema = StructType(list(LISTING_SCHEMA)).add("is_waiting", "boolean")
        return self.landing.spark.read.schema(schema).parquet(
            escape_glob(self._list(mode, name))
        )

    def _list(self, mode: str, name: str) -> str:
        return f"{self.root}/{mode}/lists/{name}"


def _file_name_matches(pattern: str) -> Column:
    return substring_index("file_path", "/", -1).rlike(
        rf"\A{fnmatch.translate(pattern)}"
    )
