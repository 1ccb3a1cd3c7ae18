"""Input sources for the load job: find each mode's pending input and mark it as consumed."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tallyvolt import runs
from tallyvolt.functions.times import timestamp_literal
from tallyvolt.layout import MODE
from tallyvolt.operators.archives import only_archives
from tallyvolt.operators.batch import filter_by_mode
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.scopes import Scope
from tallyvolt.operators.xml import parse_archives, parse_members
from tallyvolt.sources.archive_lists import ArchiveManifest
from tallyvolt.sources.extractions import DELIVERED_ORIGIN
from tallyvolt.sources.landing import ARCHIVE_PATTERN, FILE_IDENTITY_COLUMNS
from tallyvolt.sources.snapshot import Snapshot
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.target import Target, IdempotencyMarker
from tallyvolt.storage.workspace import ScratchDir

log = logging.getLogger(__name__)


class InputBatch(ABC):
    """Input for a single load. Each part is read on demand."""

    @abstractmethod
    def parsed_archives(
        self, paths: Iterable[str], scratch_dir: ScratchDir
    ) -> DataFrame:
        """Return the parsed archive entries, for loads that read archives directly."""

    @abstractmethod
    def documents(self) -> DataFrame:
        """Return the staged documents in their nested schema."""

    @abstractmethod
    def receipts(self) -> DataFrame:
        """Return the receipts for this batch's documents."""

    def claim(self) -> IdempotencyMarker | None:
        """Record the intent to commit and return the marker that flags this input as consumed."""
        return None

    def gave_no_rows(self) -> None:
        """Handle an empty batch, for which no commit takes place."""


class LoadInputs(Protocol):
    def settle(self, mode: str, target: Target) -> None:
        """Resolve an open claim by checking the target for whether its input was consumed."""

    def waiting(
        self, mode: str, from_archives: bool, scratch_dir: ScratchDir
    ) -> InputBatch | None:
        """Return the mode's next input batch, or None if the load should be skipped."""

    def obstacle(self, mode: str, from_archives: bool, target: Target) -> str | None:
        """Return the reason a load into the target would find no input, or None. Read-only."""

    def removal_ids(self, mode: str) -> DataFrame | Scope:
        """Return the keys to delete, as a DataFrame with an ``id_nf3e`` column or as a scope."""


@dataclass(frozen=True)
class FolderInputs:
    """A staging area plus, for list mode, a table of ``id_nf3e`` with an optional ``run_mode``.

    A mode has input if a file matching ``waiting_pattern`` has landed and is not yet consumed.
    Documents written by the parsing stage are eligible only while their source archives are
    pending, and any later extraction invalidates them. Documents written by an external tool are
    assumed to cover the files that had landed by the time they were written.
    """

    staging: StagingArea
    removal_list: DataFrame | Scope | None = None
    waiting_pattern: str = ARCHIVE_PATTERN

    def settle(self, mode: str, target: Target) -> None:
        self.staging.archive_lists.settle(mode, target)

    def waiting(
        self, mode: str, from_archives: bool, scratch_dir: ScratchDir
    ) -> InputBatch | None:
        if not self.staging.landing.has_archives(mode, self.waiting_pattern):
            return None
        staged_manifest = None if from_archives else self.staging.staged_list(mode)
        if staged_manifest is None:
            cutoff_time = None if from_archives else self.staging.staged_at(mode)
            manifest = self.staging.take_pending(
                mode, self.waiting_pattern, cutoff_time
            )
            return manifest and _FolderInputBatch(self.staging, manifest)
        if staged_manifest.extraction != self.staging.latest_extraction(mode):
            log.warning(
                "mode %s has to be staged again, as an extraction has followed", mode
            )
            return None
        manifests = self.staging.archive_lists
        pending_df = manifests.archives_of(staged_manifest).join(
            manifests.pending(mode), FILE_IDENTITY_COLUMNS, "left_semi"
        )
        if not (pending_count := pending_df.count()):
            return None
        path_filter_df = (
            None
            if pending_count == staged_manifest.archives
            else scratch_dir.keep(pending_df.select("file_path"))
        )
        return _FolderInputBatch(self.staging, staged_manifest, path_filter_df)

    def obstacle(self, mode: str, from_archives: bool, target: Target) -> str | None:
        if not self.staging.landing.has_archives(mode, self.waiting_pattern):
            return runs.NO_INPUT
        files_df = self.staging.archive_lists.waiting_files(
            mode, self.waiting_pattern, target
        )
        ready_df = (
            files_df if from_archives else self._staged_part(files_df, mode, target)
        )
        if not ready_df.isEmpty():
            return None
        return (
            runs.NO_INPUT
            if ready_df is files_df or files_df.isEmpty()
            else runs.NOT_STAGED
        )

    def _staged_part(self, files_df: DataFrame, mode: str, target: Target) -> DataFrame:
        """Return the pending files covered by the mode's staged documents."""
        manifests = self.staging.archive_lists
        staged_manifest = self.staging.staged_list(mode)
        if (
            staged_manifest
            and staged_manifest.extraction == self.staging.latest_extraction(mode)
        ):
            pending_df = manifests.pending(mode, target)
            return manifests.archives_of(staged_manifest).join(
                pending_df, FILE_IDENTITY_COLUMNS, "left_semi"
            )
        if not staged_manifest and (staged_at := self.staging.staged_at(mode)):
            return files_df.filter(files_df.modified_at <= timestamp_literal(staged_at))
        return files_df.limit(0)

    def removal_ids(self, mode: str) -> DataFrame | Scope:
        if self.removal_list is None:
            raise ValueError(f"mode {mode} needs a removal list")
        has_mode_column = (
            isinstance(self.removal_list, DataFrame)
            and MODE in self.removal_list.columns
        )
        return (
            filter_by_mode(self.removal_list, mode)
            if has_mode_column
            else self.removal_list
        )


@dataclass(frozen=True)
class _FolderInputBatch(InputBatch):
    staging: StagingArea
    taken: ArchiveManifest
    only_archives: DataFrame | None = None

    def parsed_archives(
        self, paths: Iterable[str], scratch_dir: ScratchDir
    ) -> DataFrame:
        archives_df = self.staging.archive_lists.archives_of(self.taken)
        return parse_members(
            self.staging.unpack(archives_df, self.taken.origins, scratch_dir), paths
        )

    def documents(self) -> DataFrame:
        documents_df = self.staging.scan_documents(self.taken.mode)
        if self.only_archives is None:
            return documents_df
        return skew_lookup_join(
            documents_df, self.only_archives, "file_path", "left_semi"
        )

    def receipts(self) -> DataFrame:
        return self.staging.receipts_of(self.taken)

    def claim(self) -> IdempotencyMarker:
        self.staging.archive_lists.claim(self.taken)
        return self.staging.archive_lists.mark_of(self.taken)

    def gave_no_rows(self) -> None:
        """Consume extracted input, whose receipts are complete; other receipts may arrive late."""
        if self.taken.origins and DELIVERED_ORIGIN not in self.taken.origins:
            self.staging.archive_lists.use_up(self.taken)


@dataclass(frozen=True)
class SnapshotInputs:
    """Inputs from snapshot tables, which contain all modes and are never marked as consumed.

    If given, ``removal_list`` overrides the snapshot's removal list.
    """

    snapshot: Snapshot
    removal_list: Scope | None = None

    def settle(self, mode: str, target: Target) -> None:
        """Do nothing, since snapshots are read-only."""

    def has_archives(self, mode: str) -> bool:
        return not only_archives(
            filter_by_mode(self.snapshot.landing_files(), mode)
        ).isEmpty()

    def waiting(
        self, mode: str, from_archives: bool, scratch_dir: ScratchDir
    ) -> InputBatch | None:
        return (
            _SnapshotInputBatch(self.snapshot, mode)
            if self.has_archives(mode)
            else None
        )

    def obstacle(self, mode: str, from_archives: bool, target: Target) -> str | None:
        return None if self.has_archives(mode) else runs.NO_INPUT

    def removal_ids(self, mode: str) -> DataFrame | Scope:
        return self.removal_list or filter_by_mode(self.snapshot.removal_ids(), mode)


@dataclass(frozen=True)
class _SnapshotInputBatch(InputBatch):
    snapshot: Snapshot
    mode: str

    def parsed_archives(
        self, paths: Iterable[str], scratch_dir: ScratchDir
    ) -> DataFrame:
        return parse_archives(
            filter_by_mode(self.snapshot.landing_files(), self.mode), paths
        )

    def documents(self) -> DataFrame:
        return filter_by_mode(self.snapshot.parsed_docs(), self.mode)

    def receipts(self) -> DataFrame:
        return filter_by_mode(self.snapshot.receipts(), self.mode)
