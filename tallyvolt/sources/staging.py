"""The staging area: parsed documents and their receipts, waiting to be loaded.

::

    TAR_Files/<mode>/*.tar      the landing area
    <mode>/DF_XML_NF3E/         nested documents as plain Parquet, from this library or another tool
    <mode>/DF_ID_NF3E_X<n>/     receipts from the latest extraction, number n
    <mode>/DF_ID_NF3E*/         any number of externally delivered receipt folders
    <mode>/_replaced/           superseded documents and extraction receipts, for a retention job
    Archive_Lists/              manifests tracking which archives have been loaded
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from tallyvolt.functions.paths import decode_uri_path
from tallyvolt.layout import KEY_TEXT, MODE, RECEIPT_KEY, RECEIPTS_SCHEMA, XML_ROOT
from tallyvolt.operators.flatten import key_text
from tallyvolt.operators.frames import cast_to_schema, lowercase_columns
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.sources.archive_lists import ArchiveManifest, ArchiveManifestStore
from tallyvolt.sources.extractions import DELIVERED_ORIGIN, in_force
from tallyvolt.sources.landing import ARCHIVE_PATTERN, LandingArea
from tallyvolt.sources.mode_folders import ModeFolders
from tallyvolt.sources.tar_ranges import SPLIT_BYTES
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.workspace import ScratchDir, generate_unique_name

# These folder names are a contract with the upstream and downstream stages.
LANDING_FOLDER = "TAR_Files"
DOCUMENTS_FOLDER = "DF_XML_NF3E"
RECEIPTS_PREFIX = "DF_ID_NF3E"

ARCHIVE_LISTS_FOLDER = "Archive_Lists"
RECEIPT_FILE_SCHEMA = StructType(RECEIPTS_SCHEMA.fields[:3])

_EXTRACTION_PREFIX = f"{RECEIPTS_PREFIX}_X"
_EXTRACTION_DIGITS = 8
# Written alongside documents staged by this library; records their source archive manifest.
_STAGED_MARKER_FILE = "_staged.json"


@dataclass(frozen=True)
class StagingArea:
    """Manages the staging folders under ``root``."""

    spark: SparkSession
    root: str
    mode_folders: ModeFolders = field(default_factory=ModeFolders)
    split_bytes: int = SPLIT_BYTES

    @property
    def landing(self) -> LandingArea:
        root = f"{self.root}/{LANDING_FOLDER}"
        return LandingArea(self.spark, root, self.mode_folders, self.split_bytes)

    @property
    def archive_lists(self) -> ArchiveManifestStore:
        return ArchiveManifestStore(self.landing, f"{self.root}/{ARCHIVE_LISTS_FOLDER}")

    def take_pending(
        self,
        mode: str,
        pattern: str = ARCHIVE_PATTERN,
        landed_by: datetime | None = None,
    ) -> ArchiveManifest | None:
        """Write a manifest of the mode's pending files if any of them matches ``pattern``."""
        extraction_id = self.latest_extraction(mode)
        return self.archive_lists.take_pending(mode, extraction_id, pattern, landed_by)

    def unpack(
        self, archives_df: DataFrame, origins: Sequence[int], scratch: ScratchDir
    ) -> DataFrame:
        """Unpack the listed archives, keeping only the latest origin's entries for each key."""
        reader = self.landing.ranges
        entries_df = reader.unpack(archives_df, scratch)
        if len(origins) < 2:
            return entries_df
        return in_force(
            entries_df, scratch.keep(reader.index(archives_df, scratch)), scratch
        )

    def documents_folder(self, mode: str) -> str:
        return f"{self._folder(mode)}/{DOCUMENTS_FOLDER}"

    def staged_at(self, mode: str) -> datetime | None:
        """Return the latest modification time of the mode's document files, in UTC."""
        millis = self._files().newest_entry_at(self.documents_folder(mode))
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis) if millis else None

    def put_documents(
        self, mode: str, temp_folder: str, manifest: ArchiveManifest | None
    ) -> None:
        """Publish documents by renaming ``temp_folder``, moving existing ones to ``_replaced``."""
        fs = self._files()
        folder = self.documents_folder(mode)
        marker = {"mode": mode, "list": manifest and asdict(manifest)}
        fs.write_text(f"{temp_folder}/{_STAGED_MARKER_FILE}", json.dumps(marker))
        if fs.exists(folder):
            self._set_aside(
                mode, folder, f"{DOCUMENTS_FOLDER}-{generate_unique_name()}"
            )
        fs.make_folder(self._folder(mode))
        fs.move(temp_folder, folder)

    def staged_modes(self) -> set[str]:
        """Return the modes whose documents were staged by this library rather than another tool."""
        marker_paths = self._files().matches(
            f"{escape_glob(self.root)}/*/{DOCUMENTS_FOLDER}/{_STAGED_MARKER_FILE}"
        )
        return {
            json.loads(self._files().read_text(path))["mode"] for path in marker_paths
        }

    def staged_list(self, mode: str) -> ArchiveManifest | None:
        """Return the source archive manifest for the mode's documents, or None if unknown."""
        fs = self._files()
        path = f"{self.documents_folder(mode)}/{_STAGED_MARKER_FILE}"
        manifest_dict = (
            json.loads(fs.read_text(path))["list"] if fs.exists(path) else None
        )
        return manifest_dict and ArchiveManifest(**manifest_dict)

    def scan_documents(self, mode: str) -> DataFrame:
        """Read the mode's nested documents. Fields added in newer files are null for older ones."""
        folder = self.documents_folder(mode)
        reader = self.spark.read.option("mergeSchema", "true")
        documents_df = lowercase_columns(reader.parquet(escape_glob(folder)))
        if self._files().exists(f"{folder}/{_STAGED_MARKER_FILE}"):
            return documents_df.drop("damage")
        xml_cols = [XML_ROOT] if XML_ROOT in documents_df.columns else []
        return documents_df.select(
            key_text(documents_df).alias(KEY_TEXT), *xml_cols, lit(mode).alias(MODE)
        )

    def receipts_folder(self, mode: str, folder_no: int) -> str:
        """Return the folder path for externally delivered receipts."""
        return f"{self._folder(mode)}/{RECEIPTS_PREFIX}_{folder_no}"

    def latest_extraction(self, mode: str) -> int:
        """Return the mode's latest extraction number, or 0 if there is none."""
        folders = self._extraction_folders(mode)
        return int(folders[-1][-_EXTRACTION_DIGITS:]) if folders else 0

    def put_receipts(self, mode: str, extraction_id: int, temp_folder: str) -> None:
        """Publish an extraction's receipts by rename, moving earlier ones to ``_replaced``."""
        previous_folders = self._extraction_folders(mode)
        self._files().make_folder(self._folder(mode))
        self._files().move(
            temp_folder, f"{self._folder(mode)}/{_extraction_name(extraction_id)}"
        )
        for folder in previous_folders:
            self._set_aside(mode, folder, folder.rpartition("/")[2])

    def extraction_receipts(self, mode: str, extraction_id: int) -> DataFrame:
        """Read the receipts written by a single extraction, one per key."""
        folder = f"{self._folder(mode)}/{_extraction_name(extraction_id)}"
        if not self._files().exists(folder):
            folder = f"{self._folder(mode)}/_replaced/{_extraction_name(extraction_id)}"
        return self.spark.read.schema(RECEIPT_FILE_SCHEMA).parquet(escape_glob(folder))

    def receipts_of(self, manifest: ArchiveManifest) -> DataFrame:
        """Read the receipts for a manifest's archives without scanning unrelated extractions.

        This is usually one folder, since each extraction carries forward all pending receipts.
        A resent archive adds its original extraction's receipts, and an externally delivered one
        adds the external receipt folders. If a key appears in several, the latest extraction wins.
        """
        mode = manifest.mode
        last_loaded = self.archive_lists.loaded_extraction(manifest.mode)
        extraction_ids = (
            [manifest.extraction] if manifest.extraction > last_loaded else []
        )
        extraction_ids += [
            origin
            for origin in reversed(manifest.origins)
            if DELIVERED_ORIGIN < origin <= last_loaded
        ]
        dfs = [
            self.extraction_receipts(mode, extraction_id)
            for extraction_id in extraction_ids
        ]
        if DELIVERED_ORIGIN in manifest.origins or not dfs:
            extraction_folders = self._extraction_folders(mode)
            external_folders = [
                path
                for path in self._receipt_folders(mode)
                if path not in extraction_folders
            ]
            if external_folders or not dfs:
                dfs.append(
                    self._read_receipts(external_folders, mode).select(
                        *RECEIPT_FILE_SCHEMA.names
                    )
                )
        return reduce(_upsert_receipts, dfs)

    def scan_receipts(self, mode: str | None = None) -> DataFrame:
        """Read every receipt folder for one or all modes, without deduplicating.

        Each row is tagged with the mode and number of its source folder. Raises FileNotFoundError
        if there are no receipt folders.
        """
        return self._read_receipts(self._receipt_folders(mode), mode)

    def _read_receipts(self, folders: list[str], mode: str | None) -> DataFrame:
        if not folders:
            raise FileNotFoundError(
                f"no receipts for {mode or 'any mode'} below {self.root}"
            )
        raw_df = self.spark.read.parquet(*map(escape_glob, folders))
        receipts_df = lowercase_columns(raw_df.select("*", "_metadata.file_path"))
        path = decode_uri_path(col("file_path"))
        folder_regex = rf"(?s).*/([^/]+)/{RECEIPTS_PREFIX}_?([^/]*)/"
        inferred_mode = self.mode_folders.mode_in(regexp_extract(path, folder_regex, 1))
        return cast_to_schema(
            receipts_df.withColumns(
                {
                    MODE: inferred_mode if mode is None else lit(mode),
                    "folder_no": regexp_extract(path, folder_regex, 2).try_cast("int"),
                }
            ),
            RECEIPTS_SCHEMA,
        )

    def _receipt_folders(self, mode: str | None) -> list[str]:
        mode_glob = "*" if mode is None else escape_glob(self.mode_folders.of(mode))
        return self._files().matches(
            f"{escape_glob(self.root)}/{mode_glob}/{RECEIPTS_PREFIX}*"
        )

    def _extraction_folders(self, mode: str) -> list[str]:
        name_glob = _EXTRACTION_PREFIX + "[0-9]" * _EXTRACTION_DIGITS
        return self._files().matches(f"{escape_glob(self._folder(mode))}/{name_glob}")

    def _set_aside(self, mode: str, folder: str, name: str) -> None:
        self._files().make_folder(f"{self._folder(mode)}/_replaced")
        self._files().move(folder, f"{self._folder(mode)}/_replaced/{name}")

    def _folder(self, mode: str) -> str:
        return f"{self.root}/{self.mode_folders.of(mode)}"

    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.root)


def _extraction_name(extraction_id: int) -> str:
    return f"{_EXTRACTION_PREFIX}{extraction_id:0{_EXTRACTION_DIGITS}d}"


def _upsert_receipts(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Return all ``newer`` receipts plus the ``older`` ones whose key is not in ``newer``."""
    newer_keys_df = newer.select(RECEIPT_KEY).distinct()
    return newer.unionByName(
        skew_lookup_join(older, newer_keys_df, RECEIPT_KEY, "left_anti")
    )
