"""A partitioned Parquet table with atomic commits.

Spark cannot delete from Parquet, and an in-place overwrite loses rows if it is interrupted.
Instead, every write goes to a new directory, and a small versioned manifest lists the directories
that make up the table::

    data/write=<id>/<partition column>=<value>/part-*.parquet
    versions/0000000042/version.json

Committing the next manifest is a single directory rename, which is atomic on HDFS and POSIX file
systems. Directories of older versions are never modified, so readers are isolated from writers.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvolt.operators.frames import create_small_df
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.workspace import generate_unique_name

_MANIFEST_FILE = "version.json"


class TableNotFoundError(LookupError):
    """Raised when no version has been committed at the table path."""


class CommitConflictError(RuntimeError):
    """Raised when a concurrent writer committed first. No part of the failed commit is visible."""


@dataclass(frozen=True)
class StagedWrite:
    """Data files that are written but not part of the table until a version references them."""

    name: str
    partitions: tuple[str, ...]


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    ``partitions`` maps each partition directory name to the writes that contain its rows.
    ``properties`` are committed atomically with the data.
    """

    number: int
    schema: StructType
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    properties: Mapping[str, object] = field(default_factory=dict)

    def without(self, partitions: Collection[str]) -> Version:
        """Return a copy with the given partitions removed."""
        retained = {
            name: writes
            for name, writes in self.partitions.items()
            if name not in partitions
        }
        return replace(self, partitions=retained)

    def including(
        self, staged_write: StagedWrite, only: Collection[str] | None = None
    ) -> Version:
        """Return a copy with a staged write added, limited to the ``only`` partitions if given."""
        updated_partitions = {
            name: [*self.partitions.get(name, []), staged_write.name]
            for name in staged_write.partitions
            if only is None or name in only
        }
        return replace(self, partitions={**self.partitions, **updated_partitions})

    def noting(self, properties: Mapping[str, object]) -> Version:
        """Return a copy with ``properties`` merged into the existing properties."""
        return replace(self, properties={**self.properties, **properties})

    def writes(self) -> set[str]:
        """Return the names of the writes referenced by this version."""
        return {
            name for write_names in self.partitions.values() for name in write_names
        }


class VersionedTable:
    """A versioned table stored at ``path`` and partitioned by ``partition_column``."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.partition_column = partition_column
        self._files = FileSystemClient(spark, path)
        self.path = self._files.qualified(path)
        self._known_number = 0

    def exists(self) -> bool:
        return self._latest_number() > 0

    def _latest_number(self) -> int:
        """Return the latest version number. Lists versions once, then only probes for newer ones."""
        number = self._known_number or int(
            self._files.last_name(f"{self.path}/versions") or 0
        )
        while self._files.exists(self._version_folder(number + 1)):
            number += 1
        self._known_number = number
        return number

    def version(self, number: int | None = None) -> Version:
        """Load the given version, defaulting to the latest."""
        if number is None:
            number = self._latest_number()
            if not number:
                raise TableNotFoundError(f"no table at {self.path}")
        manifest = json.loads(
            self._files.read_text(f"{self._version_folder(number)}/{_MANIFEST_FILE}")
        )
        schema = StructType.fromJson(manifest["schema"])
        return Version(number, schema, manifest["partitions"], manifest["properties"])

    def folders(
        self, version: Version, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """List a version's data directories, for tools that read plain Parquet."""
        partition_names = version.partitions if partitions is None else partitions
        return [
            f"{self._write_folder(write_name)}/{partition}"
            for partition in sorted(partition_names)
            for write_name in version.partitions.get(partition, [])
        ]

    def read(
        self, version: Version | None = None, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally pruned to ``partitions``."""
        version = version or self.version()
        paths = self.folders(version, partitions)
        if not paths:
            return create_small_df(self.spark, [], version.schema)
        schema = StructType(list(version.schema)).add("write", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(escape_glob, paths)).select(*version.schema.names)

    def write(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` in a new directory that is not yet visible to readers."""
        write_name = generate_unique_name()
        write_dir = self._write_folder(write_name)
        try:
            df.write.partitionBy(self.partition_column).parquet(write_dir)
        except Exception:
            self._files.remove_own(write_dir)
            raise
        prefix = f"{self.partition_column}="
        return StagedWrite(
            write_name,
            tuple(n for n in self._files.names(write_dir) if n.startswith(prefix)),
        )

    def commit(self, updated_version: Version) -> Version:
        """Commit ``updated_version`` as the next version after the one it was derived from."""
        next_version = replace(updated_version, number=updated_version.number + 1)
        commit_id = generate_unique_name()
        manifest_json = json.dumps(
            {
                "commit": commit_id,
                "schema": next_version.schema.jsonValue(),
                "partitions": next_version.partitions,
                "properties": next_version.properties,
            }
        )
        draft_dir = f"{self.path}/drafts/{commit_id}"
        version_dir = self._version_folder(next_version.number)
        self._files.write_text(f"{draft_dir}/{_MANIFEST_FILE}", manifest_json)
        self._files.make_folder(f"{self.path}/versions")
        # A rename never overwrites a non-empty directory: if two commits race, the later draft fails
        # to move or ends up nested in the first. Read the manifest back to detect a conflict.
        self._files.rename(draft_dir, version_dir)
        if self._files.read_text(f"{version_dir}/{_MANIFEST_FILE}") != manifest_json:
            self._files.remove_own(draft_dir)
            self._files.remove_own(f"{version_dir}/{commit_id}")
            raise CommitConflictError(
                f"version {next_version.number} of {self.path} exists already"
            )
        self._known_number = next_version.number
        return next_version

    def publish(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> Version:
        """Write and commit ``df``, overwriting the table or only the ``replacing`` partitions."""
        return self.adopt(self.write(df), df.schema, replacing, properties)

    def adopt(
        self,
        staged_write: StagedWrite,
        schema: StructType,
        replacing: Collection[str] | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> Version:
        """Commit a staged write with the same semantics as ``publish``, retrying on conflict."""
        while True:
            base_version = self.version() if self.exists() else Version(0, schema)
            pruned_version = base_version.without(
                base_version.partitions if replacing is None else replacing
            )
            updated_version = replace(pruned_version, schema=schema).including(
                staged_write
            )
            try:
                return self.commit(updated_version.noting(properties or {}))
            except CommitConflictError:
                continue

    def properties(self) -> Mapping[str, object]:
        """Return the latest version's properties, or an empty mapping if the table does not exist."""
        return self.version().properties if self.exists() else {}

    def note(self, properties: Mapping[str, object]) -> None:
        """Update table properties in a metadata-only commit."""
        schema = self.version().schema if self.exists() else StructType()
        self.adopt(StagedWrite("", ()), schema, (), properties)

    def discard(self, staged_writes: Collection[StagedWrite]) -> None:
        """Delete writes staged by this run that the latest version does not reference."""
        referenced_writes = (
            self.version().writes() if staged_writes and self.exists() else set()
        )
        for staged_write in staged_writes:
            if staged_write.name not in referenced_writes:
                self._files.remove_own(self._write_folder(staged_write.name))

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories not referenced by the last ``keep_versions`` versions.

        Intended for a retention job. The result includes in-progress writes, so expire by age.
        """
        latest_number = self.version().number
        retained_numbers = range(
            max(1, latest_number - keep_versions + 1), latest_number + 1
        )
        referenced_dirs = {
            path for n in retained_numbers for path in self.folders(self.version(n))
        }
        write_dirs = [
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        ]
        partition_dirs = [
            f"{d}/{name}"
            for d in write_dirs
            for name in self._files.names(d)
            if "=" in name
        ]
        return [path for path in partition_dirs if path not in referenced_dirs]

    def _write_folder(self, name: str) -> str:
        return f"{self.path}/data/write={name}"

    def _version_folder(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}"
