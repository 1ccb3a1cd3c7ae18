"""Parsing stage: convert landed tar files into nested documents for the load job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, sha2, when

from tallyvolt import runs
from tallyvolt.layout import LANDING_SCHEMA, MODE
from tallyvolt.operators.archives import find_corrupt_archives, members, unpack_archives
from tallyvolt.operators.batch import filter_by_mode
from tallyvolt.operators.frames import create_small_df, spread
from tallyvolt.operators.xml import parse_archives, parse_members
from tallyvolt.plans.reporting import CORRUPT_ARCHIVES, RunFolder
from tallyvolt.sources.archive_lists import ArchiveManifest
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.workspace import scratch, generate_unique_name

_CORRUPT_PARTITION = "-damage"


def stage_pending_archives(staging: StagingArea, reports: str, mode: str) -> DataFrame:
    """Stage the mode's pending archives as ``stage_archives`` does. A no-op if none are pending.

    If a later extraction has re-archived a key, only that copy is staged.
    """
    manifest = staging.take_pending(runs.require_known(mode))
    if manifest is None:
        empty_df = unpack_archives(create_small_df(staging.spark, [], LANDING_SCHEMA))
        return members(parse_members(empty_df)).limit(0)
    with scratch(staging.spark) as scratch_dir:
        entries_df = staging.unpack(
            staging.archive_lists.archives_of(manifest), manifest.origins, scratch_dir
        )
        return _publish_partitions(
            parse_members(entries_df), staging, reports, mode, manifest
        )


def stage_archives(
    landing_df: DataFrame, staging: StagingArea, reports: str, mode: str | None = None
) -> DataFrame:
    """Parse the archives for one mode or all modes, overwriting previously staged documents.

    Retired archives are skipped. Malformed members are flagged and staged with their raw bytes,
    and corrupt archives are listed under ``reports``. Returns the staged documents.
    """
    files_df = (
        landing_df
        if mode is None
        else filter_by_mode(landing_df, runs.require_known(mode))
    )
    entries_df = parse_archives(staging.archive_lists.without_retired(files_df))
    return _publish_partitions(entries_df, staging, reports, mode, None)


def unpack_to_table(landing_df: DataFrame, reports: str) -> DataFrame:
    """Store the XML members of all archives as unparsed text and report corrupt archives."""
    folder = RunFolder(landing_df.sparkSession, reports, "unpack_archives")
    entries_df = folder.keep(
        "entries", unpack_archives(spread(landing_df)).drop("content")
    )
    folder.warn_of(CORRUPT_ARCHIVES, find_corrupt_archives(entries_df))
    return members(entries_df)


def _publish_partitions(
    entries_df: DataFrame,
    staging: StagingArea,
    reports: str,
    mode: str | None,
    manifest: ArchiveManifest | None,
) -> DataFrame:
    """Write all entries to temporary partitions in one pass, then rename each mode into place."""
    spark = staging.spark
    fs = FileSystemClient(staging.spark, staging.root)
    temp_dir = f"{staging.root}/_draft-{generate_unique_name()}"

    def read_partitions(folders: list[str]) -> DataFrame:
        existing_paths = [
            escape_glob(folder) for folder in folders if fs.exists(folder)
        ]
        return (
            spark.read.schema(entries_df.schema).parquet(*existing_paths)
            if existing_paths
            else entries_df.limit(0)
        )

    try:
        entries_df.withColumn("part", _partition_value()).write.partitionBy(
            "part"
        ).parquet(temp_dir)
        corrupt_df = find_corrupt_archives(
            read_partitions([f"{temp_dir}/part={_CORRUPT_PARTITION}"])
        )
        RunFolder(spark, reports, "stage_archives", mode).warn_of(
            CORRUPT_ARCHIVES, corrupt_df
        )
        written_modes = {name.partition("=")[2] for name in fs.names(temp_dir)} - {
            "",
            _CORRUPT_PARTITION,
        }
        modes_to_replace = sorted(
            written_modes | ({mode} if mode else staging.staged_modes())
        )
        for name in modes_to_replace:
            if name not in written_modes:
                entries_df.limit(0).write.parquet(f"{temp_dir}/part={name}")
            staging.put_documents(name, f"{temp_dir}/part={name}", manifest)
    finally:
        fs.remove_own(temp_dir)
    return members(
        read_partitions([staging.documents_folder(name) for name in modes_to_replace])
    )


def _partition_value() -> Column:
    """Partition members by mode, or by its hash if the mode is not a safe directory name."""
    mode = col(MODE)
    partition_name = when(mode.rlike(r"\A[A-Za-z0-9]\w{0,63}\z"), mode).otherwise(
        sha2(mode, 224)
    )
    return when(isnull("damage"), partition_name).otherwise(_CORRUPT_PARTITION)
