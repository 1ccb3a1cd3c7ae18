"""Per-mode extraction numbers, which are encoded in archive file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    collect_set,
    explode,
    lit,
    regexp_extract,
)

from tallyvolt.operators.archives import member_key
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.storage.workspace import ScratchDir

# Origin of archives delivered externally rather than produced by this library's extractions.
DELIVERED_ORIGIN = 0


def archive_prefix(extraction_id: int) -> str:
    return f"x{extraction_id:08d}-"


def archive_origin() -> Column:
    """Parse the extraction number from ``file_path``, defaulting to ``DELIVERED_ORIGIN``."""
    extraction_id = regexp_extract(
        "file_path", r"/x([0-9]{8})--?[0-9]+-[0-9a-f]{32}\.tar\z", 1
    )
    return coalesce(extraction_id.try_cast("int"), lit(DELIVERED_ORIGIN))


def in_force(
    entries_df: DataFrame, index_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Drop archive members whose key also appears in a later extraction.

    ``index_df`` lists the same members without content. Duplicates within one origin are kept.
    """
    version_cols = {"_member_key": member_key(), "_origin": archive_origin()}
    versions_df = index_df.withColumns(version_cols).select(*version_cols)
    origins_df = (
        versions_df.dropna()
        .groupBy("_member_key")
        .agg(collect_set("_origin").alias("all"))
    )
    older_origin = explode(array_remove("all", array_max("all"))).alias("_origin")
    superseded_df = scratch.keep(origins_df.select("_member_key", older_origin))
    if superseded_df.isEmpty():
        return entries_df
    latest_df = skew_lookup_join(
        entries_df.withColumns(version_cols),
        superseded_df,
        list(version_cols),
        "left_anti",
        keys_like=versions_df,
    )
    return latest_df.select(*entries_df.columns)
