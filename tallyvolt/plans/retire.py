"""Retire landed archives once all their invoices are verified to be in the totals table.

Verification compares content, so it does not matter which job loaded them. Retiring only updates
metadata: staging skips the archive from then on, and a retention job can safely expire it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from tallyvolt.layout import AMOUNT_PATHS, AMOUNTS, KEY, MODE
from tallyvolt.operators.archives import only_archives
from tallyvolt.operators.conform import conform_documents, sound
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.xml import parse_archives, parse_members
from tallyvolt.plans.reporting import RunFolder
from tallyvolt.sources.archive_lists import ArchiveManifestStore
from tallyvolt.storage.workspace import ScratchDir, scratch

_COUNT_COLUMNS = ("unsound", "loaded", "pending")


def retire_loaded_archives(
    landing_df: DataFrame,
    totals_df: DataFrame,
    manifests: ArchiveManifestStore,
    reports: str,
) -> DataFrame:
    """Retire fully loaded archives and return the status of every archive in ``landing_df``.

    Each XML member, including duplicates, counts as ``unsound`` if invalid, ``loaded`` if a totals
    row matches its key and all its amounts, or ``pending`` otherwise. An archive is ``retired`` if
    it is not ``damaged`` and all its members are loaded, even if it has none. The job is idempotent.
    ``landing_df`` either contains the file bytes or lists the landing area behind ``manifests``.
    """
    spark = landing_df.sparkSession
    paths = AMOUNT_PATHS.values()
    with scratch(spark) as scratch_dir:
        if "file_bytes" in landing_df.columns:
            parsed_df = parse_archives(landing_df, paths)
        else:
            parsed_df = parse_members(
                manifests.landing.ranges.unpack(landing_df, scratch_dir), paths
            )
        verdicts_df = _classify_archives(landing_df, parsed_df, totals_df, scratch_dir)
        verdicts_df = RunFolder(spark, reports, "retire_archives").keep(
            "archives", verdicts_df
        )
    manifests.retire(verdicts_df.filter("retired"))
    return verdicts_df.drop("modified_at")


def _classify_archives(
    landing_df: DataFrame,
    parsed_df: DataFrame,
    totals_df: DataFrame,
    scratch_dir: ScratchDir,
) -> DataFrame:
    entries_df = scratch_dir.keep(
        conform_documents(parsed_df).select(
            "file_path",
            isnotnull("damage").alias("is_damage"),
            "is_sound",
            KEY,
            _amounts_array(),
        )
    )
    errors_df = (
        entries_df.filter(~col("is_sound"))
        .groupBy("file_path")
        .agg(
            count_if(~col("is_damage")).alias("unsound"),
            bool_or("is_damage").alias("damaged"),
        )
    )
    can_retire = ~col("damaged") & (col("unsound") == 0) & (col("pending") == 0)
    return (
        only_archives(landing_df)
        .select("file_path", MODE, "modified_at")
        .join(errors_df, "file_path", "left")
        .join(_count_loaded_members(sound(entries_df), totals_df), "file_path", "left")
        .fillna({**dict.fromkeys(_COUNT_COLUMNS, 0), "damaged": False})
        .select(
            "file_path",
            MODE,
            "modified_at",
            *_COUNT_COLUMNS,
            "damaged",
            can_retire.alias("retired"),
        )
    )


def _count_loaded_members(members_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Count each archive's valid members with and without a matching row in the totals.

    The totals scan is limited to the members' key range, since the table holds years of data.
    """
    min_key, max_key = members_df.agg(F.min(KEY), F.max(KEY)).first()
    loaded_df = (
        totals_df.filter(col(KEY).between(min_key, max_key))
        .select(KEY, _amounts_array())
        .distinct()
    )
    joined_df = skew_lookup_join(
        members_df, loaded_df.withColumn("found", lit(True)), [KEY, "amounts"], "left"
    )
    return joined_df.groupBy("file_path").agg(
        count("found").alias("loaded"), count_if(isnull("found")).alias("pending")
    )


def _amounts_array() -> Column:
    """Combine the amounts into an array for null-safe equality comparison."""
    return array(*AMOUNTS).alias("amounts")
