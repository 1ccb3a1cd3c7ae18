"""Idempotent maintenance jobs for the totals table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyvolt.layout import KEY, TAX_REFORM_GROUP
from tallyvolt.operators.batch import select_totals_columns
from tallyvolt.operators.conform import conform_source
from tallyvolt.operators.frames import spread
from tallyvolt.operators.merge import (
    compare_with_source,
    fill_reform_amounts,
    keep_newest,
    lacks_reform_amounts,
    extract_reform_amounts,
    repeated_keys,
)
from tallyvolt.operators.scopes import IdList
from tallyvolt.plans.reporting import RunFolder
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.target import ReloadCounts, Target
from tallyvolt.storage.workspace import scratch

log = logging.getLogger(__name__)

REPAIRABLE_VERDICTS = ("missing", "different", "duplicated")


@dataclass(frozen=True)
class UpsertReport:
    """Counts of new keys inserted and existing keys replaced by an upsert."""

    inserted_keys: int
    replaced_keys: int


def upsert(target: Target, batch_df: DataFrame) -> UpsertReport:
    """Upsert a batch with unique keys, replacing all existing rows for each key."""
    with scratch(batch_df.sparkSession) as scratch_dir:
        updates_df = scratch_dir.keep(batch_df)
        scope = IdList(updates_df)
        replaced_count = target.matching(scope).select(KEY).distinct().count()
        report = UpsertReport(
            target.reload(updates_df, scope).inserted - replaced_count, replaced_count
        )
    log.info("%s", report)
    return report


def deduplicate(table: BucketedTable) -> int:
    """Keep only the latest row per key and return the number of buckets that had duplicates."""
    return table.rewrite(
        lambda version: repeated_keys(table.read(version)), keep_newest
    )


def backfill_reform_columns(
    table: BucketedTable, source_df: DataFrame, load_time: datetime | None = None
) -> int:
    """Backfill IBS and CBS amounts from the source for rows loaded before those columns existed.

    Only documents with the tax reform group are parsed. Returns the number of buckets rewritten.
    """
    load_timestamp = load_time or datetime.now()
    candidates_df = source_df.filter(col("xml_text").contains(TAX_REFORM_GROUP))
    with scratch(source_df.sparkSession) as scratch_dir:
        amounts_df = scratch_dir.keep(
            extract_reform_amounts(conform_source(spread(candidates_df)))
        )
        return table.rewrite(
            lambda version: table.matching(IdList(amounts_df), version).filter(
                lacks_reform_amounts()
            ),
            lambda df: fill_reform_amounts(df, amounts_df, load_timestamp),
        )


def repair(
    target: Target,
    source_df: DataFrame,
    reports: str,
    load_time: datetime | None = None,
) -> ReloadCounts:
    """Reload every valid source document that is missing, duplicated or stale in the target.

    The removal list, including the reason for each key, is written under ``reports``.
    """
    spark = source_df.sparkSession
    folder = RunFolder(spark, reports, "repair_totals")
    comparison_df = compare_with_source(
        conform_source(spread(source_df)), target.read()
    )
    with scratch(spark) as scratch_dir:
        mismatched_df = comparison_df.filter(col("verdict").isin(*REPAIRABLE_VERDICTS))
        repairs_df = scratch_dir.keep(
            select_totals_columns(mismatched_df, load_time, "verdict")
        )
        removal_ids_df = folder.keep("removal_ids", repairs_df.select(KEY, "verdict"))
        counts = target.reload(repairs_df.drop("verdict"), IdList(removal_ids_df))
    log.info("repair deleted %d rows and inserted %d", counts.deleted, counts.inserted)
    return counts
