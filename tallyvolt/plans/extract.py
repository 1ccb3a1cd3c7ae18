"""The extract stage: write source documents to the staging area as tar files and receipts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sha2, when

from tallyvolt import runs
from tallyvolt.layout import RECEIPT_KEY
from tallyvolt.operators.archives import member_key, members
from tallyvolt.operators.frames import cast_to_schema, spread
from tallyvolt.sources.extractions import archive_prefix, archive_origin
from tallyvolt.sources.staging import RECEIPT_FILE_SCHEMA, StagingArea
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.tar_files import MAX_MEMBERS, publish_drafts, write_drafts
from tallyvolt.storage.workspace import ScratchDir, scratch, generate_unique_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Counts of the archives added and the receipts added or updated by this run, and the mode's
    latest extraction number after it.
    """

    archives: int
    receipts: int
    extraction: int


def extract_to_archives(
    source_df: DataFrame,
    staging: StagingArea,
    mode: str,
    max_members: int = MAX_MEMBERS,
) -> ExtractReport:
    """Archive every source document that has XML, and write a receipt for every source row.

    The source is read once. Documents with a byte-identical copy in a pending archive are skipped,
    so a rerun packs only those that are new, changed or missed by an interrupted run. Documents in
    archives that were already loaded are packed again, since the next load replaces them.
    """
    staging.archive_lists.require_settled(runs.require_known(mode))
    with scratch(staging.spark) as scratch_dir:
        documents_df = spread(source_df)
        pending_df, origins = _list_pending_archives(staging, mode)
        if origins:
            documents_df = _exclude_landed_xml(
                documents_df, members(staging.unpack(pending_df, origins, scratch_dir))
            )
        return land_documents(documents_df, staging, mode, bool(origins), max_members)


def land_documents(
    source_df: DataFrame,
    staging: StagingArea,
    mode: str,
    joins_waiting: bool,
    max_members: int = MAX_MEMBERS,
) -> ExtractReport:
    """Write the source rows as the mode's next extraction, regardless of what has already landed.

    Each extraction has one receipt folder. If ``joins_waiting`` is set, the source receipts are
    upserted into those of the pending archives and the merged result is written to that folder. An
    archive gets its ``.tar`` name only once it is complete and its receipts are in place. Run only
    one extraction per mode at a time.
    """
    fs = FileSystemClient(staging.spark, staging.root)
    latest_no = staging.latest_extraction(mode)
    loaded_no = staging.archive_lists.loaded_extraction(mode)
    extraction_no = max(latest_no, loaded_no) + 1
    landing_dir = staging.landing.folder(mode)
    temp_dir = f"{staging.landing.root}/_drafts-{generate_unique_name()}"
    fs.make_folder(landing_dir)
    fs.make_folder(temp_dir)
    try:
        with scratch(staging.spark) as scratch_dir:
            documents_df = source_df.select(
                "nsu", "received_at", "sts_situacao", "xml_text"
            )
            prefix = archive_prefix(extraction_no)
            packed_df = scratch_dir.keep(
                write_drafts(documents_df, fs.uri(temp_dir), prefix, max_members)
            )
            receipts_df = changed_df = _to_receipts(packed_df)
            if latest_no > loaded_no:
                pending_receipts_df = staging.extraction_receipts(mode, latest_no)
                changed_df = receipts_df.subtract(pending_receipts_df)
                if joins_waiting:
                    receipts_df = receipts_df.union(
                        pending_receipts_df.join(receipts_df, RECEIPT_KEY, "left_anti")
                    )
            changed_count = changed_df.count()
            if (
                latest_no > loaded_no
                and not changed_count
                and packed_df.dropna(subset="archive_name").isEmpty()
            ):
                return _log_report(ExtractReport(0, 0, latest_no))
            receipts_df.write.parquet(f"{temp_dir}/receipts")
            staging.put_receipts(mode, extraction_no, f"{temp_dir}/receipts")
            archive_count = publish_drafts(
                packed_df, fs.uri(temp_dir), fs.uri(landing_dir)
            )
    finally:
        fs.remove_own(temp_dir)
    return _log_report(ExtractReport(archive_count, changed_count, extraction_no))


def read_landed_members(staging: StagingArea, mode: str) -> DataFrame:
    """Return the mode's pending XML members, with ``nsu`` derived from each member's name."""
    entries_df = staging.unpack(
        *_list_pending_archives(staging, mode), ScratchDir(staging.spark)
    )
    return members(entries_df).withColumn("nsu", member_key())


def _list_pending_archives(
    staging: StagingArea, mode: str
) -> tuple[DataFrame, list[int]]:
    """Return a listing of the pending archives, and their distinct origins."""
    archives_df = staging.archive_lists.pending(mode)
    return archives_df, archives_df.agg(collect_set(archive_origin())).first()[0]


def _exclude_landed_xml(source_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    landed_by_digest = landed_df.groupBy(
        member_key().alias("nsu"), sha2("content", 256).alias("digest")
    )
    hashed_df = source_df.withColumn("digest", sha2("xml_text", 256))
    unmatched_xml = when(col("count").isNull(), col("xml_text"))
    joined_df = hashed_df.join(landed_by_digest.count(), ["nsu", "digest"], "left")
    return joined_df.withColumn("xml_text", unmatched_xml)


def _to_receipts(packed_df: DataFrame) -> DataFrame:
    receipts_df = packed_df.drop("archive_name").toDF(*RECEIPT_FILE_SCHEMA.names)
    return cast_to_schema(receipts_df, RECEIPT_FILE_SCHEMA)


def _log_report(report: ExtractReport) -> ExtractReport:
    log.info("%s", report)
    return report
