"""Verify that the documents in a requested key range landed intact, and resend any that did not.

A load deletes its entire key range, so a document lost or altered in transit would end up missing
or incorrect in the totals. The verification shuffles only digests.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, sha2, when

from tallyvolt import runs
from tallyvolt.layout import MODE
from tallyvolt.operators.archives import find_corrupt_archives, member_key
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.operators.scopes import KeyRange
from tallyvolt.plans.extract import land_documents
from tallyvolt.plans.parallel import run_in_parallel
from tallyvolt.plans.reporting import CORRUPT_ARCHIVES, RunFolder
from tallyvolt.sources.extractions import archive_origin
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.workspace import ScratchDir, scratch

INTACT = "intact"
ALTERED = "altered"
LOST = "lost"

_VERDICT_SCHEMA = (
    f"{MODE} string, nsu long, verdict string, copies_before long, faithful_after long"
)


def resend_requested_ranges(
    read_source: Callable[[KeyRange], DataFrame],
    staging: StagingArea,
    control: RunControl,
    reports: str,
    routine: int = runs.TOTALS_ROUTINE,
) -> DataFrame:
    """Run ``resend_lost_documents`` for modes whose latest event, in any state, has a key range."""

    def resend_range(mode: str, lo: int, hi: int) -> DataFrame:
        return resend_lost_documents(
            read_source(KeyRange(lo, hi, "nsu")), staging, mode, reports
        )

    requests = control.requests(routine, list(runs.RANGE_MODES)).values()
    tasks = (
        partial(resend_range, request.mode, request.lo, request.hi)
        for request in requests
        if request.kind == runs.KEY_RANGE
    )
    return union_by_name(
        [
            create_small_df(staging.spark, [], _VERDICT_SCHEMA),
            *run_in_parallel(staging.spark, tasks),
        ]
    )


def resend_lost_documents(
    source_df: DataFrame, staging: StagingArea, mode: str, reports: str
) -> DataFrame:
    """Assign a ``verdict`` to each source document with XML, and re-archive any that is not intact.

    A document's copies are the members named after its key in the mode's pending archives. It is
    ``intact`` if a copy is byte-identical, ``altered`` if all copies differ, and ``lost`` if there
    are none. ``copies_before`` counts the existing copies; ``faithful_after`` counts the identical
    ones in the existing archives plus those read back from the new ones. Existing files are not
    modified: the parsing stage prefers the new copy to altered ones. A rerun resends nothing.
    """
    manifests = staging.archive_lists
    manifests.require_settled(runs.require_known(mode))
    folder = RunFolder(staging.spark, reports, "resend_documents", mode)
    documents_df = source_df.filter(isnotnull("xml_text"))
    with scratch(staging.spark) as scratch_dir:
        entries_df = _compute_member_digests(
            staging, manifests.pending(mode), scratch_dir
        )
        folder.warn_of(CORRUPT_ARCHIVES, find_corrupt_archives(entries_df))
        digests_df = documents_df.select("nsu", sha2("xml_text", 256).alias("digest"))
        counts_df = scratch_dir.keep(_add_copy_counts(digests_df, entries_df))
        verdict = when(counts_df.faithful > 0, INTACT).when(
            counts_df.copies > 0, ALTERED
        )
        verdicts_df = counts_df.select(
            lit(mode).alias(MODE),
            "nsu",
            verdict.otherwise(LOST).alias("verdict"),
            counts_df.copies.alias("copies_before"),
            counts_df.faithful.alias("faithful_after"),
            "digest",
        )
        output_columns = verdicts_df.columns[:-1]
        resend_keys_df = counts_df.filter("faithful = 0").select("nsu")
        if not resend_keys_df.isEmpty():
            resend_df = documents_df.join(resend_keys_df, "nsu", "left_semi")
            landing_result = land_documents(
                resend_df, staging, mode, joins_waiting=True
            )
            new_entries_df = _compute_member_digests(
                staging,
                manifests.pending(mode).filter(
                    archive_origin() == landing_result.extraction
                ),
                scratch_dir,
            )
            total_matches = col("faithful_after") + col("faithful")
            verdicts_df = _add_copy_counts(verdicts_df, new_entries_df).withColumn(
                "faithful_after", total_matches
            )
        return folder.keep("verdicts", verdicts_df.select(*output_columns))


def _compute_member_digests(
    staging: StagingArea, archives_df: DataFrame, scratch_dir: ScratchDir
) -> DataFrame:
    entries_df = staging.landing.ranges.unpack(archives_df, scratch_dir)
    key_and_digest = member_key().alias("nsu"), sha2("content", 256).alias("digest")
    return scratch_dir.keep(
        entries_df.select("file_path", MODE, "damage", *key_and_digest)
    )


def _add_copy_counts(documents_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add total and identical copy counts, aggregating before the join to avoid fan-out."""
    copy_counts_df = entries_df.groupBy("nsu").agg(count("*").alias("copies"))
    match_counts_df = entries_df.groupBy("nsu", "digest").agg(
        count("*").alias("faithful")
    )
    joined_df = documents_df.join(copy_counts_df, "nsu", "left").join(
        match_counts_df, ["nsu", "digest"], "left"
    )
    return joined_df.fillna(0, ["copies", "faithful"])
