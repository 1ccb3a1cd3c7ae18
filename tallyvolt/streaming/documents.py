"""Streaming invoice ingestion from XML rows, tar archives, or staged documents and receipts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyvolt.layout import (
    AMOUNT_PATHS,
    AMOUNTS,
    KEY,
    LANDING_SCHEMA,
    MODE,
    RECEIPT_KEY,
    RECEIVED_AT,
)
from tallyvolt.operators.archives import find_corrupt_archives, members
from tallyvolt.operators.batch import select_totals_columns
from tallyvolt.operators.conform import (
    conform_documents,
    conform_source,
    sound,
    get_invalid_documents,
)
from tallyvolt.operators.frames import create_small_df, spread, union_by_name
from tallyvolt.operators.joins import skew_inner_join
from tallyvolt.operators.xml import parse_archives, parse_members
from tallyvolt.plans.reporting import CORRUPT_ARCHIVES, QUARANTINE
from tallyvolt.sources.landing import LISTING_SCHEMA, LandingArea, coalesce_for_listing
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.target import IdempotencyMarker
from tallyvolt.storage.workspace import ScratchDir, scratch
from tallyvolt.streaming.sink import StreamRun, append_to_log, batch_log

_DOCUMENT_COLUMNS = (MODE, KEY, *AMOUNTS)
_RECEIPT_COLUMNS = (MODE, KEY, RECEIVED_AT)


def load_source(
    source_df: DataFrame, totals_table: BucketedTable, reports_dir: str, run: StreamRun
) -> StreamingQuery:
    """Append a typed row for each valid source document, with its micro-batch's load timestamp."""
    spark = source_df.sparkSession
    quarantine_log = batch_log(spark, f"{reports_dir}/{QUARANTINE}")
    totals_table.create_if_missing(
        select_totals_columns(conform_source(source_df), None)
    )

    def write_batch(batch_df: DataFrame, marker: IdempotencyMarker) -> None:
        with scratch(spark) as scratch_dir:
            conformed_df = scratch_dir.keep(conform_source(spread(batch_df)))
            append_to_log(quarantine_log, get_invalid_documents(conformed_df), marker)
            totals_table.append(
                select_totals_columns(sound(conformed_df), datetime.now()), marker
            )

    return run.start(source_df, write_batch)


def ingest_archives(
    landing_df: DataFrame,
    documents_table: BucketedTable,
    reports_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append the typed totals of each valid archive member, with its file path and member number."""

    def parse_files(files_df: DataFrame, _: ScratchDir) -> DataFrame:
        return parse_archives(files_df, AMOUNT_PATHS.values())

    return _ingest(landing_df, parse_files, documents_table, reports_dir, run)


def ingest_landing_area(
    landing_area: LandingArea,
    documents_table: BucketedTable,
    reports_dir: str,
    run: StreamRun,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest archives of any size from the landing directories, like ``ingest_archives``.

    The stream contains only file names and sizes. Each micro-batch reads the files by byte range,
    so a large archive is split across tasks and no task holds all of it in memory.
    """

    def parse_files(files_df: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
        batch_listing_df = scratch_dir.keep(coalesce_for_listing(files_df))
        return parse_members(
            landing_area.ranges.unpack(batch_listing_df, scratch_dir),
            AMOUNT_PATHS.values(),
        )

    listing_df = landing_area.stream(max_files_per_batch).select(*LISTING_SCHEMA.names)
    return _ingest(listing_df, parse_files, documents_table, reports_dir, run)


def _ingest(
    landing_df: DataFrame,
    parse_files: Callable[[DataFrame, ScratchDir], DataFrame],
    documents_table: BucketedTable,
    reports_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    spark = landing_df.sparkSession
    quarantine_log = batch_log(spark, f"{reports_dir}/{QUARANTINE}")
    corrupt_archives_log = batch_log(spark, f"{reports_dir}/{CORRUPT_ARCHIVES}")
    columns = ("file_path", "member_no", *_DOCUMENT_COLUMNS)

    def write_batch(files_df: DataFrame, marker: IdempotencyMarker) -> None:
        with scratch(spark) as scratch_dir:
            entries_df = scratch_dir.keep(
                conform_documents(parse_files(files_df, scratch_dir))
            )
            append_to_log(
                corrupt_archives_log, find_corrupt_archives(entries_df), marker
            )
            append_to_log(
                quarantine_log, get_invalid_documents(members(entries_df)), marker
            )
            documents_table.append(sound(entries_df).select(*columns), marker)

    empty_df = parse_archives(
        create_small_df(spark, [], LANDING_SCHEMA), AMOUNT_PATHS.values()
    )
    documents_table.create_if_missing(conform_documents(empty_df).select(*columns))
    return run.start(landing_df, write_batch)


def join_receipts(
    documents_df: DataFrame,
    receipts_df: DataFrame,
    joined_table: BucketedTable,
    state_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Join valid documents to receipts on mode and key, appending matches once both sides arrive.

    A receipt can arrive arbitrarily late, so join state can never be evicted. Spark's stream-stream
    join would keep all of it in executor state, with a hot key in a single task. Instead, past rows
    are stored in a state table at ``state_path``. Each micro-batch reads only its own key ranges,
    once, and joins only against the rows with matching keys.
    """
    spark = documents_df.sparkSession
    valid_documents_df = sound(conform_documents(documents_df)).select(
        *_DOCUMENT_COLUMNS
    )
    keyed_receipts_df = receipts_df.withColumnRenamed(RECEIPT_KEY, KEY).filter(
        col(KEY).isNotNull()
    )
    events_df = union_by_name(
        [
            valid_documents_df.withColumn("is_document", lit(True)),
            keyed_receipts_df.select(*_RECEIPT_COLUMNS).withColumn(
                "is_document", lit(False)
            ),
        ]
    )
    joined_table.create_if_missing(events_df.select(*_DOCUMENT_COLUMNS, RECEIVED_AT))
    state_table = BucketedTable(
        spark, state_path, width=joined_table.width()
    ).create_if_missing(events_df)

    def join_events(
        document_side_df: DataFrame, receipt_side_df: DataFrame
    ) -> DataFrame:
        left_df = document_side_df.filter("is_document").select(*_DOCUMENT_COLUMNS)
        right_df = receipt_side_df.filter("NOT is_document").select(*_RECEIPT_COLUMNS)
        return skew_inner_join(left_df, right_df, [MODE, KEY])

    def write_batch(batch_df: DataFrame, marker: IdempotencyMarker) -> None:
        with scratch(spark) as scratch_dir:
            new_df = scratch_dir.keep(batch_df)
            # Commit the join output first: a batch already in the state table would join with
            # itself again and produce duplicates.
            if not joined_table.has(marker):
                keys_df = new_df.select(MODE, KEY).distinct()
                state_df = scratch_dir.keep(
                    state_table.around(new_df).join(keys_df, [MODE, KEY], "left_semi")
                )
                joined_table.append(
                    union_by_name(
                        [
                            join_events(new_df, union_by_name([state_df, new_df])),
                            join_events(state_df, new_df),
                        ]
                    ),
                    marker,
                )
            state_table.append(new_df, marker)

    return run.start(events_df, write_batch)
