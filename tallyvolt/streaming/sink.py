"""Write micro-batches to tables with exactly-once semantics.

After a restart, Spark replays the last micro-batch. Every table commit records the batch ID, so
each table can detect a replay independently, and a failure between commits to two tables causes
neither data loss nor duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.target import IdempotencyMarker

BATCH_NO = "batch_no"
_BATCHES_PER_BUCKET = 1_000


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location (``progress``) and trigger interval of a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    progress: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, IdempotencyMarker], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its idempotency marker to ``write_batch``.

        Every commit made by ``write_batch`` must include that marker.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, IdempotencyMarker(self.progress, batch_id)
                )
            )
            .start()
        )


def batch_log(spark: SparkSession, path: str) -> BucketedTable:
    """Return a log table for records that need review, range-bucketed by micro-batch ID."""
    return BucketedTable(spark, path, key=BATCH_NO, width=_BATCHES_PER_BUCKET)


def append_to_log(
    log_table: BucketedTable, df: DataFrame, marker: IdempotencyMarker
) -> None:
    """Append ``df`` to a ``batch_log`` table, tagging each row with the micro-batch ID."""
    log_table.append(df.withColumn(BATCH_NO, lit(marker.step).cast("long")), marker)
