"""Audit the source database for arrival order, replacement chains and key range slicing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, struct, when

from tallyvolt.functions.values import trim_to_null
from tallyvolt.layout import INVOICE_ID_PATH, REPLACED_ID_PATH
from tallyvolt.operators.flatten import invoice_field
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.ordered import (
    get_keys_at_ranks,
    running_max,
    with_running_aggregates,
)
from tallyvolt.operators.xml import parse_documents
from tallyvolt.storage.workspace import checkpoint_eagerly

LATE_THRESHOLD_HOURS = 24
DEFAULT_NUM_SLICES = 32


def find_late_documents(
    source_df: DataFrame, threshold_hours: int = LATE_THRESHOLD_HOURS
) -> DataFrame:
    """Find documents received more than ``threshold_hours`` before a document with a smaller key.

    A load that tracks receipt time has advanced its watermark past them before reaching their key.
    """
    received_df = source_df.select("nsu", "received_at").filter(
        col("received_at").isNotNull()
    )
    with_watermark_df = with_running_aggregates(
        received_df, col("nsu"), {"high_water": running_max(col("received_at"))}
    )
    lag = col("high_water") - col("received_at")
    return with_watermark_df.filter(
        lag > make_dt_interval(hours=lit(threshold_hours))
    ).select("nsu", "received_at", "high_water", lag.cast("long").alias("lag_seconds"))


def compute_slice_bounds(
    source_df: DataFrame, num_slices: int = DEFAULT_NUM_SLICES
) -> DataFrame:
    """Compute key ranges whose document counts differ by at most one, for any key distribution."""
    row_count = source_df.count()
    ranks = (
        [
            -(-row_count * slice_no // num_slices)
            for slice_no in range(1, num_slices + 1)
        ]
        if row_count
        else []
    )
    upper_keys = get_keys_at_ranks(source_df, "nsu", ranks)
    slice_sizes = [
        rank - previous_rank for rank, previous_rank in zip(ranks, [0, *ranks])
    ]
    return create_small_df(
        source_df.sparkSession,
        zip(range(1, num_slices + 1), upper_keys, slice_sizes),
        "slice_no int, upper_key bigint, documents bigint",
    )


def get_replacement_links(source_df: DataFrame) -> DataFrame:
    """Return one row per invoice id, with the minimum ``replaces_id`` across its duplicates."""
    parsed_df = parse_documents(
        source_df.select("xml_text"), paths=[INVOICE_ID_PATH, REPLACED_ID_PATH]
    )
    return (
        parsed_df.select(
            trim_to_null(invoice_field(INVOICE_ID_PATH)).alias("invoice_id"),
            trim_to_null(invoice_field(REPLACED_ID_PATH)).alias("replaces_id"),
        )
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min("replaces_id").alias("replaces_id"))
    )


def resolve_replacement_chains(links_df: DataFrame) -> DataFrame:
    """Resolve each invoice to its original, or flag that its replacement chain ends in a cycle.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations. Only invoices with
    a replacement link are included in the iterations. If an iteration resolves no new invoices,
    all remaining chains must end in cycles.
    """
    links_df = checkpoint_eagerly(links_df)
    pointers_df = links_df.filter(col("replaces_id").isNotNull()).select(
        "invoice_id",
        "replaces_id",
        col("replaces_id").alias("reached"),
        lit(1).cast("long").alias("hops"),
        lit(False).alias("ended"),
    )
    previous_unresolved_count = None
    while True:
        pointers_df = checkpoint_eagerly(_jump_pointers(pointers_df))
        unresolved_count = pointers_df.filter(~col("ended")).count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        previous_unresolved_count = unresolved_count

    is_resolved = col("ended")
    originals_df = links_df.filter(col("replaces_id").isNull()).withColumns(
        {"reached": col("invoice_id"), "hops": lit(0), "ended": lit(True)}
    )
    return union_by_name([originals_df, pointers_df]).select(
        "invoice_id",
        "replaces_id",
        when(is_resolved, col("reached")).alias("original_id"),
        when(is_resolved, col("hops")).cast("int").alias("depth"),
        (~is_resolved).alias("in_loop"),
    )


def _jump_pointers(pointers_df: DataFrame) -> DataFrame:
    next_hop_df = pointers_df.select(
        col("invoice_id").alias("reached"),
        struct("reached", "hops", "ended").alias("onward"),
    )
    advanced_df = skew_lookup_join(
        pointers_df.filter(~col("ended")), next_hop_df, "reached", "left"
    ).select(
        "invoice_id",
        "replaces_id",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
    return pointers_df.filter("ended").unionByName(advanced_df).hint("rebalance")
