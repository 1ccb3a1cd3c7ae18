"""Billed value and ICMS with each invoice counted once.

The totals table includes cancelled, replaced and resent invoices, so a plain sum overcounts. Each
key is therefore classified with a ``standing``, and only ``in_force`` invoices count as tax due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tallyvolt.functions.times import month_name, period_or_unknown
from tallyvolt.functions.values import sum_or_zero, trim_to_null
from tallyvolt.layout import (
    CANCELLED,
    ICMS,
    INVOICE_ID_PATH,
    INVOICE_VALUE,
    KEY,
    LOADED_AT,
    RECEIVED_AT,
    REPLACED,
    REPLACED_ID_PATH,
)
from tallyvolt.operators.flatten import invoice_field
from tallyvolt.operators.frames import union_by_name
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.xml import parse_documents
from tallyvolt.storage.workspace import checkpoint_eagerly


def classify_invoice_standings(totals: DataFrame, source: DataFrame) -> DataFrame:
    """Return the latest amounts for each loaded key, with its issuer and ``standing``.

    The first matching rule sets the standing, where *active* means not cancelled:

    - ``no_source``: the source has no document with the key.
    - ``cancelled``: its status is cancelled.
    - ``replaced``: its status is replaced, or another active invoice, loaded or not, references
      its ID as the one it replaces.
    - ``resent``: a smaller active key with the same invoice ID is also loaded.
    - ``in_force``: none of the above.

    Blank IDs and malformed XML never match. The XML is parsed once, and the lookup is aggregated to
    one row per invoice ID before the join, so any number of keys can share an ID without fan-out.
    """
    invoices = checkpoint_eagerly(
        _get_latest_totals(totals).join(_parse_invoice_ids(source), KEY, "full")
    )
    status = col("sts_situacao")
    invoice_id = col("invoice_id")
    replaces_id = col("replaces_id")
    active = invoices.filter(~status.eqNullSafe(CANCELLED))
    replacements = active.filter(
        replaces_id.isNotNull() & ~replaces_id.eqNullSafe(invoice_id)
    )
    id_references = [
        replacements.select(
            replaces_id.alias("invoice_id"), lit(True).alias("is_named")
        ),
        active.filter(col("is_loaded") & invoice_id.isNotNull()).select(
            "invoice_id", KEY
        ),
    ]
    id_lookup = (
        union_by_name(id_references)
        .groupBy("invoice_id")
        .agg(bool_or("is_named").alias("is_named"), F.min(KEY).alias("first_key"))
    )
    standing = (
        when(col("has_source").isNull(), "no_source")
        .when(status == CANCELLED, "cancelled")
        .when((status == REPLACED) | col("is_named"), "replaced")
        .when(col("first_key") < col(KEY), "resent")
        .otherwise("in_force")
    )
    return skew_lookup_join(
        invoices.filter("is_loaded"), id_lookup, "invoice_id", "left"
    ).select(
        KEY, RECEIVED_AT, "issuer", standing.alias("standing"), INVOICE_VALUE, ICMS
    )


def summarize_taxes_by_standing(totals: DataFrame, source: DataFrame) -> DataFrame:
    """Aggregate invoice count, value and ICMS by receipt month, issuer and standing.

    Null amounts count as 0.
    """
    month = period_or_unknown(month_name(col(RECEIVED_AT))).alias("receipt_month")
    return (
        classify_invoice_standings(totals, source)
        .groupBy(month, "issuer", "standing")
        .agg(
            count("*").alias("invoices"),
            sum_or_zero(INVOICE_VALUE).alias("nfe"),
            sum_or_zero(ICMS).alias("icms"),
        )
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Keep each key's highest row by load time, receipt time, value and ICMS; nulls sort lowest."""
    latest = F.max(struct(LOADED_AT, RECEIVED_AT, INVOICE_VALUE, ICMS)).alias("newest")
    return (
        totals.groupBy(KEY)
        .agg(latest)
        .select(KEY, "newest.*", lit(True).alias("is_loaded"))
    )


def _parse_invoice_ids(source: DataFrame) -> DataFrame:
    return parse_documents(source, paths=[INVOICE_ID_PATH, REPLACED_ID_PATH]).select(
        col("nsu").alias(KEY),
        "issuer",
        "sts_situacao",
        trim_to_null(invoice_field(INVOICE_ID_PATH)).alias("invoice_id"),
        trim_to_null(invoice_field(REPLACED_ID_PATH)).alias("replaces_id"),
        lit(True).alias("has_source"),
    )
