"""Pre-load data quality checks for staged documents and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyvolt.functions.evaluation import evaluate_once
from tallyvolt.functions.values import (
    amount_names,
    exact_sum,
    has_text,
    parse_amount,
    parse_key,
    trim_to_null,
)
from tallyvolt.layout import (
    AMOUNTS,
    INVOICE_ID_PATH,
    INVOICE_VALUE,
    ITEMS,
    KEY,
    MODE,
    MONEY_SUM,
)
from tallyvolt.operators.conform import conform_documents, sound
from tallyvolt.operators.flatten import (
    field_text,
    flatten_totals,
    invoice_field,
    key_text,
)
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.ordered import with_row_number
from tallyvolt.storage.workspace import checkpoint_eagerly


def find_rejected_values(conformed_df: DataFrame) -> DataFrame:
    """Return every key or amount that the target would reject, with its column and the reason."""
    return conformed_df.filter(~col("is_sound")).select(
        MODE, "key_text", inline("refused")
    )


def profile_amounts(documents_df: DataFrame) -> DataFrame:
    """Compute blank, invalid and valid counts and summary statistics per mode and amount column."""
    values_df = (
        flatten_totals(documents_df)
        .select(MODE, posexplode(array(*AMOUNTS)).alias("place", "text"))
        .withColumn("amount", parse_amount(col("text")))
    )
    amount = col("amount")
    is_invalid = amount.isNull() & has_text(col("text"))
    profile_df = values_df.groupBy(MODE, "place").agg(
        count("*").alias("rows"),
        count_if(is_invalid).alias("invalid_count"),
        count(amount).alias("valid_count"),
        count_if(amount < 0).alias("negative_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        exact_sum(amount).alias("sum_amount"),
    )
    return profile_df.select(
        MODE,
        amount_names()[col("place")].alias("column_name"),
        (col("rows") - col("invalid_count") - col("valid_count")).alias("blank_count"),
        *profile_df.columns[3:],
    )


def find_unmatched_staging_keys(key_summary_df: DataFrame) -> DataFrame:
    """Find keys that the receipt join would drop or fan out.

    ``key_summary_df`` is the output of ``summarize_staging_by_key``.
    """
    document_count = col("documents")
    receipt_count = col("receipt_rows")
    finding = (
        when(receipt_count == 0, "no_receipt")
        .when(document_count == 0, "no_document")
        .otherwise("multiplied")
    )
    return key_summary_df.filter(
        col(KEY).isNotNull() & ((document_count != 1) | (receipt_count != 1))
    ).select(
        MODE,
        KEY,
        document_count,
        receipt_count,
        (document_count * receipt_count).alias("joined_rows"),
        finding.alias("finding"),
    )


def find_resent_invoices(documents_df: DataFrame) -> DataFrame:
    """Find invoices staged under multiple keys. Deleting by key cannot remove these duplicates."""
    staged_df = documents_df.select(
        trim_to_null(field_text(documents_df, INVOICE_ID_PATH)).alias("invoice_id"),
        parse_key(key_text(documents_df)).alias(KEY),
    ).dropna()
    invoice_keys_df = staged_df.distinct()
    resent_df = (
        invoice_keys_df.groupBy("invoice_id")
        .agg(F.min(KEY).alias("first_key"), count("*").alias("key_count"))
        .filter(col("key_count") > 1)
    )
    duplicates_df = checkpoint_eagerly(
        skew_lookup_join(invoice_keys_df, resent_df, "invoice_id", keys_like=staged_df)
    )
    return with_row_number(
        duplicates_df, col(KEY), "copy_no", by=["invoice_id"]
    ).select("invoice_id", KEY, "first_key", "key_count", "copy_no")


def find_item_total_mismatches(documents_df: DataFrame) -> DataFrame:
    """Find valid documents whose line items don't sum to the invoice value or don't all parse."""
    with_items_df = documents_df.withColumn("item_texts", invoice_field(ITEMS)["vProd"])
    valid_df = sound(conform_documents(with_items_df)).filter(
        col(INVOICE_VALUE).isNotNull()
    )
    item_amounts = transform(coalesce("item_texts", array()), parse_amount)
    zero = lit(0).cast(MONEY_SUM)
    item_sum = aggregate("items", zero, lambda acc, item: acc + coalesce(item, zero))
    return (
        valid_df.select(
            MODE, KEY, INVOICE_VALUE, evaluate_once(item_amounts).alias("items")
        )
        .select(
            MODE,
            KEY,
            INVOICE_VALUE,
            size("items").alias("item_count"),
            size(F.filter("items", lambda item: item.isNull())).alias("unread_items"),
            item_sum.alias("item_sum"),
        )
        .withColumn(
            "difference", (col(INVOICE_VALUE) - col("item_sum")).cast(MONEY_SUM)
        )
        .filter((col("difference") != 0) | (col("unread_items") > 0))
    )
