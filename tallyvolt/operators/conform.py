"""Cast flattened string columns to the target types and validate documents for loading.

A document is valid (``is_sound``) if it is well-formed, has a valid key and has no invalid amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tallyvolt.functions.evaluation import evaluate_once
from tallyvolt.functions.values import (
    amount_names,
    has_text,
    is_plain_decimal,
    parse_amount,
    parse_key,
)
from tallyvolt.layout import AMOUNT_PATHS, AMOUNTS, KEY, RECEIVED_AT
from tallyvolt.operators.flatten import flatten_totals
from tallyvolt.operators.xml import parse_documents

_RAW_XML_COLUMNS = ("refused_xml", "malformed_content")


def _rejection_struct(column_name: Column, raw_text: Column, reason: Column) -> Column:
    return struct(
        column_name.alias("column_name"),
        raw_text.alias("raw_text"),
        reason.alias("reason"),
    )


def conform_types(
    flat_df: DataFrame, amount_cols: Sequence[str] = AMOUNTS
) -> DataFrame:
    """Cast the key and amounts to their target types; blank or invalid values become null.

    Adds ``key_text``, ``invalid_amounts``, ``is_sound`` and, for invalid documents, ``refused``:
    the rejected values, each with its column name and reason. A key that is already numeric is
    not reparsed. Invalid values never fail the job.

    The amounts are processed as one array: two dozen separate expressions would make a generated
    method too large for the JVM to JIT-compile, which is about four times slower.
    """
    other_cols = [
        name for name in flat_df.columns if name != KEY and name not in amount_cols
    ]
    key_is_string = isinstance(flat_df.schema[KEY].dataType, StringType)
    key_text = col("key_text")
    values = col("_values")
    names = amount_names(amount_cols)

    def build_amount_rejection(text: Column, idx: Column) -> Column:
        reason = when(is_plain_decimal(text), "overflow").otherwise("not_a_number")
        return when(
            values[idx].isNull() & has_text(text),
            _rejection_struct(names[idx], text, reason),
        )

    key_reason = when(has_text(key_text), "bad_key").otherwise("missing_key")
    key_rejection = when(
        col(KEY).isNull(), _rejection_struct(lit(KEY), key_text, key_reason)
    )
    invalid_amount_count = size(
        F.filter("_texts", lambda text, idx: values[idx].isNull() & has_text(text))
    )
    rejections = concat(
        array(key_rejection), transform("_texts", build_amount_rejection)
    )
    is_valid = col(KEY).isNotNull() & (col("invalid_amounts") == 0)
    if "malformed" in other_cols:
        is_valid &= ~col("malformed")

    return (
        flat_df.select(
            *other_cols,
            col(KEY).cast("string").alias("key_text"),
            (parse_key(col(KEY)) if key_is_string else col(KEY).cast("long")).alias(
                KEY
            ),
            array(*amount_cols).alias("_texts"),
        )
        .select("*", evaluate_once(transform("_texts", parse_amount)).alias("_values"))
        .withColumn("invalid_amounts", invalid_amount_count)
        .withColumn("is_sound", is_valid)
        .withColumn("refused", when(~col("is_sound"), array_compact(rejections)))
        .selectExpr(
            *(f"`{name}`" for name in (*other_cols, "key_text", KEY)),
            *(f"_values[{idx}] AS `{name}`" for idx, name in enumerate(amount_cols)),
            "invalid_amounts",
            "is_sound",
            "refused",
        )
    )


def conform_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten staged documents and cast their key and totals with ``conform_types``."""
    return conform_types(flatten_totals(documents_df))


def conform_source(source_df: DataFrame) -> DataFrame:
    """Parse source rows into typed totals, using each row's key rather than the one in its XML.

    ``refused_xml`` retains the raw XML of invalid rows.
    """
    return conform_parsed_source(
        parse_documents(source_df, paths=AMOUNT_PATHS.values())
    )


def conform_parsed_source(parsed_df: DataFrame) -> DataFrame:
    """Like ``conform_source``, for rows that are already parsed, possibly with extra fields."""
    flat_df = flatten_totals(parsed_df).drop(KEY)
    return (
        conform_types(
            flat_df.withColumnsRenamed({"nsu": KEY, "received_at": RECEIVED_AT})
        )
        .withColumn("refused_xml", when(~col("is_sound"), col("xml_text")))
        .drop("xml_text")
    )


def sound(conformed_df: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return conformed_df.filter("is_sound")


def get_invalid_documents(conformed_df: DataFrame) -> DataFrame:
    """Return the documents to quarantine, with a readable ``reason`` and full rejected values."""

    def format_rejection(rejection: Column) -> Column:
        return concat_ws(": ", rejection["column_name"], rejection["reason"])

    reason = array_join(transform("refused", format_rejection), "; ")
    if "malformed" in conformed_df.columns:
        # A flagged document may be well-formed, but use an external entity or over-expand one.
        xml_cols = [
            col(name).cast("string")
            for name in _RAW_XML_COLUMNS
            if name in conformed_df.columns
        ]
        declares_entity = concat_ws("", *xml_cols).contains("<!ENTITY")
        parse_error = when(declares_entity, "dtd_entity").otherwise("malformed_xml")
        reason = when(col("malformed"), parse_error).otherwise(reason)
    return (
        conformed_df.filter(~col("is_sound"))
        .withColumn("reason", reason)
        .drop(*AMOUNTS, "invalid_amounts", "is_sound")
    )
