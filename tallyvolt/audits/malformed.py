"""Diagnose XML documents that fail to parse, so that their senders can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    split,
    substr,
)

from tallyvolt.layout import AMOUNT_PATHS, KEY_TEXT, XML_ROOT
from tallyvolt.operators.plain_xml import xml_error_column
from tallyvolt.operators.xml import ROOT_ELEMENT, parse_documents

# Maximum number of characters in an excerpt on each side of the error position.
EXCERPT_CONTEXT_CHARS = 30


def find_malformed_documents(df: DataFrame, xml_column: str = "xml_text") -> DataFrame:
    """Return the rows a load would reject as malformed, with the first error in place of the XML.

    ``cause`` is ``no_text``, ``cut_short``, ``mismatched_tag``, ``after_root``, ``wrong_root``,
    ``unknown_entity``, ``expands_too_far`` or ``bad_syntax``, or ``reader_limit`` for well-formed
    XML that exceeds the JVM reader's limits, such as elements nested thousands of levels deep.
    If the error has a position, ``line_no`` and ``column_no`` are 1-based and ``excerpt`` shows
    the surrounding part of the line.

    All rows are parsed in the JVM without a shuffle, and only malformed rows are diagnosed.
    """
    text, error = col(xml_column), col("_fault")
    parsed_df = parse_documents(df, xml_column, AMOUNT_PATHS.values())
    malformed_df = parsed_df.filter("malformed").drop("malformed", KEY_TEXT, XML_ROOT)
    error_line = get(split(text, r"\r\n?|\n"), (error.line_no - 1).cast("int"))
    excerpt_start = greatest(error.column_no - EXCERPT_CONTEXT_CHARS, lit(1))
    excerpt_length = error.column_no + EXCERPT_CONTEXT_CHARS - excerpt_start
    diagnostic_columns = {
        "cause": coalesce(error.cause, lit("reader_limit")),
        "line_no": error.line_no,
        "column_no": error.column_no,
        "excerpt": substr(
            error_line, excerpt_start.cast("int"), excerpt_length.cast("int")
        ),
        "n_chars": length(text).cast("long"),
    }
    diagnosed_df = malformed_df.withColumn(
        "_fault", xml_error_column(text, {ROOT_ELEMENT: {}})
    )
    return diagnosed_df.withColumns(diagnostic_columns).drop("_fault", xml_column)
