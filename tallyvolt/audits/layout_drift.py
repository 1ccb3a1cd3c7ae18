"""Detect schema drift by profiling the elements and attributes present in the source XML.

Spark's XML reader needs the paths up front, so it cannot be used to discover them. Instead, each
task extracts the paths from its documents with Python's parser, and Spark aggregates the counts.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, translate

from tallyvolt.layout import INVOICE_PATH
from tallyvolt.operators.xml import ROOT_ELEMENT, TREE_ELEMENT

_COUNTS_DDL = "xml_path string, documents bigint, occurrences bigint, first_nsu bigint"

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def profile_xml_paths(source_df: DataFrame, field_map_df: DataFrame) -> DataFrame:
    """Return each XML path in the well-formed documents, its counts, and whether it is mapped."""
    path_counts_df = (
        source_df.select("nsu", "xml_text")
        .filter(col("xml_text").isNotNull())
        .mapInArrow(_count_paths, _COUNTS_DDL)
        .groupBy("xml_path")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
            F.min("first_nsu").alias("first_nsu"),
        )
    )
    invoice_prefix = "/".join([ROOT_ELEMENT, TREE_ELEMENT, *INVOICE_PATH, ""])
    relative_path = translate(
        regexp_replace("field_path", r"(\A|\.)_", "$1@"), ".", "/"
    )
    mapped_paths_df = field_map_df.select(
        concat(lit(invoice_prefix), relative_path).alias("xml_path"),
        lit(True).alias("mapped"),
    )
    return path_counts_df.join(mapped_paths_df.distinct(), "xml_path", "left").fillna(
        {"mapped": False}
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document_counts, occurrence_counts, first_keys = Counter(), Counter(), {}
        for key, text in sorted(
            zip(batch["nsu"].to_pylist(), batch["xml_text"].to_pylist())
        ):
            paths = _paths(text)
            distinct_paths = set(paths)
            occurrence_counts.update(paths)
            document_counts.update(distinct_paths)
            first_keys.update(dict.fromkeys(distinct_paths - first_keys.keys(), key))
        if first_keys:
            metrics = (document_counts, occurrence_counts, first_keys)
            metric_columns = [
                [metric[path] for path in first_keys] for metric in metrics
            ]
            yield pa.record_batch(
                [list(first_keys), *metric_columns],
                ["xml_path", "documents", "occurrences", "first_nsu"],
            )


def _paths(text: str) -> list[str]:
    """Return the path of every element and attribute, without namespace prefixes.

    Returns an empty list if the XML is malformed or has an unexpected root element.
    """
    paths, path_stack = [], [""]

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        path = path_stack[-1] + name.rpartition(":")[2]
        paths.append(path)
        path_stack.append(path + "/")
        for attribute in attributes:
            if attribute.partition(":")[0] != "xmlns":
                paths.append(f"{path}/@{attribute.rpartition(':')[2]}")

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: path_stack.pop()
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return []
    return paths if paths[0] == ROOT_ELEMENT else []
