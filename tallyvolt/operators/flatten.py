"""Flatten nested documents into string columns using configurable field mappings."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    StringType,
    StructType,
)

from tallyvolt.functions.values import has_text, parse_amount, parse_key
from tallyvolt.layout import (
    AMOUNT_PATHS,
    INVOICE_PATH,
    ITEMS,
    KEY,
    KEY_TEXT,
    MODE,
    XML_ROOT,
)

log = logging.getLogger(__name__)

# Each mapped field adds an expression to the query plan, so mappings must stay small.
MAX_MAPPED_FIELDS = 10_000


class MissingKeyColumnError(ValueError):
    """Raised when staged documents have no key column and therefore cannot be loaded."""


def _top_level_type(documents_df: DataFrame, col_name: str) -> DataType | None:
    types_by_name = {
        field.name.lower(): field.dataType for field in documents_df.schema
    }
    return types_by_name.get(col_name)


def _type_at_path(documents_df: DataFrame, path: str) -> DataType | None:
    data_type = _top_level_type(documents_df, XML_ROOT)
    for name in (*INVOICE_PATH, *path.split(".")):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def _is_leaf(data_type: DataType | None) -> bool:
    return data_type is not None and not isinstance(
        data_type, (StructType, ArrayType, MapType)
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, FractionalType):
        # Schema inference yields doubles, which a direct cast may render as e.g. 1.0E7.
        return coalesce(
            value.try_cast("decimal(38,6)").cast("string"), value.cast("string")
        )
    return value.cast("string")


def invoice_field(path: str) -> Column:
    """Return the field at a dotted path under ``infNF3e``. The path must exist in the schema."""
    path_parts = (XML_ROOT, *INVOICE_PATH, *path.split("."))
    return expr(".".join("`" + part.replace("`", "``") + "`" for part in path_parts))


def field_text(documents_df: DataFrame, path: str) -> Column:
    """Return the raw string at a path under ``infNF3e``, or null if the schema has no such leaf.

    This supports schema evolution: files written before a field was introduced still load.
    """
    data_type = _type_at_path(documents_df, path)
    return (
        _cast_to_string(invoice_field(path), data_type)
        if _is_leaf(data_type)
        else lit(None).cast("string")
    )


def key_text(documents_df: DataFrame) -> Column:
    """Return the document key as a raw string."""
    data_type = _top_level_type(documents_df, KEY_TEXT)
    if data_type is None:
        raise MissingKeyColumnError(
            f"no {KEY_TEXT} among the columns {documents_df.columns}"
        )
    return _cast_to_string(col(KEY_TEXT), data_type)


def find_missing_paths(
    documents_df: DataFrame, mapping: Mapping[str, str]
) -> dict[str, str]:
    """Return the mapping entries whose path does not resolve to a leaf field in the schema."""
    return {
        name: path
        for name, path in mapping.items()
        if not _is_leaf(_type_at_path(documents_df, path))
    }


def flatten_totals(
    documents_df: DataFrame, mapping: Mapping[str, str] = AMOUNT_PATHS
) -> DataFrame:
    """Return one row per document: its other columns, then the key and mapped fields as strings."""
    other_cols = [
        name
        for name in documents_df.columns
        if name.lower() not in (KEY_TEXT, XML_ROOT)
    ]
    fields = [field_text(documents_df, path) for path in mapping.values()]
    return documents_df.select(*other_cols, key_text(documents_df), *fields).toDF(
        *other_cols, KEY, *mapping
    )


def read_mapping(field_map_df: DataFrame, map_name: str) -> dict[str, str]:
    """Read the named mapping from the field map table as ``{target_column: field_path}``."""
    entries_df = field_map_df.filter(col("map_name") == map_name).select(
        "target_column", "field_path"
    )
    rows = entries_df.take(MAX_MAPPED_FIELDS + 1)
    if len(rows) > MAX_MAPPED_FIELDS:
        raise ValueError(
            f"mapping {map_name!r} has more than {MAX_MAPPED_FIELDS} fields"
        )
    return dict(sorted(rows))


def flatten_to_fields(documents_df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Return one row per document and mapped field. Missing paths are logged and yield null."""
    for name, path in find_missing_paths(documents_df, mapping).items():
        log.warning("%s stays null: the documents have no field at %s", name, path)
    fields = array(
        *(
            struct(
                lit(name).alias("name"), field_text(documents_df, path).alias("text")
            )
            for name, path in mapping.items()
        )
    ).cast("array<struct<target_column:string,field_text:string>>")
    return documents_df.select(
        MODE, key_text(documents_df).alias("key_text"), inline(fields)
    )


def flatten_line_items(documents_df: DataFrame) -> DataFrame:
    """Build the typed line item child table for documents with a valid key."""
    keyed_df = documents_df.select(
        MODE,
        parse_key(key_text(documents_df)).alias(KEY),
        invoice_field(ITEMS).alias("items"),
    )
    return explode_typed_items(keyed_df.filter(col(KEY).isNotNull()), MODE, KEY)


def explode_typed_items(invoices_df: DataFrame, *parent_cols: str) -> DataFrame:
    """Explode ``items`` into typed rows numbered from 1, with ``parent_cols`` selected first."""
    items_df = invoices_df.select(
        *parent_cols, posexplode("items").alias("place", "item")
    ).withColumns(
        {
            "quantity": parse_amount(col("item.qFaturada")),
            "item_amount": parse_amount(col("item.vProd")),
        }
    )
    is_invalid_quantity = col("quantity").isNull() & has_text(col("item.qFaturada"))
    is_invalid_amount = col("item_amount").isNull() & has_text(col("item.vProd"))
    return items_df.select(
        *parent_cols,
        (col("place") + 1).alias("line_no"),
        col("item.cClass").alias("item_class"),
        "quantity",
        "item_amount",
        (is_invalid_quantity | is_invalid_amount).alias("has_invalid"),
    )
