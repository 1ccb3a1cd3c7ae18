"""Normalize an XML document to only the required elements, or report its parse error."""

from __future__ import annotations

import sys
from typing import NamedTuple
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

# Maximum number of characters that entity expansion and default attributes may add to a document.
MAX_EXPANSION = 1 << 20

# An element's selected children by name. Attributes have a leading underscore; leaves are empty.
Shape = dict[str, "Shape"]

# Expat errors that map to a specific cause; all others are reported as "bad_syntax".
_EXPAT_ERROR_CAUSES = {
    expat.errors.XML_ERROR_NO_ELEMENTS: "cut_short",
    expat.errors.XML_ERROR_UNCLOSED_TOKEN: "cut_short",
    expat.errors.XML_ERROR_UNCLOSED_CDATA_SECTION: "cut_short",
    expat.errors.XML_ERROR_TAG_MISMATCH: "mismatched_tag",
    expat.errors.XML_ERROR_JUNK_AFTER_DOC_ELEMENT: "after_root",
    expat.errors.XML_ERROR_UNDEFINED_ENTITY: "unknown_entity",
    expat.errors.XML_ERROR_EXTERNAL_ENTITY_HANDLING: "unknown_entity",
}
_XML_ERROR_SCHEMA = pa.schema(
    {"cause": pa.string(), "line_no": pa.int64(), "column_no": pa.int64()}
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class XmlError(NamedTuple):
    """The first error in a document, with its 1-based line and column where available."""

    cause: str
    line_no: int | None = None
    column_no: int | None = None


class _XmlRejectedError(Exception):
    """Raised to abort parsing of a possibly well-formed document. The message is the cause."""


def normalize_xml_column(text: Column, shape: Shape) -> Column:
    """Apply ``normalize_xml`` to each non-null value."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [doc and normalize_xml(doc, shape) for doc in texts.to_pylist()], texts.type
        )

    return arrow_udf(normalize_batch, "string")(text)


def xml_error_column(text: Column, shape: Shape) -> Column:
    """Apply ``find_xml_error`` to each value and return the result as a struct column."""

    def find_batch_errors(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_xml_error(doc, shape) for doc in texts.to_pylist()],
            pa.struct(_XML_ERROR_SCHEMA),
        )

    return arrow_udf(find_batch_errors, from_arrow_schema(_XML_ERROR_SCHEMA))(text)


def find_xml_error(text: str | None, shape: Shape) -> XmlError | None:
    """Return the error that prevents the text from being normalized, or None if there is none."""
    result = (
        _parse_xml(text, shape)
        if text and text.strip(" \t\r\n")
        else XmlError("no_text")
    )
    return result if isinstance(result, XmlError) else None


def normalize_xml(text: str, shape: Shape) -> str:
    """Rewrite the document with only the elements and attributes in ``shape``.

    Each leaf keeps only its direct text. The result is empty if the text is not well-formed, has
    an unexpected root, uses an entity that it does not declare itself, or expands by more than
    ``MAX_EXPANSION``. External resources are never fetched.
    """
    result = _parse_xml(text, shape)
    return "" if isinstance(result, XmlError) else result


def _parse_xml(text: str, shape: Shape) -> str | XmlError:
    writer = _NormalizedXmlWriter(shape, len(text) + MAX_EXPANSION)
    parser = expat.ParserCreate()
    parser.StartElementHandler = writer.start
    parser.EndElementHandler = writer.end
    parser.CharacterDataHandler = writer.text
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
    parser.ExternalEntityRefHandler = _skip_external_dtd
    parser.SkippedEntityHandler = _reject_unknown_entity
    try:
        parser.Parse(text, True)
    except expat.ExpatError as error:
        cause = _EXPAT_ERROR_CAUSES.get(expat.ErrorString(error.code), "bad_syntax")
        return XmlError(cause, error.lineno, error.offset + 1)
    except _XmlRejectedError as error:
        return XmlError(str(error))
    return "".join(writer.parts) or XmlError("wrong_root")


def _skip_external_dtd(context: str | None, *location: str | None) -> bool:
    """Skip external DTD references, which have no context, and reject other external entities."""
    return context is None


def _reject_unknown_entity(name: str, is_parameter_entity: bool) -> None:
    if not is_parameter_entity:
        raise _XmlRejectedError("unknown_entity")


def _local_name(name: str) -> str:
    return name.rpartition(":")[2]


class _NormalizedXmlWriter:
    def __init__(self, shape: Shape, max_chars: int):
        self.parts: list[str] = []
        # Stack with the shape of each open element; None marks an element that is skipped.
        self._open: list[Shape | None] = [shape]
        self._characters_left = max_chars

    def start(self, name: str, attributes: dict[str, str]) -> None:
        self._spend(len(name) + sum(map(len, attributes.values())))
        name = _local_name(name)
        parent = self._open[-1] or {}
        self._open.append(None if name.startswith("_") else parent.get(name))
        if (shape := self._open[-1]) is not None:
            # An unprefixed attribute sorts last, so it overrides prefixed ones of the same name.
            names = sorted(attributes, key=len, reverse=True)
            values = {
                _local_name(attr): attributes[attr]
                for attr in names
                if not attr.startswith("xmlns:")
            }
            selected_attrs = (
                f" {attr}={quoteattr(values[attr])}"
                for attr in values
                if f"_{attr}" in shape
            )
            self.parts.append(f"<{name}{''.join(selected_attrs)}>")

    def end(self, name: str) -> None:
        if self._open.pop() is not None:
            self.parts.append(f"</{_local_name(name)}>")

    def text(self, data: str) -> None:
        self._spend(len(data))
        if self._open[-1] == {}:
            self.parts.append(escape(data, {"\r": "&#13;"}))

    def _spend(self, num_chars: int) -> None:
        self._characters_left -= num_chars
        if self._characters_left < 0:
            raise _XmlRejectedError("expands_too_far")
