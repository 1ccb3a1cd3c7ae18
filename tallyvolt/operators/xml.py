"""Parse invoice XML into the nested rows that the load jobs read.

Parsing runs in the JVM with Spark's XML reader, which mishandles a few kinds of document: it matches
``vnf`` to ``vNF``, keeps an element nested in a value as text, does not resolve DTD entities, and
accepts some malformed prologs, trailing content and characters. A regex flags every document that
might be affected, and only those are first normalized by a strict parser. The regex only routes
documents; it never determines the parsed values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_xml,
    get,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyvolt.functions.evaluation import evaluate_once
from tallyvolt.layout import DOCUMENT_PATHS, KEY_TEXT, XML_ROOT, build_document_schema
from tallyvolt.operators.archives import unpack_archives
from tallyvolt.operators.frames import spread
from tallyvolt.operators.plain_xml import Shape, normalize_xml_column

ROOT_ELEMENT = "doc"
TREE_ELEMENT = "NF3eProc"
LARGE_ARCHIVE_BYTES = 64 << 20

# Everything allowed before the root: a byte order mark, declarations, comments and whitespace.
_PROLOG = (
    r"(?s)\A\x{FEFF}?(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)*+"
)
_ROOT_TAG = rf"<(?:[^\s:<>/]++:)?{ROOT_ELEMENT}[\s/>]"
_PREFIX = r"(?:[^\s:<>/=]++:)?+"
_ATTRIBUTE = r"""\s++[^\s=<>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_NAME_END = r"(?=[\s/>])"
# The rest of an element that is empty, or contains only text or a single CDATA section.
_PLAIN_VALUE = rf"(?:{_ATTRIBUTE})*+\s*+(?:/>|>(?:<!\[CDATA\[[^\]]*+\]\]>|[^<]*+)</)"
_WHITESPACE = r"[ \t\r\n]"
# The rest of an XML 1.0 declaration whose encoding name, if present, is well-formed.
_STANDARD_DECLARATION = (
    rf"""{_WHITESPACE}++version=["']1\.0["'](?:{_WHITESPACE}++encoding=["'][A-Za-z][\w.-]*+["'])?+"""
    rf"""(?:{_WHITESPACE}++standalone=["'](?:yes|no)["'])?+{_WHITESPACE}*+\?>"""
)
_ENVELOPE_ELEMENT = "tallyvolt-envelope"
_READER_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "true",
    "columnNameOfCorruptRecord": "_unreadable",
    "valueTag": "_stray_text",
    "wildcardColName": "_stray_elements",
}


def parse_documents(
    df: DataFrame, xml_column: str = "xml_text", paths: Iterable[str] = DOCUMENT_PATHS
) -> DataFrame:
    """Parse the invoice XML column and add ``_nsu``, ``nf3eproc`` and ``malformed``.

    Only ``paths`` are kept in the tree, as trimmed strings. XML is malformed if it is null, is not
    well-formed or has a root other than ``doc``; its key and tree are then null, even if it could
    be partially parsed. Bad input never fails the job.

    Names are case-sensitive and namespace prefixes are ignored. A value is its element's direct
    text, excluding that of child elements. Internal entities are expanded up to a limit; a document
    that exceeds the limit or uses an external entity is malformed.
    """
    parsed_df = df.select(
        "*", evaluate_once(_read(col(xml_column), paths)).alias("_envelope")
    )
    envelope = col("_envelope")
    is_well_formed = coalesce(
        (size(envelope[ROOT_ELEMENT]) == 1)
        & envelope["_unreadable"].isNull()
        & envelope["_stray_text"].isNull()
        & envelope["_stray_elements"].isNull(),
        lit(False),
    )
    root = get(envelope[ROOT_ELEMENT], 0)
    return parsed_df.withColumns(
        {
            KEY_TEXT: when(is_well_formed, root["_NSU"]),
            XML_ROOT: when(is_well_formed, root[TREE_ELEMENT]),
            "malformed": ~is_well_formed,
        }
    ).drop("_envelope")


def parse_archives(
    landing_df: DataFrame, paths: Iterable[str] = DOCUMENT_PATHS
) -> DataFrame:
    """Unpack archives and parse their entries. Only malformed members keep their raw bytes.

    A member is parsed by the task that unpacked it, without a shuffle, unless that would leave
    cores idle: the input has few splits, or its listing shows an archive large enough to cause a
    straggler task. Either way each archive is read once.
    """
    parallelism = landing_df.sparkSession.sparkContext.defaultParallelism
    if "length" in landing_df.columns:
        is_large = col("length") > LARGE_ARCHIVE_BYTES
        repartitioned_df = unpack_archives(landing_df.filter(is_large)).repartition(
            parallelism
        )
        entries_df = unpack_archives(spread(landing_df.filter(~is_large))).unionByName(
            repartitioned_df
        )
    else:
        archives_df = spread(landing_df)
        entries_df = unpack_archives(archives_df)
        entries_df = (
            entries_df
            if archives_df is landing_df
            else entries_df.repartition(parallelism)
        )
    return parse_members(entries_df, paths)


def parse_members(
    entries_df: DataFrame, paths: Iterable[str] = DOCUMENT_PATHS
) -> DataFrame:
    """Like ``parse_archives``, but for entries that are already unpacked."""
    parsed_df = parse_documents(entries_df, paths=paths)
    malformed_content = when(col("malformed"), col("content"))
    return parsed_df.withColumn("malformed_content", malformed_content).drop(
        "content", "xml_text"
    )


def needs_exact_parser(text: Column, paths: Iterable[str] = DOCUMENT_PATHS) -> Column:
    """Flag every document that Spark's reader might misparse, with a few false positives."""
    fields = sorted(set(_iter_fields("", _schema_to_shape(_document_schema(paths)))))
    groups = _build_trie_pattern(name for _, name, is_leaf in fields if not is_leaf)
    leaves = _build_trie_pattern(
        name for _, name, is_leaf in fields if is_leaf and name[0] != "_"
    )
    safe_tag = rf"/(?!{_ENVELOPE_ELEMENT})|{groups}>|{leaves}>[^<]*+</"
    # Spark's reader prefixes attributes with an underscore, so an element could be mistaken for one.
    attribute_prefix = "_"
    case_mismatch = (
        rf"(?!(?:{groups}|{leaves}){_NAME_END})(?iu:{groups}|{leaves}){_NAME_END}"
    )
    mixed_content = rf"{leaves}{_NAME_END}(?!{_PLAIN_VALUE})"
    unsafe_patterns = [attribute_prefix, case_mismatch, mixed_content]
    for parent, attribute in (
        (parent, name[1:]) for parent, name, _ in fields if name[0] == "_"
    ):
        attr_variant = rf"\s++(?!{attribute}\s*+=){_PREFIX}(?iu:{attribute})\s*+="
        unsafe_patterns.append(
            f"{parent}(?:(?!{attr_variant}){_ATTRIBUTE})*+{attr_variant}"
        )
    unsafe_markup = rf"/|!DOCTYPE|\?xml(?!-|{_STANDARD_DECLARATION})"
    has_unsafe_tag = text.rlike(
        rf"<(?!{safe_tag})(?:{unsafe_markup}|{_PREFIX}(?:{'|'.join(unsafe_patterns)}))"
    )
    has_non_character = text.contains("\ufffe") | text.contains("\uffff")
    # Whitespace after the root must not be written as a character reference or as CDATA.
    has_trailer = ~text.endswith(f"{ROOT_ELEMENT}>") & ~text.endswith(
        f"{ROOT_ELEMENT}>\n"
    )
    has_unsafe_trailer = has_trailer & text.rlike(
        rf"(?s)\A(?>.*?(?:{ROOT_ELEMENT}\s*+|/)>).*?(?:&|<!\[CDATA)"
    )
    return has_unsafe_tag | has_non_character | has_unsafe_trailer


def _build_trie_pattern(names: Iterable[str]) -> str:
    """Build a regex for the names that tests each common prefix only once."""
    alternatives = [
        first_char and first_char + _build_trie_pattern(name[1:] for name in group)
        for first_char, group in groupby(sorted(names), lambda name: name[:1])
    ]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def _document_schema(paths: Iterable[str]) -> StructType:
    root = (
        StructType()
        .add("_NSU", StringType())
        .add(TREE_ELEMENT, build_document_schema(paths))
    )
    return StructType().add(ROOT_ELEMENT, ArrayType(root))


def _read(text: Column, paths: Iterable[str]) -> Column:
    """Wrap the text in an envelope element and parse it.

    ``from_xml`` stops at the end of the first element and never checks its name. The envelope
    forces anything after the root to be parsed too, so that it shows up as unexpected content.
    """
    paths = list(paths)
    envelope_schema = (
        _document_schema(paths)
        .add("_stray_text", StringType())
        .add("_stray_elements", StringType())
        .add("_unreadable", StringType())
    )
    flagged_text = when(needs_exact_parser(text, paths), text)
    text = coalesce(
        normalize_xml_column(flagged_text, _schema_to_shape(_document_schema(paths))),
        text,
    )
    with_start_tag = regexp_replace(text, _PROLOG, f"$0<{_ENVELOPE_ELEMENT}>")
    wrapped = when(
        text.rlike(_PROLOG + _ROOT_TAG),
        concat(with_start_tag, lit(f"</{_ENVELOPE_ELEMENT}>")),
    )
    return from_xml(wrapped, envelope_schema, _READER_OPTIONS)


def _schema_to_shape(dtype: DataType) -> Shape:
    if isinstance(dtype, ArrayType):
        return _schema_to_shape(dtype.elementType)
    return (
        {field.name: _schema_to_shape(field.dataType) for field in dtype}
        if isinstance(dtype, StructType)
        else {}
    )


def _iter_fields(parent: str, shape: Shape) -> Iterator[tuple[str, str, bool]]:
    """Recursively yield ``(parent, name, is_leaf)`` for each field under an element."""
    for name, children in shape.items():
        yield parent, name, not children
        yield from _iter_fields(name, children)
