"""Malformed XML detection and classification, using synthetic, intentionally corrupt documents."""

from __future__ import annotations

import random
import re
from xml.etree import ElementTree

import pytest

from tallyvolt.audits.malformed import EXCERPT_CONTEXT_CHARS, find_malformed_documents
from tallyvolt.operators.frames import create_small_df
from tallyvolt.queries import checks, intake
from tests import brute_force, samples
from tests.compare import assert_rows

BASE_XML = samples.xml_with_value(7, "1.00")
CORRUPTION_FRAGMENTS = (
    *(
        "",
        "<",
        ">",
        "&",
        "/",
        '"',
        "'",
        "=",
        " ",
        "\n",
        "\r\n",
        "\r",
        "--",
        "]]>",
        "?>",
        "1",
        "é",
    ),
    *(
        "\0",
        "\x0b",
        "\x85",
        "\xa0",
        "\ufffe",
        "\uffff",
        "&#32;",
        "&#1;",
        "&#xFFFE;",
        "&e;",
    ),
    *(
        "<![CDATA[]]>",
        "<![CDATA[ ]]>",
        "<!-- c -->",
        "<?p?>",
        "<?xml?>",
        "<z/>",
        "<z>",
        "</z>",
    ),
)


def reference_error_locations(data_dir):
    rows = []
    for row in brute_force.table(data_dir, "source_docs"):
        text = row["xml_text"]
        location = (None, None, None)
        if not brute_force.Document(text).malformed:
            continue
        try:
            ElementTree.fromstring(text if brute_force.trim(text) else "<blank/>")
        except ElementTree.ParseError as error:
            line_no, offset = error.position
            line = re.split(r"\r\n?|\n", text)[line_no - 1]
            location = (
                line_no,
                offset + 1,
                line[
                    max(offset - EXCERPT_CONTEXT_CHARS, 0) : offset
                    + EXCERPT_CONTEXT_CHARS
                ],
            )
        rows.append(
            (row["nsu"], row["issuer"], *location, None if text is None else len(text))
        )
    return rows


def test_malformed_documents_are_classified_by_cause(spark):
    causes = {
        None: "no_text",
        " \n": "no_text",
        BASE_XML[:-3]: "cut_short",
        "<doc><![CDATA[1": "cut_short",
        BASE_XML.replace("</vNF>", "</vnf>"): "mismatched_tag",
        BASE_XML * 2: "after_root",
        f"{BASE_XML}<![CDATA[ ]]>": "after_root",
        "<Doc/>": "wrong_root",
        BASE_XML.replace("1.00", "&e;"): "unknown_entity",
        '<!DOCTYPE doc SYSTEM "nowhere.dtd"><doc>&e;</doc>': "unknown_entity",
        f'<!DOCTYPE doc [<!ENTITY e "{"x" * 999}">]><doc>{"&e;" * 1_100}</doc>': "expands_too_far",
        f"{BASE_XML}&#32;": "bad_syntax",
        "<doc/><!-- c -->&#10;": "bad_syntax",
        BASE_XML.replace("1.00", "1.00\ufffe"): "bad_syntax",
        f'<?xml version="1.0" encoding="no such"?>{BASE_XML}': "bad_syntax",
        f'<?xml\x0bversion="1.0"?>{BASE_XML}': "bad_syntax",
        f'<?xml version="1.1"?>{BASE_XML.replace("1.00", "1.00&#1;")}': "bad_syntax",
        f"<doc>{'<z>' * 2_000}{'</z>' * 2_000}</doc>": "reader_limit",
    }
    xml_df = create_small_df(
        spark, enumerate([*causes, BASE_XML]), "nsu long, xml_text string"
    )
    assert_rows(
        find_malformed_documents(xml_df).select("nsu", "cause"),
        list(enumerate(causes.values())),
    )


def test_randomly_corrupted_documents_match_reference_parser(spark, tmp_path):
    rng = random.Random(3)
    prologs = [
        "",
        '<?xml version="1.0" encoding="UTF-8"?>\n',
        "<?xml version='1.0'?><!-- c -->",
    ]

    def generate_corrupt_xml():
        text = rng.choice(prologs) + BASE_XML
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([rng.randrange(len(text)), text.find(".00"), len(text)])
            text = (
                text[:offset]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + text[offset + rng.randint(0, 1) :]
            )
        return text

    rows = [{"nsu": key, "xml_text": generate_corrupt_xml()} for key in range(8_000)]
    data_dir = samples.write_snapshot(tmp_path, source_docs=rows)
    assert_rows(
        intake.parse_source_xml(spark, data_dir), brute_force.parsed_source(data_dir)
    )
    assert_rows(
        checks.malformed_documents(spark, data_dir).drop("cause"),
        reference_error_locations(data_dir),
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables", "medium_tables"])
def test_every_malformed_document_is_reported_with_error_location(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        checks.malformed_documents(spark, data_dir).drop("cause"),
        reference_error_locations(data_dir),
    )
