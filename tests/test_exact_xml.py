"""XML edge cases: exact name matching, mixed content and entity expansion limits.

The documents are synthetic; the entity bombs and external file references are intentional.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from tallyvolt.operators.frames import create_small_df
from tallyvolt.operators.plain_xml import MAX_EXPANSION, normalize_xml
from tallyvolt.operators.xml import needs_exact_parser
from tallyvolt.queries import intake
from tallyvolt.sources.snapshot import Snapshot
from tests import brute_force, samples
from tests.compare import assert_rows
from tests.test_values import parsed_values

BASE_XML = samples.xml_with_value(7, "1.00")
SHAPE = {"doc": {"_NSU": {}, "v": {}}}
NOISE_FRAGMENTS = (
    *(
        "<z/>",
        "<z>9<vNF>8</vNF></z>",
        "<vnf>9</vnf>",
        "<XNOME>x</XNOME>",
        "<Total/>",
        "<DET/>",
    ),
    *(
        "<!-- ]]> -->",
        "<!-- <vNF> -->",
        "<?p <vnf> ?>",
        "<![CDATA[<vnf>]]>",
        "<![CDATA[ ]]>",
    ),
    *(
        "<![CDATA[]]]]>",
        "&#32;",
        "&#13;",
        "&lt;",
        " ",
        "\r\n",
        "é😀",
        "<_Id>i</_Id>",
        "&e;",
    ),
    *("<_NSU>3</_NSU>", "<doc/>", "<_stray_text/>"),
)


def test_sibling_and_nested_markup_do_not_change_parsed_value(spark):
    variants = [
        BASE_XML.replace("</vNF>", "</vNF><vnf>9.00</vnf><!-- ]]> -->"),
        BASE_XML.replace("1.00", "1.00<z/>"),
        BASE_XML.replace("1.00", "<z>5</z>1.<vNF>9</vNF>00"),
        '<!DOCTYPE doc [<!ENTITY e "1.00">]>' + BASE_XML.replace("1.00", "&e;"),
        '<!DOCTYPE doc [<!ENTITY k "7"><!ENTITY o "0"><!ENTITY v "<vNF>1.&o;&o;</vNF>">]>'
        + BASE_XML.replace("<vNF>1.00</vNF>", "&v;").replace('"7"', '"&k;"'),
        "<!DOCTYPE doc [<!ENTITY % p '<!ENTITY e \"1.00\">'>%p;]>"
        + BASE_XML.replace("1.00", "&e;"),
        '<!DOCTYPE doc [<!ATTLIST doc NSU CDATA "7">]>'
        + BASE_XML.replace(' NSU="7"', ""),
        '<!DOCTYPE doc SYSTEM "nowhere.dtd">' + BASE_XML,
        BASE_XML.replace('NSU="7"', 'NSU="7" x:NSU="8" xmlns:x="u" xmlns:NSU="9"'),
    ]
    assert parsed_values(spark, variants) == dict.fromkeys(
        variants, (False, "7", "1.00")
    )
    injected_xml = f"{BASE_XML}</tallyvolt-envelope>junk"
    assert parsed_values(spark, [injected_xml]) == {injected_xml: (True, None, None)}


def test_documents_with_random_noise_match_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    amounts = {"vlr_tot_nfe": "1.00", "vlr_tot_icms": "2"}
    invoice = samples.invoice(
        amounts, _Id="K", emit={"xNome": "A B"}, det=[{"vProd": "3"}, None]
    )

    def generate_noisy_xml():
        text = samples.xml(7, invoice, rng.choice(["", "", "n:"]))
        for _ in range(rng.randint(1, 5)):
            offsets = [
                match.end() for match in re.finditer(r"(?<=\w)>|\.|A|(?=</)", text)
            ]
            offset = rng.choice(offsets[:-1])
            text = text[:offset] + rng.choice(NOISE_FRAGMENTS) + text[offset:]
        return '<!DOCTYPE doc [<!ENTITY e "4<y/>">]>' * (rng.random() < 0.1) + text

    rows = [{"nsu": key, "xml_text": generate_noisy_xml()} for key in range(3_000)]
    data_dir = samples.write_snapshot(tmp_path, source_docs=rows)
    assert_rows(
        intake.parse_source_xml(spark, data_dir), brute_force.parsed_source(data_dir)
    )


def test_typical_documents_skip_exact_parser(spark, medium_tables):
    typical_docs = [
        samples.xml(
            7, samples.invoice({"vlr_tot_nfe": "<![CDATA[<1>]]>"}), prefix="n:"
        ),
        BASE_XML.replace(
            "<vNF>", "<!-- c -->\n<gCBS a='>'/><vPIS/><vNF unit='R$' >&#49;"
        ),
    ]
    xml_df = Snapshot(spark, medium_tables).source_docs().select("xml_text")
    xml_df = xml_df.union(create_small_df(spark, zip(typical_docs), "xml_text string"))
    flagged_rows = xml_df.filter(needs_exact_parser(col("xml_text"))).collect()
    assert all(brute_force.Document(text).malformed for (text,) in flagged_rows)


@pytest.mark.parametrize("innermost", ["ha", "<z/>", ""])
@pytest.mark.parametrize("body", ["<doc><v>&e9;</v></doc>", "<doc NSU='&e9;'/>"])
def test_entity_bombs_are_rejected(innermost, body):
    nested_entities = "".join(
        f'<!ENTITY e{n} "{f"&e{n - 1};" * 10}">' for n in range(1, 10)
    )
    assert (
        normalize_xml(
            f'<!DOCTYPE doc [<!ENTITY e0 "{innermost}">{nested_entities}]>{body}', SHAPE
        )
        == ""
    )


def test_size_limit_applies_only_to_entity_expansion():
    long_text = f"<doc><v>{'x' * 3 * MAX_EXPANSION}</v></doc>"
    assert normalize_xml(long_text, SHAPE) == long_text
    doctype = f'<!DOCTYPE doc [<!ENTITY e "{"x" * 1_024}">]>'
    assert normalize_xml(f"{doctype}<doc><v>{'&e;' * 1_000}</v></doc>", SHAPE)
    assert not normalize_xml(f"{doctype}<doc><v>{'&e;' * 1_100}</v></doc>", SHAPE)


def test_external_entities_and_dtds_are_not_resolved(tmp_path):
    (tmp_path / "text").write_text("1.00")
    (tmp_path / "dtd").write_text('<!ENTITY e "1.00">')
    for doctype in (
        f'[<!ENTITY e SYSTEM "{tmp_path}/text">]',
        f'SYSTEM "{tmp_path}/dtd"',
    ):
        assert (
            normalize_xml(f"<!DOCTYPE doc {doctype}><doc><v>&e;</v></doc>", SHAPE) == ""
        )
