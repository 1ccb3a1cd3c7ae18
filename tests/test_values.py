"""Tests for key, amount and XML parsing: invalid input is rejected rather than coerced."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyvolt.functions.control import sanitize_error
from tallyvolt.functions.values import parse_amount, parse_key
from tallyvolt.layout import AMOUNTS, KEY, SOURCE_SCHEMA
from tallyvolt.operators.conform import (
    conform_documents,
    conform_source,
    get_invalid_documents,
)
from tallyvolt.operators.flatten import (
    MissingKeyColumnError,
    flatten_to_fields,
    flatten_totals,
    invoice_field,
)
from tallyvolt.operators.frames import create_small_df
from tallyvolt.operators.xml import parse_documents
from tests import brute_force, samples
from tests.compare import assert_rows


def apply_to_texts(spark, column_fn, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_rounds_half_away_from_zero_and_rejects_invalid_input(spark, ansi):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +7\n": "7.00",
        "99999999999999.99": "99999999999999.99",
        "0" * 60 + "1.5": "1.50",
        "1.004" + "9" * 60: "1.00",
        "0." + "0" * 60 + "9": "0.00",
    }
    invalid = [
        "99999999999999.995",
        "9" * 60,
        "1,50",
        "1e3",
        "NaN",
        ".5",
        "5.",
        "１２",
        "1\xa0",
        "",
    ]
    with samples.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply_to_texts(spark, parse_amount, [*valid, *invalid, None])
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert actual == expected | dict.fromkeys([*invalid, None])


@given(
    st.lists(st.text("0123456789999.+- \n,e", max_size=22), min_size=40, max_size=80)
)
def test_amount_and_key_parsing_match_reference_implementation(spark, texts):
    amounts = {text: brute_force.amount_of(text) for text in texts}
    expected = {
        text: None if amount is brute_force.INVALID_AMOUNT else amount
        for text, amount in amounts.items()
    }
    assert apply_to_texts(spark, parse_amount, texts) == expected
    assert apply_to_texts(spark, parse_key, texts) == {
        text: brute_force.key_of(text) for text in texts
    }


def test_amount_columns_map_to_their_xml_paths(spark):
    text = """<doc NSU="000000000000042"><NF3eProc><NF3e><infNF3e><total>
      <ICMSTot><vBC>1</vBC><vICMS>2</vICMS><vICMSDeson>3</vICMSDeson><vFCP>4</vFCP>
        <vBCST>5</vBCST><vST>6</vST><vFCPST>7</vFCPST></ICMSTot>
      <vRetTribTot><vRetPIS>8</vRetPIS><vRetCofins>9</vRetCofins><vRetCSLL>10</vRetCSLL>
        <vIRRF>11</vIRRF></vRetTribTot>
      <vCOFINS>12</vCOFINS><vCOFINSEfet>13</vCOFINSEfet><vPIS>14</vPIS><vPISEfet>15</vPISEfet>
      <vNF>16</vNF><vTotDFe>17</vTotDFe>
      <IBSCBSTot><gIBS>
          <gIBSUF><vDevTrib>18</vDevTrib><vDif>19</vDif><vIBSUF>20</vIBSUF></gIBSUF>
          <vCredPres>21</vCredPres><vCredPresCondSus>22</vCredPresCondSus><vIBS>23</vIBS>
        </gIBS><vBCIBSCBS>24</vBCIBSCBS></IBSCBSTot>
    </total></infNF3e></NF3e></NF3eProc></doc>"""
    parsed_df = parse_documents(create_small_df(spark, [(text,)], "xml_text string"))
    assert_rows(
        conform_documents(parsed_df).select(KEY, *AMOUNTS), [(42, *range(1, 25))]
    )


def parsed_values(spark, texts):
    parsed_df = parse_documents(
        create_small_df(spark, [(text,) for text in texts], "xml_text string")
    )
    rows = parsed_df.select(
        "xml_text", "malformed", "_nsu", invoice_field("total.vNF")
    ).collect()
    return {text: tuple(values) for text, *values in rows}


def test_equivalent_xml_variants_parse_to_same_values(spark):
    base_xml = samples.xml_with_value("007", "1,50")
    variants = [
        base_xml,
        "\N{ZERO WIDTH NO-BREAK SPACE}" + base_xml,
        f'<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE doc>\n<!-- <x> --><?p ?>{base_xml}',
        " " * 50_000 + base_xml + "\n<!-- the end --><?done?>\n",
        samples.xml("007", samples.invoice({"vlr_tot_nfe": "1,50"}), prefix="n:"),
        base_xml.replace("<doc ", '<a:doc xmlns:a="urn:x" xmlns="urn:y" ').replace(
            "/doc", "/a:doc"
        ),
        base_xml.replace("1,50", "\n <![CDATA[1]]>&#44;<!-- c -->50\t"),
        base_xml.replace("<vNF>", "<unknown><vNF>2</vNF></unknown><vNF unit='R$'>"),
    ]
    assert parsed_values(spark, variants) == dict.fromkeys(
        variants, (False, "007", "1,50")
    )


def test_xml_names_are_case_sensitive(spark):
    base_xml = samples.xml_with_value("007", "1.00")
    cdata_text = '<vnf> <doc nsu="1">'
    expected = {
        base_xml.replace("</vNF>", "</vNF><vnf>9.00</vnf><x:VNF xmlns:x='u'/>"): (
            "007",
            "1.00",
        ),
        base_xml.replace("total>", "Total>"): ("007", None),
        base_xml.replace('NSU="007"', "a='nsu=' NSU='007' nsu='8'"): ("007", "1.00"),
        base_xml.replace("NSU=", "nsu="): (None, "1.00"),
        base_xml.replace("1.00", f"<![CDATA[{cdata_text}]]>"): ("007", cdata_text),
    }
    assert parsed_values(spark, expected) == {
        text: (False, *values) for text, values in expected.items()
    }


def test_external_entities_are_rejected_with_dtd_entity_reason(spark):
    base_xml = samples.xml_with_value(1, "1.00")
    xml_by_key = {
        1: base_xml.replace("1.00", "1.00<z/>"),
        2: '<!DOCTYPE doc [<!ENTITY e "1.00">]>' + base_xml.replace("1.00", "&e;"),
        3: '<!DOCTYPE doc [<!ENTITY e SYSTEM "nowhere">]>'
        + base_xml.replace("1.00", "&e;"),
    }
    source_df = samples.frame(
        spark,
        SOURCE_SCHEMA,
        ({"nsu": k, "xml_text": xml_by_key[k]} for k in xml_by_key),
    )
    conformed_df = conform_source(source_df)
    assert_rows(conformed_df.select(KEY, "vlr_tot_nfe"), [(1, 1), (2, 1), (3, None)])
    assert_rows(
        get_invalid_documents(conformed_df).select(KEY, "reason"), [(3, "dtd_entity")]
    )


def test_malformed_xml_returns_no_partial_values(spark):
    # Synthetic inputs covering each kind of malformed XML.
    valid_xml = samples.xml_with_value(7)
    malformed_texts = [
        *(
            None,
            "",
            " ",
            "text",
            "<!-- only -->",
            valid_xml[:-1],
            valid_xml[:-6],
            valid_xml[:40],
        ),
        *(
            valid_xml + suffix
            for suffix in ("x", "<doc/>", "<other/>", "</doc>", "<!-- open", "<")
        ),
        valid_xml.replace("doc", "DOC"),
        valid_xml.replace("doc", "document"),
        f"<other>{valid_xml}</other>",
        f' <?xml version="1.0"?>{valid_xml}',
        valid_xml.replace("1.00", "a & b"),
        valid_xml.replace("</total>", ""),
        '<!DOCTYPE doc [<!ENTITY e SYSTEM "file:///nowhere">]>'
        + valid_xml.replace("1.00", "&e;"),
    ]
    assert parsed_values(spark, malformed_texts) == dict.fromkeys(
        malformed_texts, (True, None, None)
    )


def test_invalid_documents_list_all_rejection_reasons(spark):
    rows = [
        samples.staged_row(
            1, samples.invoice({"vlr_tot_nfe": "1.00", "vlr_tot_icms": " "})
        ),
        samples.staged_row(
            "x", samples.invoice({"vlr_tot_nfe": "1,50", "vlr_tot_icms": "9" * 15})
        ),
        samples.staged_row(None, None),
    ]
    conformed_df = conform_documents(
        samples.frame(spark, samples.SCHEMAS["parsed_docs"], rows)
    )
    assert_rows(
        get_invalid_documents(conformed_df).select("key_text", "reason"),
        [
            (
                "x",
                "id_nf3e: bad_key; vlr_tot_icms: overflow; vlr_tot_nfe: not_a_number",
            ),
            (None, "id_nf3e: missing_key"),
        ],
    )


def test_conform_accepts_inferred_types_and_missing_fields(spark):
    documents_df = spark.sql(
        "SELECT 42L AS _NSU, named_struct('NF3e', named_struct('infNF3e', named_struct('total',"
        " named_struct('vNF', 12345678.9D, 'vPIS', 0D, 'vCOFINS', 3L)))) AS NF3eProc"
    )
    columns = [
        KEY,
        "vlr_tot_nfe",
        "vlr_tot_pis",
        "vlr_tot_cofins",
        "vlr_ibs_total",
        "is_sound",
    ]
    assert_rows(
        conform_documents(documents_df).select(*columns),
        [(42, Decimal("12345678.90"), 0, 3, None, True)],
    )


def test_missing_key_column_raises_error(spark):
    with pytest.raises(MissingKeyColumnError):
        flatten_totals(spark.range(1))


def test_mapped_paths_missing_from_schema_are_logged(spark, caplog):
    rows = [samples.staged_row(1, {"_Id": "a"})]
    documents_df = samples.frame(spark, samples.SCHEMAS["parsed_docs"], rows)
    fields_df = flatten_to_fields(documents_df, {"id": "_Id", "series": "ide.serie"})
    assert_rows(
        fields_df.select("target_column", "field_text"), [("id", "a"), ("series", None)]
    )
    assert [record.args for record in caplog.records] == [("series", "ide.serie")]


def test_sanitize_error_prefixes_log_name_and_replaces_ascii_quotes(spark):
    job_path = lit("/jobs/PYSPRK_LOAD.py")
    actual = apply_to_texts(
        spark, lambda message: sanitize_error(job_path, message), ['can\'t read "x"']
    )
    assert list(actual.values()) == ["LOAD.log - can´t read ¨x¨"]
