"""Schemas, column names and XML paths for invoice documents and the pipeline's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id_nf3e"
MODE = "run_mode"
LOADED_AT = "dat_ult_alteracao"
RECEIVED_AT = "dat_recebimento_es"
RECEIPT_KEY = "cod_nsu"
RECEIPT_STATUS = "sts_nf3e_situacao"
CANCELLED, REPLACED = 2, 3

MONEY = DecimalType(16, 2)
MONEY_SUM = DecimalType(38, 2)

# A staged document stores its key as a string in one column and its parsed XML in another.
KEY_TEXT = "_nsu"
XML_ROOT = "nf3eproc"
INVOICE_PATH = ("NF3e", "infNF3e")

# Amount columns of the totals table, in table order, mapped to their paths relative to infNF3e.
AMOUNT_PATHS = {
    "vlr_tot_icms_base_calculo": "total.ICMSTot.vBC",
    "vlr_tot_icms": "total.ICMSTot.vICMS",
    "vlr_tot_icms_desonerado": "total.ICMSTot.vICMSDeson",
    "vlr_tot_fcp": "total.ICMSTot.vFCP",
    "vlr_tot_icms_st_base_calculo": "total.ICMSTot.vBCST",
    "vlr_tot_icms_st": "total.ICMSTot.vST",
    "vlr_tot_fcp_st": "total.ICMSTot.vFCPST",
    "vlr_tot_pis_retido": "total.vRetTribTot.vRetPIS",
    "vlr_tot_cofins_retido": "total.vRetTribTot.vRetCofins",
    "vlr_tot_csll_retido": "total.vRetTribTot.vRetCSLL",
    "vlr_tot_irrf_retido": "total.vRetTribTot.vIRRF",
    "vlr_tot_cofins": "total.vCOFINS",
    "vlr_tot_cofins_efetivo": "total.vCOFINSEfet",
    "vlr_tot_pis": "total.vPIS",
    "vlr_tot_pis_efetivo": "total.vPISEfet",
    "vlr_tot_nfe": "total.vNF",
    "vlr_tot_dfe": "total.vTotDFe",
    "vlr_ibs_uf_total_devolucao": "total.IBSCBSTot.gIBS.gIBSUF.vDevTrib",
    "vlr_ibs_uf_total_diferimento": "total.IBSCBSTot.gIBS.gIBSUF.vDif",
    "vlr_ibs_uf_total": "total.IBSCBSTot.gIBS.gIBSUF.vIBSUF",
    "vlr_ibs_credito_presumido_total": "total.IBSCBSTot.gIBS.vCredPres",
    "vlr_ibs_cred_pres_cond_susp_tot": "total.IBSCBSTot.gIBS.vCredPresCondSus",
    "vlr_ibs_total": "total.IBSCBSTot.gIBS.vIBS",
    "vlr_ibs_cbs_total_base_calculo": "total.IBSCBSTot.vBCIBSCBS",
}
AMOUNTS = tuple(AMOUNT_PATHS)
# The amount group added by the IBS and CBS tax reform; absent from older documents and rows.
TAX_REFORM_GROUP = "IBSCBSTot"
TAX_REFORM_AMOUNTS = tuple(
    name for name, path in AMOUNT_PATHS.items() if TAX_REFORM_GROUP in path
)

INVOICE_VALUE = "vlr_tot_nfe"
ICMS = "vlr_tot_icms"
ICMS_BASE = "vlr_tot_icms_base_calculo"
PIS = "vlr_tot_pis"
COFINS = "vlr_tot_cofins"

# Paths relative to infNF3e. A leading underscore marks an XML attribute; [] a repeated element.
INVOICE_ID_PATH = "_Id"
ISSUED_AT_PATH = "ide.dhEmi"
ISSUER_NAME_PATH = "emit.xNome"
REPLACED_ID_PATH = "gSub.chNF3e"
NOTES_PATH = "infAdic.infCpl"
ITEMS = "det"
ITEM_PATHS = ("det[].cClass", "det[].qFaturada", "det[].vProd")
DOCUMENT_PATHS = (
    INVOICE_ID_PATH,
    "ide.cUF",
    ISSUED_AT_PATH,
    "emit.CNPJ",
    ISSUER_NAME_PATH,
    "acessante.idAcesso",
    "acessante.tpClasse",
    REPLACED_ID_PATH,
    "det[]._nItem",
    *ITEM_PATHS,
    *AMOUNT_PATHS.values(),
    NOTES_PATH,
)


def build_document_schema(paths: Iterable[str] = DOCUMENT_PATHS) -> StructType:
    """Build the nested document schema for the given paths, relative to ``infNF3e``.

    Every leaf field is a string. With a numeric type, the XML reader could parse ``1,50`` as 150 or
    lose precision on large amounts, so values are cast later using strict validation rules.
    """
    return _build_nested_type([[*INVOICE_PATH, *path.split(".")] for path in paths])


def _build_nested_type(paths: list[list[str]]) -> DataType:
    if not any(paths):
        return StringType()
    children: dict[str, list[list[str]]] = {}
    for name, *rest in paths:
        children.setdefault(name, []).append(rest)
    return StructType(
        [
            (
                StructField(
                    name.removesuffix("[]"), ArrayType(_build_nested_type(child_paths))
                )
                if name.endswith("[]")
                else StructField(name, _build_nested_type(child_paths))
            )
            for name, child_paths in children.items()
        ]
    )


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TOTALS_SCHEMA = StructType(
    [
        StructField(KEY, LongType(), nullable=False),
        *(StructField(name, MONEY) for name in AMOUNTS),
        StructField(LOADED_AT, TimestampNTZType()),
        StructField(RECEIVED_AT, TimestampNTZType()),
    ]
)
TOTALS_COLUMNS = tuple(TOTALS_SCHEMA.names)
HEADERS_SCHEMA = StructType(
    [
        StructField(KEY, LongType(), nullable=False),
        StructField("invoice_id", StringType()),
        StructField("issuer_name", StringType()),
        StructField("issue_date", DateType()),
        StructField(RECEIVED_AT, TimestampNTZType()),
    ]
)
ITEMS_SCHEMA = StructType(
    [
        StructField(KEY, LongType(), nullable=False),
        StructField("line_no", IntegerType(), nullable=False),
        StructField("item_class", StringType()),
        StructField("quantity", MONEY),
        StructField("item_amount", MONEY),
        StructField("has_invalid", BooleanType(), nullable=False),
    ]
)

SOURCE_SCHEMA = _build_schema(
    nsu=LongType(),
    received_at=TimestampNTZType(),
    issuer=StringType(),
    sts_situacao=IntegerType(),
    xml_text=StringType(),
)
LANDING_SCHEMA = _build_schema(
    file_path=StringType(),
    run_mode=StringType(),
    modified_at=TimestampNTZType(),
    file_bytes=BinaryType(),
)
STAGED_SCHEMA = _build_schema(
    _nsu=StringType(), nf3eproc=build_document_schema(), run_mode=StringType()
)
RECEIPTS_SCHEMA = _build_schema(
    cod_nsu=LongType(),
    dat_recebimento_es=TimestampNTZType(),
    sts_nf3e_situacao=IntegerType(),
    run_mode=StringType(),
    folder_no=IntegerType(),
)
REMOVAL_SCHEMA = _build_schema(id_nf3e=LongType(), run_mode=StringType())
CONTROL_SCHEMA = _build_schema(
    run_seq=LongType(),
    cod_rotina=IntegerType(),
    cod_tipo_execucao=StringType(),
    sts_rotina=IntegerType(),
    cod_estagio=IntegerType(),
    cod_chave_inicial=StringType(),
    cod_chave_final=StringType(),
    cod_acao=StringType(),
    dsc_erro=StringType(),
)
JOB_ERRORS_SCHEMA = _build_schema(
    error_id=LongType(),
    cod_rotina=IntegerType(),
    cod_tipo_execucao=StringType(),
    job_file=StringType(),
    error_message=StringType(),
)
FIELD_MAP_SCHEMA = _build_schema(
    target_column=StringType(), field_path=StringType(), map_name=StringType()
)
