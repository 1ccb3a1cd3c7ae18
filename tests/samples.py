"""Synthetic invoices, archives and tables for tests.

The malformed XML, invalid files and SQL injection strings in keys are intentional.
"""

from __future__ import annotations

import io
import random
import tarfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyvolt import layout
from tallyvolt.layout import AMOUNT_PATHS, AMOUNTS, TAX_REFORM_AMOUNTS

SCHEMAS = {
    "source_docs": layout.SOURCE_SCHEMA,
    "landing_files": layout.LANDING_SCHEMA,
    "parsed_docs": layout.STAGED_SCHEMA,
    "receipts": layout.RECEIPTS_SCHEMA,
    "tax_totals": layout.TOTALS_SCHEMA,
    "removal_ids": layout.REMOVAL_SCHEMA,
    "run_control": layout.CONTROL_SCHEMA,
    "job_errors": layout.JOB_ERRORS_SCHEMA,
    "field_map": layout.FIELD_MAP_SCHEMA,
}
OLD_LOAD_TIME = datetime(2025, 2, 1)
DST_GAP_TIMESTAMP = datetime(2025, 9, 7, 0, 30, 0, 123456)


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_snapshot(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def invoice(amounts: Mapping[str, str | None], **fields) -> dict:
    """Build the nested ``infNF3e`` content from amount columns and other fields."""
    tree = dict(fields)
    for name, text in amounts.items():
        *groups, leaf = AMOUNT_PATHS[name].split(".")
        node = tree
        for group in groups:
            node = node.setdefault(group, {})
        node[leaf] = text
    return tree


def _xml_element(name: str, content, prefix: str = "") -> str:
    if content is None:
        return ""
    if isinstance(content, list):
        return "".join(_xml_element(name, item or {}, prefix) for item in content)
    attributes = ""
    if isinstance(content, dict):
        attr_values = {
            key[1:]: v for key, v in content.items() if key[0] == "_" and v is not None
        }
        attributes = "".join(f' {key}="{text}"' for key, text in attr_values.items())
        content = "".join(
            _xml_element(key, v, prefix) for key, v in content.items() if key[0] != "_"
        )
    return f"<{prefix}{name}{attributes}>{content}</{prefix}{name}>"


def xml(key_text: object, content: Mapping, prefix: str = "") -> str:
    body = _xml_element("NF3eProc", {"NF3e": {"infNF3e": dict(content)}}, prefix)
    key_attr = "" if key_text is None else f' NSU="{key_text}"'
    namespace = f' xmlns:{prefix[:-1]}="urn:example"' if prefix else ""
    return f"<doc{key_attr}{namespace}>{body}</doc>"


def xml_with_value(key: object, value: str = "1.00") -> str:
    return xml(key, invoice({"vlr_tot_nfe": value}))


def staged_row(
    key_text: object, content: Mapping | None, mode: str = "incremental"
) -> dict:
    return {
        "_nsu": None if key_text is None else str(key_text),
        "nf3eproc": None if content is None else {"NF3e": {"infNF3e": dict(content)}},
        "run_mode": mode,
    }


def receipt_row(
    key: int | None, time: datetime | None, mode: str = "incremental", **fields
) -> dict:
    return {
        "cod_nsu": key,
        "dat_recebimento_es": time,
        "run_mode": mode,
        "folder_no": 1,
        **fields,
    }


def total(
    key: int,
    time: datetime | None = None,
    loaded: datetime | None = OLD_LOAD_TIME,
    **amounts,
) -> dict:
    decimals = {
        name: None if value is None else Decimal(value)
        for name, value in amounts.items()
    }
    return {
        "id_nf3e": key,
        "dat_recebimento_es": time,
        "dat_ult_alteracao": loaded,
        **decimals,
    }


def control_event_row(
    seq: int,
    mode: str = "incremental",
    status: int | None = 1,
    stage: int | None = 3,
    keys: tuple[str | None, str | None] = (None, None),
    routine: int = 7,
    error: str | None = None,
) -> dict:
    values = (seq, routine, mode, status, stage, *keys, None, error)
    return dict(zip(layout.CONTROL_SCHEMA.names, values))


def build_tar(entries: Iterable[tuple[str, str | bytes | None]]) -> bytes:
    """Build a tar archive from (name, content) pairs. ``None`` content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in entries:
            entry = tarfile.TarInfo(name)
            data = content.encode() if isinstance(content, str) else content
            entry.type = tarfile.DIRTYPE if data is None else tarfile.REGTYPE
            entry.size = len(data or b"")
            archive.addfile(entry, io.BytesIO(data or b""))
    return buffer.getvalue()


def landing_row(path: str, content: bytes, time: datetime = OLD_LOAD_TIME) -> dict:
    mode = path.partition("/")[0]
    return {
        "file_path": path,
        "run_mode": mode,
        "modified_at": time,
        "file_bytes": content,
    }


EDGE_CASE_AMOUNTS = (
    *(
        "",
        " ",
        " 7.5\t",
        "+3",
        "-1.005",
        "1.005",
        "0.004",
        "00012.30",
        "99999999999999.99",
    ),
    *(
        "99999999999999.995",
        "100000000000000.00",
        "1,50",
        "1e3",
        "abc",
        ".5",
        "5.",
        "１２",
    ),
)
EDGE_CASE_KEYS = (None, "", " ", "-5", "12.0", "no key", "1" * 19, "１２")
CONTROL_KEYS = (
    *(None, "", "-1", "1.5", "１２", " 12", "12\n", "2025-01-01", "9" * 19, "1 OR 1=1"),
    *(str(number).zfill(number % 5) for number in range(0, 400, 7)),
)
MODES = ("incremental", "interval", "historical", "list", "adhoc")


class _EdgeCaseRowGenerator:
    """Generate an invoice history with hot keys and frequent data quality issues of every kind."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        boundaries = [
            5_020_000_001,
            5_020_000_002,
            5_170_000_001,
            5_170_000_002,
            5_280_000_001,
        ]
        sparse = self.random.sample(range(5_000_000_000, 5_400_000_000), 130)
        dense = range(5_350_000_001 - 25, 5_350_000_001 + 5)
        self.keys = sorted(
            {-12_345_678, -3, 0, 10**18 - 1, 10**18 - 2, *boundaries, *sparse, *dense}
        )
        self.times = {key: self.time(index) for index, key in enumerate(self.keys)}
        self.amounts = {key: self.amount_texts() for key in self.keys}
        self.contents = {
            key: self.content(index, key) for index, key in enumerate(self.keys)
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, index: int) -> datetime | None:
        base_time = datetime(2025, 6, 1) + timedelta(
            hours=index * 22, microseconds=index % 3
        )
        early_time = base_time - timedelta(
            hours=self.random.choice([24, 46, 46.0003, 200])
        )
        return self.random.choices(
            [base_time, early_time, DST_GAP_TIMESTAMP, None], [20, 3, 1, 2]
        )[0]

    def amount_texts(self) -> dict[str, str]:
        value = Decimal(self.random.randrange(1, 50_000)) / 100
        rate = self.random.choice(
            [Decimal("0.18"), Decimal("0.18"), Decimal("0.25"), Decimal(0)]
        )
        extra_columns = self.random.sample(AMOUNTS, 5)
        texts = {name: f"{self.random.randrange(300) / 100}" for name in extra_columns}
        texts |= {"vlr_tot_nfe": f"{value}", "vlr_tot_icms_base_calculo": f"{value}"}
        texts["vlr_tot_icms"] = f"{value * rate:.2f}"
        while self.chance(0.25):
            edge_case_text = self.random.choice(EDGE_CASE_AMOUNTS)
            texts[self.random.choice([*AMOUNTS, *["vlr_tot_nfe"] * 6])] = edge_case_text
        return texts

    def content(self, index: int, key: int) -> dict:
        ref_key = self.random.choice(
            [None, None, " ", "lost", "K3", f"K{index}", f"K{index + 1}"]
        )
        value = self.amounts[key]["vlr_tot_nfe"]
        invalid_item = {
            "cClass": "007",
            "qFaturada": "x",
            "vProd": self.random.choice(EDGE_CASE_AMOUNTS),
        }
        full_amount_item = {"_nItem": "9", "qFaturada": "2", "vProd": value}
        items = [None, [], [full_amount_item], [invalid_item, None, invalid_item]]
        names = ["Luz &amp; Força", " <![CDATA[a <b>]]> ", "", None]
        return invoice(
            self.amounts[key],
            _Id=self.random.choices(
                [f"K{index}", " hot ", "Hot", "", None], [12, 5, 1, 1, 1]
            )[0],
            emit={"xNome": self.random.choice(names)},
            gSub={"chNF3e": f"K{index - 1}" if 40 < index < 70 else ref_key},
            det=self.random.choice(items),
            infAdic={"infCpl": "note\n" * 3_000} if index == 11 else None,
        )

    def key_text(self, key: int) -> str | None:
        if self.chance(0.05):
            return self.random.choice(EDGE_CASE_KEYS)
        return self.random.choice([f"{key:015d}", str(key), f" {key}\t"])

    def xml(self, key: int) -> str | None:
        text = xml(
            self.key_text(key), self.contents[key], "n:" if self.chance(0.2) else ""
        )
        unknown_element_suffix = (
            "<gCBS a='1'><vNF>9</vNF></gCBS><!-- <vNF>0</vNF> -->\n</doc>"
        )
        valid_variants = [
            text,
            f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- <other> -->{text}\n<!-- end -->',
            text.replace("</doc>", unknown_element_suffix),
        ]
        invalid_variants = [
            None,
            "",
            "junk",
            text[:-9],
            text + "junk",
            text + text,
            f"<other>{text}</other>",
        ]
        return self.random.choice(
            invalid_variants if self.chance(0.1) else valid_variants
        )

    def mode_of(self, key: int) -> str:
        if self.chance(0.2):
            return self.random.choice(MODES)
        if key < 5_180_000_000:
            return "historical"
        return "interval" if key < 5_270_000_000 else "incremental"

    def source_docs(self) -> Iterator[dict]:
        for key in self.keys:
            issuers = ["big", "Big", "é", None, f"i{key % 30}"]
            (issuer,) = self.random.choices(issuers, [6, 1, 1, 1, 9])
            status = self.random.choice([1, 2, 3, None])
            row = (key, self.times[key], issuer, status, self.xml(key))
            yield dict(zip(layout.SOURCE_SCHEMA.names, row))

    def landing_files(self) -> Iterator[dict]:
        for index in range(14):
            keys = self.random.choices(self.keys, k=12)
            templates = ["{}.xml", "lot/{}.xml", "{}.XML", "0{}.xml", "{}.txt"]
            entries = [
                (self.random.choice(templates).format(key), self.xml(key))
                for key in keys
            ]
            entries += [
                ("5.xml", xml_with_value(5, "é").encode("latin-1")),
                ("folder.xml", None),
            ]
            content = build_tar(self.random.sample(entries, len(entries)))
            content = content[: 3_000 + 333 * index] if index % 3 == 0 else content
            mode = "incremental" if index > 7 else MODES[index % 4]
            yield landing_row(
                f"{mode}/lot {index}.tar", content, self.time(index) or OLD_LOAD_TIME
            )
        valid_tar = build_tar([("7.xml", xml_with_value(7))])
        for path in ("adhoc/a.TAR", "adhoc/b.tar.tmp", "list/c.txt"):
            yield landing_row(path, valid_tar)
        yield landing_row("list/empty.tar", b"")
        yield landing_row("incremental/junk.tar", b"junk" * 400)

    def parsed_docs(self) -> Iterator[dict]:
        for key in [
            *self.keys,
            *self.random.sample(self.keys, 25),
            *[self.keys[-12]] * 40,
        ]:
            content = (
                self.contents[key] if self.chance(0.8) else invoice(self.amount_texts())
            )
            key_text = self.key_text(key)
            failed_to_parse = self.chance(0.03)
            yield staged_row(
                key_text, None if failed_to_parse else content, self.mode_of(key)
            )

    def receipts(self) -> Iterator[dict]:
        duplicate_keys = [*self.random.sample(self.keys, 40), *[self.keys[-12]] * 30]
        for key in [*self.keys, *duplicate_keys, 77, None]:
            time = self.times.get(key) if self.chance(0.8) else self.time(60)
            status = self.random.choice([1, 2, None])
            fields = {"sts_nf3e_situacao": status, "folder_no": len(str(time)) % 2}
            if self.chance(0.9):
                yield receipt_row(key, time, self.mode_of(key or 0), **fields)

    def tax_totals(self) -> Iterator[dict]:
        loaded_keys = [
            key for index, key in enumerate(self.keys) if index % 11 not in (3, 4, 8)
        ]
        for key in [
            *loaded_keys,
            *self.random.sample(loaded_keys, 15),
            *[loaded_keys[30]] * 60,
            5_100_000_000,
            42,
        ]:
            is_current = key in self.amounts and self.chance(0.8)
            texts = self.amounts[key] if is_current else self.amount_texts()
            amounts = {
                name: text
                for name, text in texts.items()
                if text not in EDGE_CASE_AMOUNTS
            }
            if self.chance(0.3):
                amounts = {
                    name: text
                    for name, text in amounts.items()
                    if name not in TAX_REFORM_AMOUNTS
                }
            if self.chance(0.05):
                extreme_amounts = ["99999999999999.99", "-99999999999999.97"]
                amounts["vlr_tot_dfe"] = self.random.choice(extreme_amounts)
            loaded_at = self.random.choice(
                [OLD_LOAD_TIME, OLD_LOAD_TIME, DST_GAP_TIMESTAMP, None]
            )
            yield total(key, self.times.get(key), loaded_at, **amounts)

    def removal_ids(self) -> Iterator[dict]:
        for key in [*self.random.choices(self.keys, k=40), None, 99]:
            yield {
                "id_nf3e": key,
                "run_mode": "list" if self.chance(0.8) else "incremental",
            }

    def run_control(self) -> Iterator[dict]:
        for seq in self.random.sample(
            range(-(2**44), 2**44, 2**20 + 1), 40
        ) + list(range(260)):
            yield control_event_row(
                seq,
                self.random.choices([*MODES, "Incremental"], [9, 2, 2, 1, 1, 1])[0],
                self.random.choice([0, 1, 1, 1, 2, 2, 2, 3, None]),
                self.random.choice([1, 3, 5, None]),
                self.control_keys(),
                self.random.choice([7, 7, 1, 2]),
                self.random.choice([None, f"error {seq}"]),
            )
        yield control_event_row(
            2**45 + 1, "incremental", 1, 3, ("5280000001", "5350000001")
        )
        yield control_event_row(
            2**45 + 2, "interval", 3, 4, ("2025-07-10", "2025-09-08")
        )
        yield control_event_row(
            2**45 + 3, "historical", 1, 5, ("000005020000001", "000005170000001")
        )
        yield control_event_row(2**45 + 4, "list")

    def control_keys(self) -> tuple[str | None, str | None]:
        if self.chance(0.3):
            return self.random.choice(CONTROL_KEYS), self.random.choice(CONTROL_KEYS)
        start_key = self.random.randrange(40) << self.random.choice([3, 20, 41])
        return str(start_key), str(
            start_key + self.random.choice([0, 8, 8, 16, 2**20, 2**21])
        )

    def job_errors(self) -> Iterator[dict]:
        edge_case_paths = ["PYSPYSPRK_PRK_a.p.pyy", "/d'água/pysprk_X.PY", "a/"]
        files = [None, "", "/jobs/PYSPRK_LOAD.py", *edge_case_paths]
        messages = [None, "", 'can\'t read "x"', "two\nlines “quoted”"]
        for error_id in self.random.sample(range(-(2**43), 2**43, 2**19 + 1), 30):
            row = (
                error_id,
                self.random.choice([7, 1, 99]),
                self.random.choice(MODES),
                self.random.choice(files),
                self.random.choice(messages),
            )
            yield dict(zip(layout.JOB_ERRORS_SCHEMA.names, row))

    def field_map(self) -> Iterator[dict]:
        invalid_leaf_paths = [
            "emit.xnome",
            "emit",
            "det.vProd",
            "det._nItem",
            "ide.serie",
            "",
        ]
        header_paths = ["_Id", "emit.xNome", *invalid_leaf_paths]
        for name, path in AMOUNT_PATHS.items():
            yield {"target_column": name, "field_path": path, "map_name": "totals"}
        for index, path in enumerate([*header_paths, "_Id"]):
            yield {
                "target_column": f"field {index}",
                "field_path": path,
                "map_name": "header",
            }


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    generator = _EdgeCaseRowGenerator(seed)
    return write_snapshot(
        folder, **{name: list(getattr(generator, name)()) for name in SCHEMAS}
    )
