"""Row-by-row, pure-Python reference implementations for results that involve XML or tar files."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tallyvolt.layout import AMOUNT_PATHS, AMOUNTS

LOAD_TIME = datetime(2026, 1, 15)
INVALID_AMOUNT = object()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def trim(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n") or None


def key_of(text: str | None) -> int | None:
    return int(trim(text)) if re.fullmatch("[0-9]{1,18}", trim(text) or "") else None


def amount_of(text: str | None):
    """Parse an amount as a Decimal. Return None if blank, or ``INVALID_AMOUNT`` if invalid."""
    if trim(text) is None:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trim(text)):
        return INVALID_AMOUNT
    value = Decimal(trim(text)).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=1_000)
    )
    return value if abs(value) < 10**14 else INVALID_AMOUNT


class Document:
    """An invoice parsed with ElementTree."""

    def __init__(self, text: str | None):
        try:
            self.root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            self.root = ElementTree.Element("unreadable")
        for element in self.root.iter():
            element.tag = element.tag.rpartition("}")[2]
        self.malformed = self.root.tag != "doc"
        if self.malformed:
            self.root = ElementTree.Element("doc")
        invoice_element = self.root.find("NF3eProc/NF3e/infNF3e")
        self.invoice = (
            ElementTree.Element("infNF3e")
            if invoice_element is None
            else invoice_element
        )
        self.key_text = trim(self.root.get("NSU"))
        self.invoice_id = trim(self.invoice.get("Id"))
        self.texts = [self.text(path) for path in AMOUNT_PATHS.values()]
        self.amounts = [amount_of(text) for text in self.texts]
        self.sound = not self.malformed and INVALID_AMOUNT not in self.amounts

    def text(self, path: str) -> str | None:
        element = self.invoice.find(path.replace(".", "/"))
        parts = (
            []
            if element is None
            else [element.text, *(child.tail for child in element)]
        )
        return trim("".join(filter(None, parts)))

    def paths(self) -> Iterator[str]:
        stack = [] if self.malformed else [("doc", self.root)]
        while stack:
            path, element = stack.pop()
            yield path
            yield from (f"{path}/@{name.rpartition('}')[2]}" for name in element.attrib)
            stack += [(f"{path}/{child.tag}", child) for child in element]


def _iter_tar_members(data: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield the complete regular files in an uncompressed tar by parsing its headers directly."""
    offset = 0
    while (
        len(header := data[offset : offset + 512]) == 512
        and header[257:262] == b"ustar"
    ):
        size = int(header[124:136].rstrip(b"\0 "), 8)
        content = data[offset + 512 : offset + 512 + size]
        if len(content) < size:
            return
        if header[156:157] == b"0":
            yield header[:100].rstrip(b"\0").decode(), content
        offset += 512 + -(-size // 512) * 512


def _decode_or_none(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def members(data_dir: str) -> list[tuple]:
    rows = []
    for file in table(data_dir, "landing_files"):
        if file["file_path"].endswith(".tar"):
            entries = _iter_tar_members(file["file_bytes"])
            xml_members = [
                (name, content)
                for name, content in entries
                if name.lower().endswith(".xml")
            ]
            rows += [
                (
                    file["file_path"],
                    member_no,
                    file["run_mode"],
                    name,
                    len(content),
                    _decode_or_none(content),
                )
                for member_no, (name, content) in enumerate(xml_members, start=1)
            ]
    return rows


def damaged_archives(data_dir: str) -> list[tuple]:
    """Return corrupt archives. A complete tar is block-aligned and ends in two or more zero blocks."""
    return [
        (file["file_path"], file["run_mode"])
        for file in table(data_dir, "landing_files")
        if file["file_path"].endswith(".tar")
        and (
            len(file["file_bytes"]) % 512
            or not file["file_bytes"].endswith(bytes(1024))
        )
    ]


def staged_members(data_dir: str) -> list[tuple]:
    parsed = [(row[:3], Document(row[5])) for row in members(data_dir)]
    return [
        (*origin, doc.malformed, doc.key_text, *doc.texts) for origin, doc in parsed
    ]


def valid_members(data_dir: str) -> list[tuple]:
    parsed = [(row[:3], Document(row[5])) for row in members(data_dir)]
    keyed = [(origin, key_of(doc.key_text), doc) for origin, doc in parsed]
    return [
        (*origin, key, *doc.amounts)
        for origin, key, doc in keyed
        if doc.sound and key is not None
    ]


def _read_source(data_dir: str) -> list[tuple[dict, Document]]:
    return [(row, Document(row["xml_text"])) for row in table(data_dir, "source_docs")]


def _read_totals(data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in table(data_dir, "tax_totals")]


def parsed_source(data_dir: str) -> list[tuple]:
    return [
        (
            *(row["nsu"], doc.malformed, doc.key_text, doc.invoice_id),
            *(doc.text("emit.xNome"), doc.text("infAdic.infCpl")),
            None if doc.malformed else len(doc.invoice.findall("det")),
            *doc.texts,
            row["xml_text"] if doc.malformed else None,
        )
        for row, doc in _read_source(data_dir)
    ]


def migrated(data_dir: str) -> list[tuple]:
    return [
        (row["nsu"], *doc.amounts, LOAD_TIME, row["received_at"])
        for row, doc in _read_source(data_dir)
        if doc.sound
    ]


def packed_members(data_dir: str) -> list[tuple]:
    return [
        (
            *(
                row["nsu"],
                f"{row['nsu']}.xml",
                len(content),
                hashlib.sha256(content).hexdigest(),
            ),
            *(row["received_at"], row["sts_situacao"]),
        )
        for row in table(data_dir, "source_docs")
        if row["xml_text"] is not None
        and (content := row["xml_text"].encode()) is not None
    ]


def totals_after_archive_load(data_dir: str) -> list[tuple]:
    """Return the expected totals after an incremental archive load.

    Assumes the snapshot's latest incremental event, if any, allows the load and has a key range.
    """
    events = [
        row
        for row in table(data_dir, "run_control")
        if (row["cod_rotina"], row["cod_tipo_execucao"]) == (7, "incremental")
    ]
    receipt_times = defaultdict(list)
    for row in table(data_dir, "receipts"):
        receipt_times[row["run_mode"], row["cod_nsu"]].append(row["dat_recebimento_es"])
    batch = [
        (key, *amounts, LOAD_TIME, received_at)
        for _, _, mode, key, *amounts in valid_members(data_dir)
        if mode == "incremental"
        for received_at in receipt_times[mode, key]
    ]
    if not events or not batch:
        return _read_totals(data_dir)
    latest_event = max(events, key=lambda row: row["run_seq"])
    lo = int(latest_event["cod_chave_inicial"])
    hi = int(latest_event["cod_chave_final"])
    return [row for row in _read_totals(data_dir) if not lo < row[0] <= hi] + batch


def verdicts(data_dir: str) -> list[tuple]:
    source = {row["nsu"]: doc for row, doc in _read_source(data_dir)}
    target = defaultdict(list)
    for key, *amounts, _, _ in _read_totals(data_dir):
        target[key].append(amounts)

    def reconcile_key(key: int) -> tuple[str, str | None]:
        if key not in source:
            return "orphan", None
        if not source[key].sound:
            return "unsound", None
        for index, column in enumerate(AMOUNTS):
            if any(
                amounts[index] != source[key].amounts[index] for amounts in target[key]
            ):
                return "different", column
        return {0: "missing", 1: "equal"}.get(len(target[key]), "duplicated"), None

    results = {key: reconcile_key(key) for key in {*source, *target}}
    return [
        (key, verdict, len(target[key]), column)
        for key, (verdict, column) in results.items()
    ]


def totals_after_repair(data_dir: str) -> list[tuple]:
    repairable_verdicts = ("missing", "different", "duplicated")
    keys_to_repair = {
        key
        for key, verdict, _, _ in verdicts(data_dir)
        if verdict in repairable_verdicts
    }
    retained_rows = [
        row for row in _read_totals(data_dir) if row[0] not in keys_to_repair
    ]
    return retained_rows + [
        row for row in migrated(data_dir) if row[0] in keys_to_repair
    ]


def totals_after_backfill(data_dir: str) -> list[tuple]:
    all_nulls = (None,) * 7
    backfill_by_key = {
        row[0]: row[18:25] for row in migrated(data_dir) if row[18:25] != all_nulls
    }
    return [
        (
            (*row[:18], *backfill_by_key[row[0]], LOAD_TIME, row[26])
            if row[18:25] == all_nulls and row[0] in backfill_by_key
            else row
        )
        for row in _read_totals(data_dir)
    ]


def daily_reconciliation(data_dir: str) -> list[tuple]:
    metrics_by_day = defaultdict(lambda: [0] * 6)
    for side, rows in enumerate((migrated(data_dir), _read_totals(data_dir))):
        for row in rows:
            metrics = metrics_by_day[row[26] and row[26].date()]
            for index, value in enumerate((1, row[16], row[2])):
                metrics[2 * index + side] += value or 0
    return [
        (day, *metrics, metrics[0::2] == metrics[1::2])
        for day, metrics in metrics_by_day.items()
    ]


def catch_up_slices(data_dir: str, mark: int = 5_280_000_001) -> list[tuple]:
    pending_keys = sorted(
        row["nsu"] for row in table(data_dir, "source_docs") if row["nsu"] > mark
    )
    slice_size, target_rows, valid_rows, slices = (
        -(-len(pending_keys) // 6),
        _read_totals(data_dir),
        migrated(data_dir),
        [],
    )
    while pending_keys:
        slice_keys, pending_keys = pending_keys[:slice_size], pending_keys[slice_size:]
        batch = [row for row in valid_rows if mark < row[0] <= slice_keys[-1]]
        retained_rows = [
            row
            for row in target_rows
            if not (batch and mark < row[0] <= slice_keys[-1])
        ]
        deleted_count, target_rows = (
            len(target_rows) - len(retained_rows),
            retained_rows + batch,
        )
        total_amount = sum(row[16] or 0 for row in target_rows)
        counts = (len(slice_keys), deleted_count, len(batch), len(target_rows))
        slices.append((len(slices) + 1, mark, slice_keys[-1], *counts, total_amount))
        mark = slice_keys[-1]
    return slices


def lineage(data_dir: str) -> list[tuple]:
    landed_counts = Counter(row[3].rpartition("/")[2][:-4] for row in members(data_dir))
    staged_counts = Counter(
        key_of(row["_nsu"]) for row in table(data_dir, "parsed_docs")
    )
    receipt_counts = Counter(row["cod_nsu"] for row in table(data_dir, "receipts"))
    target_counts = Counter(row[0] for row in _read_totals(data_dir))
    rows = []
    for key in (row["nsu"] for row in table(data_dir, "source_docs")):
        counts_by_stage = {
            "target": target_counts[key],
            "staged": staged_counts[key],
            "landed": landed_counts[str(key)],
        }
        furthest_stage = next(
            (stage for stage, count in counts_by_stage.items() if count), "source"
        )
        rows.append(
            (
                key,
                landed_counts[str(key)],
                staged_counts[key],
                receipt_counts[key],
                target_counts[key],
                furthest_stage,
            )
        )
    return rows


def resolve_chains(links: dict[str, str | None]) -> list[tuple]:
    rows = []
    for start, link in links.items():
        visited, current = {start}, start
        while links.get(current) is not None and links[current] not in visited:
            current = links[current]
            visited.add(current)
        has_cycle = links.get(current) is not None
        rows.append(
            (
                start,
                link,
                *((None, None) if has_cycle else (current, len(visited) - 1)),
                has_cycle,
            )
        )
    return rows


def replacement_chains(data_dir: str) -> list[tuple]:
    replaced_ids = defaultdict(set)
    for _, doc in _read_source(data_dir):
        if doc.invoice_id:
            replaced_ids[doc.invoice_id] |= {doc.text("gSub.chNF3e")} - {None}
    return resolve_chains(
        {
            invoice_id: min(links, default=None)
            for invoice_id, links in replaced_ids.items()
        }
    )


def path_census(data_dir: str) -> list[tuple]:
    keys_by_path = defaultdict(list)
    for row, doc in _read_source(data_dir):
        for path in doc.paths():
            keys_by_path[path].append(row["nsu"])
    mapped_paths = {
        "doc/NF3eProc/NF3e/infNF3e/"
        + "/".join(re.sub("^_", "@", name) for name in row["field_path"].split("."))
        for row in table(data_dir, "field_map")
    }
    return [
        (path, len(set(keys)), len(keys), min(keys), path in mapped_paths)
        for path, keys in keys_by_path.items()
    ]


def archive_verdicts(data_dir: str) -> list[tuple]:
    target_rows = {row[:25] for row in _read_totals(data_dir)}
    counts = defaultdict(Counter)
    for path, *_, text in members(data_dir):
        doc = Document(text)
        key = key_of(doc.key_text)
        load_status = "loaded" if (key, *doc.amounts) in target_rows else "pending"
        counts[path][load_status if doc.sound and key is not None else "unsound"] += 1
    corrupt_paths = {path for path, _ in damaged_archives(data_dir)}
    rows = []
    for file in table(data_dir, "landing_files"):
        if (path := file["file_path"]).endswith(".tar"):
            invalid, loaded, pending = (
                counts[path][status] for status in ("unsound", "loaded", "pending")
            )
            verdict = path in corrupt_paths, not (
                path in corrupt_paths or invalid or pending
            )
            rows.append((path, file["run_mode"], invalid, loaded, pending, *verdict))
    return rows


def taxes_in_force(data_dir: str) -> list[tuple]:
    def recency_sort_key(row: dict) -> list[tuple]:
        sort_columns = (
            "dat_ult_alteracao",
            "dat_recebimento_es",
            "vlr_tot_nfe",
            "vlr_tot_icms",
        )
        return [(row[column] is not None, row[column]) for column in sort_columns]

    latest_by_key = {
        row["id_nf3e"]: row
        for row in sorted(table(data_dir, "tax_totals"), key=recency_sort_key)
    }
    source = {row["nsu"]: (row, doc) for row, doc in _read_source(data_dir)}
    uncancelled_docs = {
        key: doc for key, (row, doc) in source.items() if row["sts_situacao"] != 2
    }
    links = [
        (doc.invoice_id, doc.text("gSub.chNF3e")) for doc in uncancelled_docs.values()
    ]
    replaced_ids = {link for invoice_id, link in links if link and link != invoice_id}
    loaded_keys_by_invoice = defaultdict(list)
    for key in uncancelled_docs.keys() & latest_by_key.keys():
        loaded_keys_by_invoice[uncancelled_docs[key].invoice_id].append(key)

    def get_issuer_and_standing(key: int) -> tuple[str | None, str]:
        if key not in source:
            return None, "no_source"
        row, doc = source[key]
        if key not in uncancelled_docs:
            return row["issuer"], "cancelled"
        if row["sts_situacao"] == 3 or doc.invoice_id in replaced_ids:
            return row["issuer"], "replaced"
        is_duplicate = (
            doc.invoice_id and min(loaded_keys_by_invoice[doc.invoice_id]) < key
        )
        return row["issuer"], "resent" if is_duplicate else "in_force"

    groups = defaultdict(list)
    for key, row in latest_by_key.items():
        month = (
            f"{row['dat_recebimento_es']:%Y-%m}"
            if row["dat_recebimento_es"]
            else "unknown"
        )
        groups[(month, *get_issuer_and_standing(key))].append(row)
    sum_columns = ("vlr_tot_nfe", "vlr_tot_icms")
    return [
        (
            *group_key,
            len(rows),
            *(sum(row[column] or 0 for row in rows) for column in sum_columns),
        )
        for group_key, rows in groups.items()
    ]
