"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyvolt.operators.frames import create_small_df

TABLE_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size score taken target key slot shard epoch n_words n_hit doc node copy shared text_hash"
    " mentions kept_bytes host digest payload response removal words"
).split() + ["odd.name"]

_SYLLABLES = "an el is or um ka ti ro ne sa lu mé ßo vi do pa".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


PASSAGE = generate_text("passage", 60)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, " ".join(PASSAGE.split()[20:34]).upper()),
    (3, "Short, ITEM!"),
    (3, "another text under the same id"),
    (4, "la la la la la la la la la la la"),
    (None, "an item without an id"),
    (5, None),
    (6, " ... "),
    (7, "ÉCOLE"),
]
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, f"{generate_text(6, 40)} {PASSAGE}\n{generate_text(66, 30)}", "a"),
    (
        7,
        f"{PASSAGE} short item. MIT-License, GNU general\npublic license mit license",
        "É",
    ),
    (8, generate_text(8, 30_000), "a"),
    (9, mutate_text(generate_text(8, 30_000), 9, 200), "b"),
    (10, generate_text(10, 80), "c"),
    (10, generate_text(10, 80), "c"),
    (10, generate_text("tie", 80), "c"),
    (11, generate_text(10, 80), None),
    (-12, mutate_text(generate_text(10, 80), 12, 1), "Z"),
    (None, generate_text(10, 80), "c"),
    (None, f"{generate_text('no id', 50)} an item without an id", "c"),
    (None, None, None),
    (13, "la " * 400, "b"),
    (14, "a" * 300, "b"),
    (15, "a" * 49 + "\0" + "a" * 70, "b"),
    (16, "école École ÉCOLE K 😀 😀 #*$%&|<> apache licenses\nx\n \nx\nx ", "😀"),
    (2**63 - 1, f"another text under the same id {PASSAGE[:70]}", "a"),
]
_BIG_PAGE = (
    f"<html><body><article><p>{generate_text('page', 300)}</p></article></body></html>"
)
EDGE_CASE_PAGES = [
    (1, "https://a.example/", None),
    (2, None, ""),
    (3, "https://a.example/x y\r\nz", _BIG_PAGE),
    (9, "https://a.example/é", _BIG_PAGE),
    (9, "https://a.example/é", _BIG_PAGE),
    (9, None, _BIG_PAGE),
    (None, "", _BIG_PAGE),
    (4, "u", "é" * 500),
    (5, "u", "é" * 500),
    (6, "u", "x" * 999),
    (7, "u", "x" * 999),
    (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" + "<p>long page.</p>" * 40_000),
]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, columns in TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(TABLE_COLUMNS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    rows_with_source = [(*row, "s")[:3] for row in rows]
    return create_small_df(
        spark, rows_with_source, "doc_id long, text string, source string"
    )


def make_benchmark_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "item_id long, text string")


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "page_id long, url string, html string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
