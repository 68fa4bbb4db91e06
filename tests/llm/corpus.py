"""Small synthetic corpora and helpers for tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from medroster.session import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "  two  spaces   and more    ",
    "no\u00a0break\u2003space\u2028line\x1cfile\x85next \x00 nul",
    "Ünï ÇÖDÉ é́ 漢字かな 😀👩‍👩‍👧 𝒜 İ ß",
    "▁marker▁ ▁▁ inside▁word",
    "<s> special </s> <unk> <|endoftext|> strings <0x0A>",
    "it's they'll 12345 #*$%&|<>\r\nwindows\r\nwindows\r\n",
    "x" * 30_000,
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeinorstlh", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build edge cases: unusual and long texts, duplicate texts and rows, duplicate or null IDs."""
    rng = random.Random(1)
    duplicate_text = "\n".join(generate_random_text(rng, 30) for _ in range(4))
    long_text = "\n".join(generate_random_text(rng, 10) for _ in range(6_000))
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, duplicate_text, duplicate_text, long_text])
    )
    return [
        *rows,
        rows[5],
        rows[-2],
        (5, generate_random_text(rng, 70)),
        (None, duplicate_text),
        (None, None),
    ]


def documents(spark, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMNS = "row _key _salt__key _lane _start _size _rank _place _counts _bounds _document".split()
COLLIDING_COLUMNS += (
    "document content digest count key group lane node lines rank a.b tick`mark".split()
)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))


def preserves_colliding_columns(rows: list) -> bool:
    return all(
        row[name] == name and row.tags == {1: 2}
        for row in rows
        for name in COLLIDING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def in_document_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component."""
    components = {node: {node} for node in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        min((ids[i] for i in components[node]), key=in_document_order)
        for node in range(len(ids))
    ]


def read_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*[table[column].to_pylist() for column in columns]))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
