"""Small synthetic corpora and reference implementations for tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartstrata.plain_sql import plain_sql
from cartstrata.sources.scratch import create_small_dataframe

SYLLABLES = "ba ke lo mu ni pé ra so tü vi wa zo chi dre fla gu".split()
CLASHING_COLUMNS = (
    "score",
    "node",
    "root",
    "words",
    "count",
    "length",
    "digest",
    "row",
    "odd.name",
)
INTERNAL_COLUMNS = (
    "_score",
    "_doc_key",
    "_route",
    "_rank",
    "_kept",
    "_lines",
    "_leaks",
    "_hits",
)


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with a full stop after every ninth word."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words)]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["x", "y"])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n"),
    (-4, "q" * 300_000),
    (-3, prose(99, 60_000)),
    (-2, "İ ΣΊΣΥΦΟΣ \U0001f600 “quoted” a\x00b c"),
    (-1, "a repeated row"),
    (-1, "a repeated row"),
    (-1, "the same id with another text"),
    (None, "a text without an id"),
    (2**63 - 1, "..."),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of (id, text) with extra columns to test name collisions."""
    docs = create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).coalesce(3)
    return docs.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS + INTERNAL_COLUMNS}
    )


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(plain_sql(query_name)).to_arrow_table()


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, frozenset]:
    """Map each node in the edge list to its connected component."""
    components: dict[Hashable, frozenset] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = frozenset({src, dst}).union(
                components.get(src, ()), components.get(dst, ())
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
