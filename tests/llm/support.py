"""Small synthetic corpora and reference implementations for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.sources.tables import create_local_df, table_path

# Edge cases for word splitting, case conversion and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two  words\n",
    "É İ ß ǅ stay As They are",
    "no\xa0break  wide\x85 　\n\x1c spaces \x00 here",
    "emoji 👩‍👩‍👧 和中文没有空格。 done",
    "it's they're 'll <|endoftext|> x<|endoftext|>y <|endof text|>",
]

# Column names that operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "count counts row id ids length start rank group part places fingerprint component_id "
    "n_words n_bytes kept weight position content digest category _salt _range"
).split()

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "ö", "pe", "di", "vor", "ul", "ash"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences deterministically from ``seed``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add all ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows using ``make_df``."""
    return make_df(spark, rows, "doc_id long, text string")


def unpack_token_ids(packed: bytes) -> list[int]:
    """Unpack the little-endian uint32 token IDs in a binary column value."""
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return sorted(connection.sql(sql).fetchall())
