"""Synthetic documents, helpers and brute-force reference implementations shared by these tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.parquet import table_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "place version row group item key score kept spans payload serial length ids".split()

Document = tuple[int | None, str | None]


def documents(rows: Iterable[Document], **extra_columns: Sequence) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows plus `extra_columns` and conflicting columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return SparkSession.active().createDataFrame(pa.table(columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def as_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert `rows` to a multiset, ignoring order but counting duplicates."""
    return Counter(map(repr, rows))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ne lu ka si po de vu ba fe"
) -> str:
    """Generate `num_words` nonsense words, deterministically for a given `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at `positions` in `text` with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"other{index}" if index in positions else word
        for index, word in enumerate(words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return edge-case documents.

    Covers null, empty, blank and very long texts; null, negative and reused IDs; duplicate rows.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "12345 !!! ???"),
        (9005, generate_text(9005, 40_000)),
        (9006, "Ünïcödé 日本語 \U0001f600 é x\x00y"),
        (9007, generate_text(9007, 70)),
        (9007, generate_text(9007, 70)),
        (9008, generate_text(9008, 70)),
        (9008, generate_text(9009, 70)),
        (None, generate_text(9010, 70)),
        (None, generate_text(9007, 70)),
        (None, None),
        (-5, generate_text(9011, 70)),
    ]


def components(items: Iterable, is_linked: Callable[[object, object], bool]) -> dict:
    """Map each item to its connected component by comparing all pairs."""
    component_by_item = {item: frozenset([item]) for item in items}
    for left, right in combinations(list(component_by_item), 2):
        if component_by_item[left] is not component_by_item[right] and is_linked(
            left, right
        ):
            merged = component_by_item[left] | component_by_item[right]
            component_by_item.update(dict.fromkeys(merged, merged))
    return component_by_item


def place(doc_id: int | None) -> float:
    """Return a sort key for `doc_id` that puts nulls last."""
    return float("inf") if doc_id is None else doc_id


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB `statement` over the documents and embeddings in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(statement))
