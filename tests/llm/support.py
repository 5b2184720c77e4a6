"""Test helpers for building synthetic text and small corpora."""

import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, make_df

DOCUMENTS_DDL = "doc_id bigint, text string"


def generate_words(
    seed: int, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words that are very unlikely to overlap across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Generate a single line of ``count`` words, grouped into ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, list(rows), DOCUMENTS_DDL)


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents with null or duplicate IDs, null, blank or long texts, and extra columns."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (5, generate_text(5)),
        (5, generate_text(6)),
        (None, generate_text(7)),
        (None, generate_text(4)),
        (8, generate_text(8, 30_000)),
    ]
    extra_columns = dict.fromkeys(
        ["doc", "doc_order", "doc_hash", *conflicting_columns]
    )
    ddl = ", ".join([DOCUMENTS_DDL, *(f"{name} string" for name in extra_columns)])
    return make_df(spark, [(*row, *["own"] * len(extra_columns)) for row in rows], ddl)


def brute_force_components(nodes: Sequence[Hashable], has_edge: Callable) -> dict:
    """Map each node to the first node of its connected component by checking all pairs."""
    labels = dict(zip(nodes, range(len(nodes)), strict=True))
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return {node: nodes[label] for node, label in labels.items()}


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def assert_leading_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``df`` match a DuckDB query's column names and rows."""
    connection = duckdb.connect()
    for path in (Path(data_dir, f"{name}.parquet") for name in ("documents", "pages")):
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    expected = connection.sql(sql)
    assert df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())
