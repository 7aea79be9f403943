"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.literals import small_table

SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sé", "vor", "an", "bü", "pe", "dix", "o")
DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "É é É é É é",
    "a\u00a0b\u2028c 😀\x00d",
    "one two three",
    "ONE  two\nthree",
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "words tokens count start end score kept spans bytes node host rule ids distance _group".split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for new_word in random_words(n_edits, ("edit", seed)):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = (
            rng.choice([[new_word], [], [new_word, words[pos]]])
            if len(words) > 1
            else [new_word]
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [
        (i, text, "en", "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return small_table(spark, rows, DOCUMENT_COLUMNS).repartition(3)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def read_source_rows(source_dir: str, table_name: str) -> list[dict]:
    """Read a table from a source directory and return its rows sorted by the first column."""
    table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def write_source(output_dir: Path, reference_dir: str, **tables: list[dict]) -> str:
    """Write tables using the schemas in ``reference_dir``, plus extra columns with conflicting names."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(Path(reference_dir, f"{name}.parquet"))
        )
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
