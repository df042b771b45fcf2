"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_dataframe

Row = tuple[int | None, str | None]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sha",
    "té",
    "vo",
    "ber",
    "güt",
    "an",
    "ion",
    "pe",
    "qua",
    "wy",
    "zo",
)
_COMMON_WORDS = ("the", "the", "the", "of", "of", "and", "to", "in", "a")

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    *(
        "row",
        "node",
        "root",
        "group",
        "label",
        "weight",
        "variant",
        "repeats",
        "start",
        "end",
        "content",
        "range",
    ),
    *(
        "run",
        "kept",
        "score",
        "ids",
        "length",
        "worker",
        "source",
        "base",
        "words",
        "text_hash",
        "is_toxic",
        "a.b",
    ),
)


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences that mix synthetic words with common English words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0])
    return " ".join(words).replace("\n ", "\n")


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, duplicate rows and IDs, extreme IDs, unusual characters, and empty, blank and long texts."""
    shared_text = prose(1, 90)
    other_text = prose(2, 70)
    return [
        (5, shared_text),
        (5, shared_text),
        (5, other_text),
        (9, shared_text.replace(" ", " \t ")),
        (3, shared_text.upper()),
        (None, other_text),
        (None, prose(3, 60)),
        (None, None),
        (10, None),
        (11, ""),
        (12, " \r\n\x0b\x0c"),
        (13, "one"),
        (14, " ONE\n"),
        (
            15,
            "é İ ΑΣ ß 👍🏽 中文字   \u0085\x1c\x00 it's 2024 a<|endoftext|>b <|ENDOFTEXT|>"
            * 3,
        ),
        (16, "a" * 3000),
        (17, "a" * 70 + " " + "ab" * 80),
        (-(2**63), other_text[:200] + " " + prose(4, 20)),
        (2**63 - 1, prose(5, 30_000) + " " + shared_text),
    ]


def create_corpus(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    """Read the selected columns of a sample Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    output_dir: Path, rows: Sequence[Row], toxicity_labels: Sequence[tuple] = ()
) -> str:
    """Write ``documents``, ``labels`` and ``pages`` (same texts as ``documents``) as Parquet and return the directory."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    char_counts = pa.array([len(row[1] or "") for row in rows], pa.int64())
    label_columns = [
        pa.array([label[i] for label in toxicity_labels], pa.int64()) for i in range(2)
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": char_counts,
        },
        "labels": dict(zip(("doc_id", "toxic"), label_columns)),
        "pages": {"page_id": ids, "url": nulls, "html": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
