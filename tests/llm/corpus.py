"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwell.llm.tables import SCHEMAS
from meterwell.sources.tables import create_literal_table

SYLLABLES = (
    "ka",
    "mo",
    "ri",
    "ten",
    "su",
    "vé",
    "na",
    "po",
    "dü",
    "esh",
    "or",
    "wi",
    "ga",
    "fen",
    "hu",
    "zo",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of random words that is specific to the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentence(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count)) + "."


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


# Covers nulls in every column, duplicate rows, IDs and texts, blank texts, a very long text and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (1, generate_sentence(1, 120), "en", "web", 700),
    (1, generate_sentence(1, 120), "en", "web", 700),
    (1, generate_sentence(2, 80), None, "books", None),
    (2, generate_sentence(1, 120), "en", None, 700),
    (None, generate_sentence(3, 70), "de", "web", 1),
    (None, None, None, None, None),
    (None, None, None, None, None),
    (-4, generate_sentence(3, 70) + "\r\n" + generate_sentence(4, 60), "fr", "Ærø", 0),
    (5, None, "en", "web", None),
    (6, "", "en", "", 0),
    (7, " \t\n\x0b\x0c\r\n", "en", "blank", 7),
    (8, "one", "en", "web", 3),
    (9, "a a a a " * 100, "en", "web", 800),
    (10, "x" * 50_000, "en", "web", 50_000),
    (
        11,
        "\n".join(generate_sentence(100 + line, 40) for line in range(1500)),
        "en",
        "books",
        0,
    ),
    (
        12,
        "İß 😀 漢字 é \x00\x1c\x85 <|endoftext|> it's  I'LL\n\n\n ½ 12345 ",
        "zh",
        "😀",
        0,
    ),
    (2**63 - 1, "b " + "a a a a " * 20 + generate_sentence(4, 60), "en", "web", 0),
]


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_literal_table(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to ``data_dir``. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
