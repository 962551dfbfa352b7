"""Shared helpers for document operators: word splitting, row keys and pass-through of input columns."""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def sanitise_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, with a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column | str) -> Column:
    """Split text into words. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct so that intermediate columns cannot collide with the caller's columns."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack(packed: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`pack`, adding or replacing the given columns."""
    doc = F.col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return packed.select(doc.alias("doc")).select("doc.*")


def document_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids and avoids skew from duplicate texts.

    The struct is never null and its null fields compare equal, so it works as a regular equi-join key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def iter_values(values: pa.Array) -> Iterator:
    """Iterate over an Arrow array, lazily converting each value to a Python object."""
    return (value.as_py() for value in values)


def portions(texts: pa.Array, length: int = 1 << 20) -> Iterator[list]:
    """Yield batches of whole texts with a total length of about ``length``, to bound the size of derived arrays."""
    batch, batch_length = [], 0
    for text in iter_values(texts):
        batch.append(text)
        batch_length += len(text)
        if batch_length >= length:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )
