"""Text batches: bounded slices of Arrow columns and numbered words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Text handled at once in a task; a single longer text is handled alone.
SLICE_BYTES = 4_000_000


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 bytes (null: empty), in slices of at most ``limit`` bytes."""
    out, size = [], 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py() or b""
        if out and size + len(text) > limit:
            yield out
            out, size = [], 0
        out.append(text)
        size += len(text)
    if out:
        yield out


def text_struct(measure: Callable[[list[bytes]], dict], schema: T.StructType | str) -> Callable[[Column], Column]:
    """A column function that gives each text a struct of ``schema`` (a type or its DDL).

    ``measure`` takes a slice of texts and returns one sequence per field.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = {f.name: to_arrow_type(f.dataType) for f in schema.fields}

    @F.arrow_udf(schema)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [measure(texts) for texts in text_slices(column)]
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays([pa.array(p[name], kind) for p in parts]) if parts else pa.array([], kind)
                 for name, kind in arrow.items()], list(arrow))

    return apply


def number_words(words: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in reading order, and the text each stands in."""
    flat = list(chain.from_iterable(words))
    number = dict.fromkeys(flat)
    for i, word in enumerate(number):
        number[word] = i
    ids = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    return list(number), ids, np.repeat(np.arange(len(words)), [len(w) for w in words])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
