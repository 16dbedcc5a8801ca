"""Splitting columns of text into words with array operations, for use inside tasks.

White space is the ASCII set: space and the characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """Consecutive parts of a text column of about ``limit`` bytes each, with the row each starts at.

    Missing texts become empty. A longer text makes a part of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    ends = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def column_types(docs: DataFrame, names: tuple[str, ...]) -> str:
    """The columns ``names`` of ``docs`` as the start of a schema, each followed by a comma."""
    return "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)


def text_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Byte offset of each text in the column's buffer, and of the end."""
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and each text's offset in them (one more than there are texts)."""
    offsets = text_offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(data: np.ndarray, cuts: np.ndarray) -> pa.LargeStringArray:
    """The stretches of text between neighbouring cuts, without copying them."""
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


@dataclass
class Words:
    """Words of a batch of texts: ``codes`` index ``distinct``; text i has words first[i] to first[i + 1]."""

    codes: np.ndarray
    distinct: pa.LargeStringArray
    first: np.ndarray


def split_words(texts: pa.LargeStringArray) -> Words:
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64))
    space = SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = space[1:] != space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    coded = pieces(data, cuts).dictionary_encode()
    is_word = ~space[cuts[:-1]]
    before = np.concatenate(([0], np.cumsum(is_word)))
    codes = np.asarray(coded.indices)[is_word].astype(np.int64)
    return Words(codes, coded.dictionary, before[np.searchsorted(cuts, offsets)])
