"""Byte-pair encoding and decoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last 32 bytes has its top bits clear. The cuts
depend on content alone, so a passage that many documents share is cut alike in all of them,
and each distinct chunk is encoded once (per Python process, while the chunk table has room).

A cut can fall inside a word. So every join is encoded anew, as one stretch from the last whole word
of the left chunk to the first whole word of the right one. These two words are encoded in the
chunks as well: where both give the same ids again, the stretch has settled and the ids around it stand.
Where they differ, the stretch grows to the whole text. A chunk without enough words
lengthens the stretch into the next chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.encoding import encoder
from seatline.llm.storage import small_text_batches
from seatline.llm.words import pieces, slices, text_bytes

WINDOW = 32  # bytes that the rolling hash covers
MOST_BYTES = 48 << 20  # of the chunk table in each Python process
FIRST_START = re.compile(r"(?<=\S)(?=[ \n])")
LAST_START = re.compile(r"(?s).*\S(?=[ \n])")


@dataclass(slots=True)
class Chunk:
    """Text before the first word start, ids up to the last one, text after it; the first and last whole word with their ids."""

    head: str
    inner: np.ndarray | None = None
    tail: str = ""
    first: str = ""
    last: str = ""
    first_ids: bytes = b""
    last_ids: bytes = b""


class ChunkTable(dict[str, Chunk]):
    """The chunks that this process has encoded lately."""

    size = 0


_TABLES: dict[str, ChunkTable] = {}


def chunk_cuts(data: np.ndarray, offsets: np.ndarray, bits: int = 9) -> np.ndarray:
    """Cut positions in ``data``: every text's ends, and content-defined ones about ``2 ** bits`` bytes apart."""
    table = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
    rolling, span = table[data], 1
    while span < WINDOW:  # now over span bytes, next over twice as many
        rolling[span:] += rolling[:-span] << np.uint32(span)
        span *= 2
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (rolling[:-1] >> np.uint32(32 - bits) == 0) & (data[1:] & 0xC0 != 0x80)
    for shift in range(WINDOW):  # there the hash also covers the text before
        cut[np.minimum(offsets + shift, len(data))] = False
    cut[offsets] = True
    return np.flatnonzero(cut)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; a missing text is an empty one.

    Every row gives one row, also where a ``doc_id`` is missing or repeated.
    """
    small_text_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids, starts = encode_chunked(texts, tokenizer)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``, special tokens included; no ids: empty."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                lengths = pc.fill_null(pc.list_value_length(part.column("ids")), 0).to_numpy()
                texts = _decoded(part.column("ids").flatten().to_numpy(), np.concatenate(([0], np.cumsum(lengths))), tokenizer)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` decoded from them, for every whole text, in one step.

    Odd rows are treated as in ``encode_texts``.
    """
    small_text_batches(docs.sparkSession, megabytes=4)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids, starts = encode_chunked(texts, tokenizer)
                for k in range(0, len(texts), 100):
                    part = starts[k:k + 101]
                    own = ids[part[0]:part[-1]]
                    lists = pa.ListArray.from_arrays(pa.array(part - part[0], pa.int32()), pa.array(own.view(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start + k, len(lists)), lists, _decoded(ids, part, tokenizer)], ["doc_id", "ids", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, ids array<int>, text string")


def _decoded(ids: np.ndarray, starts: np.ndarray, tokenizer: str) -> pa.StringArray:
    found = encoder(tokenizer).tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(starts, starts[1:])], skip_special_tokens=False)
    return pa.array(found, pa.string())


def encode_chunked(texts: pa.LargeStringArray, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text's ids start."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    cuts = chunk_cuts(data, offsets)
    coded = pieces(data, cuts).dictionary_encode()
    chunks = _encoded_chunks(coded.dictionary.to_pylist(), tokenizer)
    codes = np.asarray(coded.indices).tolist()
    bounds = np.searchsorted(cuts, offsets).tolist()

    joins: list[str] = []
    ends: list[tuple[bytes, bytes]] = []  # ids that each join must start and end with
    inner: list[list[np.ndarray]] = []
    for start, stop in zip(bounds, bounds[1:]):
        stretch, before, own = "", b"", []
        for code in codes[start:stop]:
            chunk = chunks[code]
            stretch += chunk.head
            if chunk.inner is not None:
                joins.append(stretch + chunk.first)
                ends.append((before, chunk.first_ids))
                own.append(chunk.inner)
                stretch, before = chunk.last + chunk.tail, chunk.last_ids
        joins.append(stretch)
        ends.append((before, b""))
        inner.append(own)

    place = {join: k for k, join in enumerate(dict.fromkeys(joins))}
    flat, length = encoder(tokenizer).by_library(list(place))
    repaired = np.split(flat.astype(np.uint32), np.cumsum(length)[:-1])
    found, at = [], 0
    for k, own in enumerate(inner):
        parts, agreed = [], True
        for join, (before, after), chunk in zip(joins[at:], ends[at:at + len(own) + 1], [*own, None]):
            ids = repaired[place[join]]
            agreed &= ids.tobytes().startswith(before) and ids.tobytes().endswith(after)
            parts.append(ids[len(before) // 4:len(ids) - len(after) // 4])
            if chunk is not None:
                parts.append(chunk)
        at += len(own) + 1
        found.append(np.concatenate(parts) if agreed else encoder(tokenizer).by_library([texts[k].as_py()])[0].astype(np.uint32))
    return np.concatenate(found), np.concatenate(([0], np.cumsum([len(x) for x in found])))


def _encoded_chunks(chunks: list[str], tokenizer: str) -> list[Chunk]:
    table = _TABLES.setdefault(tokenizer, ChunkTable())
    if table.size > MOST_BYTES:
        table.clear()
        table.size = 0
    new = [c for c in chunks if c not in table]
    stretches = []
    for text in new:
        starts = _word_starts(text)
        if starts is None:
            table[text] = Chunk(text)
            continue
        a, b, y, z = starts
        table[text] = Chunk(text[:a], np.zeros(0, np.uint32), text[z:], text[a:b], text[y:z])
        stretches += (text[a:z], text[a:b], text[y:z])
    ids, starts = encoder(tokenizer).encode(pa.array(stretches, pa.large_string()))
    parts = iter(zip(starts.tolist(), starts[1:].tolist()))
    for text in new:
        chunk = table[text]
        if chunk.inner is not None:
            chunk.inner, first, last = (ids[a:b] for a, b in (next(parts), next(parts), next(parts)))
            chunk.inner, chunk.first_ids, chunk.last_ids = chunk.inner.copy(), first.tobytes(), last.tobytes()
            table.size += chunk.inner.nbytes
        table.size += 3 * len(text) + 500
    return [table[c] for c in chunks]


def _word_starts(text: str) -> tuple[int, int, int, int] | None:
    """The first two and the last two places where white space follows a word, if there are four or the middle two are one."""
    first = FIRST_START.search(text)
    second = first and FIRST_START.search(text, first.start() + 1)
    if not second:
        return None
    last = LAST_START.match(text).end()
    before = LAST_START.match(text, 0, last)
    if not before or before.end() < second.start():
        return None
    return first.start(), second.start(), before.end(), last
