"""Packing tokenized documents into training windows of several lengths.

Windows have 4096 tokens or a smaller power of two. A document goes to the shortest window
that holds it, longer ones first fill whole windows of the full length. Windows are packed
from the longest to the shortest; what a document leaves free is filled from the shorter
documents, largest fitting first, and the last gap with a part cut off one of them. So every
window is full and nothing is padded. Windows of one length are then grouped into training
steps of equally many tokens.

Each task packs its own documents and emits its windows as it goes; no text is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.encoding import encoder
from seatline.llm.storage import small_text_batches
from seatline.llm.words import slices

COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
           "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int64(), "step_id": pa.int64(),
           "ids": pa.binary()}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096,
                   step_tokens: int = 1 << 16) -> DataFrame:
    """Pack all documents, each closed with ``end_id``; one row per piece of a document.

    ``start`` and ``length`` say which ids of the document's ``doc_tokens`` the piece holds, ``ids``
    has them as little-endian unsigned 32-bit integers. The piece lies at ``offset`` of its
    ``sequence_id``, a sequence of ``window`` tokens in training step ``step_id``. A missing text is
    an empty one: its document has the end id alone. Rows that share a ``doc_id``, or have none,
    are packed as documents of their own.
    """
    if longest & (longest - 1):
        raise ValueError("the longest window must be a power of two")
    small_text_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(longest, step_tokens, TaskContext.get().partitionId() << 36)
        coder = encoder(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                ids, starts = coder.encode(texts)
                ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
                packer.add(batch.column("doc_id").slice(first, len(texts)).to_pylist(), np.split(ids, starts[1:-1]))
                yield packer.packed()
        yield packer.packed(last=True)

    ddl = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in COLUMNS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, ddl)


class Packer:
    """Packs documents in the order they are added; ``base`` starts the sequence and step ids."""

    def __init__(self, longest: int, step_tokens: int, base: int = 0):
        self.longest, self.step_tokens = longest, step_tokens
        self.next_sequence = self.next_step = base
        self.steps: dict[int, tuple[int, int]] = {}  # by window length: the open step and its free tokens
        self.rest: list[tuple[int, int, int]] = []  # open pieces as (length, document, start), by length
        self.docs: dict[int, tuple[int | None, np.ndarray]] = {}
        self.seen = 0

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        for doc_id, tokens in zip(doc_ids, ids, strict=True):
            self.docs[self.seen] = (doc_id, tokens)
            insort(self.rest, (len(tokens), self.seen, 0))
            self.seen += 1

    def packed(self, last: bool = False) -> pa.RecordBatch:
        """Full windows of what was added so far; the rest stays for the next call, or with ``last`` comes too."""
        rows: list[tuple] = []
        while self.rest:
            length, doc, start = self.rest.pop()
            if length >= self.longest:
                self._emit(rows, self.longest, [(self.longest, doc, start)])
                self._put_back(length - self.longest, doc, start + self.longest)
                continue
            window = 1 << (length - 1).bit_length()
            pieces = [(length, doc, start), *self._fill(window - length)]
            missing = window - sum(p[0] for p in pieces)
            if not missing:
                self._emit(rows, window, pieces)
            elif last:  # nothing else is left: smaller windows take these tokens
                left = window - missing
                for piece in pieces:
                    insort(self.rest, piece)
                part = 1 << (left.bit_length() - 1)
                self._emit(rows, part, self._fill(part))
            else:
                for piece in pieces:
                    insort(self.rest, piece)
                break
        open_docs = {doc for _, doc, _ in self.rest}
        self.docs = {doc: self.docs[doc] for doc in open_docs}
        columns = list(zip(*rows, strict=True)) or [()] * len(COLUMNS)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, COLUMNS.values(), strict=True)], list(COLUMNS))

    def _fill(self, gap: int) -> list[tuple[int, int, int]]:
        """Take pieces for ``gap`` tokens: the largest that fit, then a part of the largest left."""
        taken = []
        while gap and self.rest:
            k = bisect_right(self.rest, (gap, self.seen, 0))
            if k:
                piece = self.rest.pop(k - 1)
            else:
                length, doc, start = self.rest.pop()
                self._put_back(length - gap, doc, start + gap)
                piece = (gap, doc, start)
            taken.append(piece)
            gap -= piece[0]
        return taken

    def _put_back(self, length: int, doc: int, start: int) -> None:
        if length:
            insort(self.rest, (length, doc, start))

    def _emit(self, rows: list[tuple], window: int, pieces: list[tuple[int, int, int]]) -> None:
        step, free = self.steps.get(window, (0, 0))
        if not free:
            step, free = self.next_step, max(1, self.step_tokens // window) * window
            self.next_step += 1
        self.steps[window] = (step, free - window)
        offset = 0
        for length, doc, start in pieces:
            doc_id, ids = self.docs[doc]
            rows.append((doc_id, start, length, len(ids), self.next_sequence, offset, window, step,
                         ids[start:start + length].astype("<u4").tobytes()))
            offset += length
        self.next_sequence += 1
