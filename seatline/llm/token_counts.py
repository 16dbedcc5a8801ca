"""How many tokens each document has, for budgets and length limits, without keeping any ids.

Texts reach the tasks in Arrow batches of about equal bytes, and only lengths go back. A tokenizer file
says which characters can ever stand next to each other inside one token. Between any other two, a text
can be cut without changing its tokens: before nearly every space, and inside scripts written without
spaces. Texts are therefore counted piece by piece, however long they are, and a piece that recurs in a
batch only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seatline.llm.storage import small_text_batches
from seatline.llm.words import pieces, slices, text_bytes

BLANK = "▁"  # what a space becomes inside tokens
LONG_PIECE = 1 << 12  # characters from which a piece without a usable space is cut further
BATCH = 1 << 20  # bytes that the library encodes at once
SPACE, NOTHING = (pa.scalar(x, pa.large_string()) for x in (" ", ""))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of every whole text.

    ``model`` is a sentencepiece file that all machines can read. Tokens are those of the text alone, without
    marks for its start or end. A missing text is an empty one and has none. Every row gives one row, also
    where a ``doc_id`` is missing or repeated; an empty table gives an empty one.
    """
    small_text_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pc.binary_length(texts).cast(pa.int64()),
                     pa.array(counter.count(texts))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


@cache
def token_counter(model: str) -> TokenCounter:
    """This process's counter for a tokenizer file."""
    return TokenCounter(model)


class TokenCounter:
    def __init__(self, model: str):
        self.library = SentencePieceProcessor(model_file=model)
        texts = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())
                 if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.joined = {pair for text in texts for pair in pairwise(text)}
        # The library puts a blank before every text. Before a piece from the middle of a text, a character
        # that no token joins to anything keeps that blank apart.
        known = set("".join(texts))
        self.guard = next(c for c in map(chr, range(32)) if c not in known)
        self.guard_tokens = len(self.library.encode(self.guard))
        self.cut_at_spaces = all(b != BLANK or a == BLANK for a, b in self.joined)

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of each text; the space put first is the blank that the library itself starts with."""
        data, offsets = text_bytes(pc.binary_join_element_wise(SPACE, texts, NOTHING))
        cuts = self._cuts(data, offsets)
        coded = pieces(data, cuts).dictionary_encode()
        lengths = self._lengths(coded.dictionary)[np.asarray(coded.indices)]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return np.where(np.diff(offsets) > 1, np.diff(before[np.searchsorted(cuts, offsets)]), 0)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        if self.cut_at_spaces:  # not after another space or a blank, which ends in the byte 0x81
            cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _lengths(self, texts: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of each piece, as it has them in the middle of a text."""
        found = np.zeros(len(texts), np.int64)
        long = pc.greater(pc.binary_length(texts), LONG_PIECE).to_numpy(zero_copy_only=False)
        for k in np.flatnonzero(long).tolist():
            found[k] = sum(map(sum, map(self._encoded, self._parts(texts[k].as_py()))))
        short = np.flatnonzero(~long)
        for k in range(0, len(short), BATCH // 64):
            rows = short[k:k + BATCH // 64]
            found[rows] = self._encoded(texts.take(pa.array(rows)).to_pylist())
        return found

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(ids) - self.guard_tokens for ids in self.library.encode([self.guard + t for t in texts], num_threads=1)]

    def _parts(self, text: str) -> Iterator[list[str]]:
        """A long text in parts between characters that no token joins, a list of about ``BATCH`` bytes at a time."""
        text = text.replace(" ", BLANK)
        parts, size, start = [], 0, 0
        while start < len(text):
            stop = min(start + LONG_PIECE, len(text))
            while stop < len(text) and (text[stop - 1], text[stop]) in self.joined:
                stop += 1
            parts.append(text[start:stop])
            size, start = size + stop - start, stop
            if size >= BATCH // 4:
                yield parts
                parts, size = [], 0
        yield parts
