"""Token ids by the tokenizers library, each distinct word encoded once per Python process.

Byte-pair tokenizers never join text across the start of white space, nor across an ASCII
letter and the punctuation mark after it. Texts are cut there, every distinct stretch goes
through the library once, and the ids are put together with array operations. The result
equals encoding each text whole; it is several times faster on real text.
"""

from __future__ import annotations

from sys import getsizeof

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatline.llm.words import SPACE, pieces, text_bytes

LETTER = np.zeros(256, bool)
LETTER[ord("A"):ord("Z") + 1] = LETTER[ord("a"):ord("z") + 1] = True
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in ".,;:!?"]] = True
# Last byte but one of every non-ASCII white-space character in UTF-8.
WIDE_SPACE = np.zeros(256, bool)
WIDE_SPACE[[0xC2, 0x80, 0x81, 0x9A]] = True

# Python doubles a dictionary's memory just above this size.
MOST_STRETCHES = 690_000
MOST_BYTES = 120 << 20  # of all stretches; in scripts without spaces they are long
ENTRY = 110  # bytes that an entry takes besides its text

_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file, which every machine must be able to read."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


class Encoder:
    def __init__(self, path: str, most: int = MOST_STRETCHES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most = most
        # The library cuts a text at special tokens before anything else, so one can part texts.
        self.parting = next((i for i, t in sorted(self.tokenizer.get_added_tokens_decoder().items())
                             if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)), None)
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[str, int] = {}
        self._start = np.zeros(1 << 16, np.int64)
        self._length = np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._used = 0
        self._bytes = 0

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start (one more for the end)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = _cuts(data, offsets)
        coded = pieces(data, cuts).dictionary_encode()
        slots = self._slots(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        length = self._length[slots]
        ends = np.cumsum(length)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._start[slots] - (ends - length), length)]
        return ids, np.concatenate(([0], ends))[np.searchsorted(cuts, offsets)]

    def _slots(self, stretches: list[str]) -> np.ndarray:
        if len(self._slot) + len(stretches) > self.most or self._bytes > MOST_BYTES:
            self._forget()
        known = self._slot
        new = [s for s in stretches if s not in known]
        self._bytes += sum(map(getsizeof, new)) + ENTRY * len(new)
        for k in range(0, len(new), 20_000):
            self._add(new[k:k + 20_000])
        return np.fromiter(map(known.__getitem__, stretches), np.int64, len(stretches))

    def _add(self, stretches: list[str]) -> None:
        flat, length = self.by_library(stretches)
        first, last = len(self._slot), len(self._slot) + len(stretches)
        self._start, self._length = (_room(a, last) for a in (self._start, self._length))
        self._ids = _room(self._ids, self._used + len(flat))
        self._length[first:last] = length
        self._start[first:last] = self._used + np.cumsum(length) - length
        self._ids[self._used:self._used + len(flat)] = flat
        self._used += len(flat)
        self._slot.update(zip(stretches, range(first, last), strict=True))

    def by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has; many short texts in one call where that is safe."""
        mark = None if self.parting is None else self.tokenizer.id_to_token(self.parting)
        if mark is None or any(mark in t for t in texts):
            groups = [texts[k:k + 1] for k in range(len(texts))]
        else:
            groups = [texts[k:k + 200] for k in range(0, len(texts), 200)]
        found = self.tokenizer.encode_batch_fast([(mark or "").join(g) for g in groups], add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        if len(groups) == len(texts):
            return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))
        ends = [np.append(np.flatnonzero(x == self.parting), len(x)) for x in ids]
        length = np.concatenate([np.diff(e, prepend=-1) - 1 for e in ends])
        return np.concatenate([x[x != self.parting] for x in ids]), length


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate((array, np.zeros(max(size, len(array)), array.dtype)))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space = SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (MARK[data[1:]] & LETTER[data[:-1]])
    cut[2:-1] &= ~((data[1:-1] >= 0x80) & WIDE_SPACE[data[:-2]])
    cut[offsets] = True
    return np.flatnonzero(cut)
