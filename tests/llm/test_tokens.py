"""Encoding, decoding, token files and packing against the tokenizers library itself."""

import dataclasses
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatline.llm import chunked_bpe, encoding
from seatline.llm.chunked_bpe import chunk_cuts, decode_ids, encode_chunked, encode_texts, round_trip
from seatline.llm.encoding import encoder
from seatline.llm.packing import pack_documents
from seatline.llm.token_files import read_token_files, write_token_files
from seatline.llm.words import text_bytes

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
PARTS = ["the", "Thing", "é", "é", " ", "  ", "\n", " ", " ", "　", "\x1c", "'s", ".", ",", "!", "1", "漢",
         "<|endoftext|>", "|", ">", "İ", "\U0001f600", "«", "ing that "]


def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=80).map("".join), min_size=1, max_size=5))
def test_ids_equal_those_of_whole_texts(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = library(path)
    for encode in (encoder(path).encode, lambda t: encode_chunked(t, path)):
        ids, starts = encode(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(t) for t in texts]


def test_shared_passages_are_cut_alike():
    passage = "".join(chr(97 + x) for x in np.random.default_rng(1).integers(0, 26, 20_000))
    cuts = []
    for text in (passage, "a different start " + passage):
        data, offsets = text_bytes(pa.array([text], pa.large_string()))
        cuts.append({len(text) - c for c in chunk_cuts(data, offsets).tolist()})
    assert len(cuts[0] & cuts[1]) > 20 and len(cuts[0] ^ cuts[1]) <= 4


def prose(n):
    """Made up for the test: many different words, so that chunks have word starts and joins."""
    pick = np.random.default_rng(n)
    return "".join("".join(map(chr, pick.integers(97, 123, pick.integers(1, 9)))) + " \n."[pick.integers(0, 3)] for _ in range(n))


@pytest.mark.parametrize("name", FILES)
def test_joins_of_chunks_are_repaired(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [prose(3000), prose(2500), "x" + prose(3000), "\u6f22\u5b57" * 9000]
    expected = [library(path)(t) for t in texts]

    def ids():
        found, starts = encode_chunked(pa.array(texts, pa.large_string()), path)
        return [found[a:b].tolist() for a, b in zip(starts, starts[1:])]

    assert ids() == expected
    # Chunks that claim other ids for their outer words than the library gives: the joins don't agree, so the text is encoded whole.
    table = {t: dataclasses.replace(c, last_ids=b"none") for t, c in chunked_bpe._TABLES[path].items() if c.inner is not None}
    for chunk in table.values():
        chunk.inner = chunk.inner[:1]
    chunked_bpe._TABLES[path].update(table)
    assert ids() == expected
    chunked_bpe._TABLES.clear()


def test_tables_are_limited_by_bytes(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])
    monkeypatch.setattr(encoding, "MOST_BYTES", 1 << 20)
    coder = encoding.Encoder(path)
    for k in range(12):
        coder.encode(pa.array([chr(0x4E00 + k) * 100_000], pa.large_string()))
        assert coder._bytes < 2 << 20


def test_round_trip(odd_documents, tokenizers):
    path = os.path.join(tokenizers, FILES[1])
    tokenizer = Tokenizer.from_file(path)
    got = decode_ids(encode_texts(odd_documents, path), path).collect()
    assert sorted(map(str, round_trip(odd_documents, path).collect())) == sorted(map(str, got))
    assert round_trip(odd_documents.limit(0), path).count() == 0
    expected = [(r.doc_id, library(path)(r.text)) for r in odd_documents.collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.text == tokenizer.decode(r.ids, skip_special_tokens=False) for r in got)


def test_token_files(odd_documents, tokenizers, folder):
    path, where = os.path.join(tokenizers, FILES[0]), folder()
    manifest = write_token_files(odd_documents.repartition(5), path, 0, where)
    rows = sorted(read_token_files(manifest, where).collect(), key=lambda r: r.start)
    order = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, doc in zip(rows, order, strict=True):
        ids = [*library(path)(doc.text), 0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, row.ids) == (doc.doc_id, start, len(ids), crc, ids)
        start += len(ids)


def test_token_files_of_no_documents(odd_documents, tokenizers, folder):
    where = folder()
    manifest = write_token_files(odd_documents.limit(0), os.path.join(tokenizers, FILES[0]), 0, where)
    assert read_token_files(manifest, where).count() == 0


def test_packing(spark, odd_documents, tokenizers):
    path = os.path.join(tokenizers, FILES[1])
    long_texts = spark.range(100, 160).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("one two three "), (F.col("id") % 17 * 40).cast("int")).alias("text"))
    docs = odd_documents.select("doc_id", "text").where("doc_id != 3").union(long_texts).coalesce(2)
    pieces = pack_documents(docs, path, 2, longest=512, step_tokens=2048).collect()
    by_doc, by_sequence, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        steps[p.step_id].add((p.sequence_id, p.window))
    for doc in docs.collect():
        parts = sorted(by_doc.pop(doc.doc_id), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == [*library(path)(doc.text), 2]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
    assert not by_doc
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        size = sum(p.length for p in parts)
        assert size == parts[0].window <= 512 and size & (size - 1) == 0
    assert all(len({w for _, w in s}) == 1 and sum(w for _, w in s) <= 2048 for s in steps.values())
    assert pack_documents(docs.limit(0), path, 2).count() == 0
