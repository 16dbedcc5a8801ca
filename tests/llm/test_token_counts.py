"""Token counts against the sentencepiece library on whole texts."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seatline.llm import token_counts
from seatline.llm.token_counts import count_tokens, token_counter

PARTS = ["the", "Thing", "é", " ", "  ", "\n", "\t", "▁", "　", "\x00", ".", ",", "<s>", "</s>", "1", "漢字", "ab" * 30, "\U0001f600",
         "かな", "́", " of the", "aaaa"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("long_piece", (3, 1 << 12))
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=60).map("".join), min_size=1, max_size=5))
def test_counts_equal_those_of_whole_texts(long_piece, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "LONG_PIECE", long_piece)
        got = token_counter(path).count(pa.array(texts, pa.large_string())).tolist()
    assert got == [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]


def test_long_texts_with_and_without_spaces(model):
    texts = ["漢字かな交じり文です。" * 40_000, "word and word\n" * 100_000, " " * 50_000]
    got = token_counter(model).count(pa.array(texts, pa.large_string())).tolist()
    assert got == [len(ids) for ids in SentencePieceProcessor(model_file=model).encode(texts)]


def test_every_row_is_counted(odd_documents, model):
    library = SentencePieceProcessor(model_file=model)
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    expected = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in odd_documents.collect()]
    assert sorted(map(tuple, count_tokens(odd_documents, model).collect()), key=key) == sorted(expected, key=key)
    assert count_tokens(odd_documents.limit(0), model).count() == 0
