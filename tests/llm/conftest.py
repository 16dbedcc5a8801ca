import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def folder(tmp_path_factory):
    """A new folder for each call."""
    return lambda: str(tmp_path_factory.mktemp("files"))


# Made up for the tests: missing, empty, repeated and unusual texts.
ODD_TEXTS = [None, "", " ", "\n\n", "word", "Two  words here", "a b c a b c a b c", "it's, they're; don't!",
             "<|endoftext|> as text", "étude 　 naïve", "\U0001f600\U0001f600 ok", "x" * 5000, "tab\tand\r\nline ends \n"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with a repeated id, a missing id and source, and columns named like results."""
    rows = [(i, t, f"host{i % 2}", "clash", 1.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "another text with the same id", None, None, None), (None, "no id", "host0", "clash", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, score double")
