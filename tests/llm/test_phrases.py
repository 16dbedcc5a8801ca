"""Collocations against plain counting of words in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seatline.llm.phrases import collocations, phrase_counts


def named(lang):
    return "und" if lang is None else lang


def counts(rows, longest=3):
    found, words = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            piece = re.findall("[^ \t]+", piece)
            words[named(lang)] += len(piece)
            for n in range(1, longest + 1):
                for i in range(len(piece) - n + 1):
                    found[named(lang), tuple(piece[i:i + n])] += 1
    return found, words


def plain(rows, most, longest=3, least=10, covered=50):
    found, words = counts(rows, longest)
    candidates = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= least}
    longer = defaultdict(int)
    for (lang, phrase), a in candidates.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                longer[lang, phrase[i:i + n]] = max(a, longer[lang, phrase[i:i + n]])
    by_lang = defaultdict(list)
    for (lang, phrase), a in candidates.items():
        if 100 * longer[lang, phrase] >= covered * a:
            continue
        score, _, l, r = min((1_000_000 * a * a // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k, found[lang, phrase[:k]],
                              found[lang, phrase[k:]]) for k in range(1, len(phrase)))
        by_lang[lang].append((-score, -a, " ".join(phrase).encode(), l, r))
    return [(lang, rank, text.decode(), -a, l, r, words[lang], -score)
            for lang, found in by_lang.items() for rank, (score, a, text, l, r) in enumerate(sorted(found)[:most], 1)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = ["the", "The", "of", "New", "york", "étude", "ÉTUDE", "a-b", "x" * 300, "word", "zz", "zz"]
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! ", "\v", "\x0c"]
    made = [(pick.choice(["en", "en", "en", "de", None, ""]), "".join(pick.choice(vocabulary) + pick.choice(marks) for _ in range(pick.randrange(60))))
            for _ in range(300)]
    return made + [("en", None), (None, ""), ("en", " .. ,"), ("de", "the of")] + [("en", "copied passage of some words")] * 40


@pytest.mark.parametrize("bits", (64, 9))  # with few bits, most fingerprints stand for several phrases
def test_collocations_equal_plain_counting(spark, rows, bits):
    docs = spark.createDataFrame([(k % 50 or None, *r, 1) for k, r in enumerate(rows)], "doc_id long, lang string, text string, count int")
    got = [tuple(r) for r in collocations(docs.repartition(6), most=25, bits=bits).collect()]
    assert sorted(got) == sorted(plain(rows, 25)) and len(got) > 60
    found, words = counts(rows)
    expected = {(lang, " ".join(p), len(p), n) for (lang, p), n in found.items() if n >= 10} | {(k, "", 0, n) for k, n in words.items() if n >= 10}
    assert {(r.lang, r.phrase, r.n_words, r["count"]) for r in phrase_counts(docs, bits=bits).collect()} == expected


def test_longer_phrases_and_empty_tables(spark, rows):
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, lang string, text string")
    got = [tuple(r) for r in collocations(docs, most=10_000, longest=5, least=5, covered=80).collect()]
    assert sorted(got) == sorted(plain(rows, 10_000, 5, 5, 80)) and max(len(r[2].split(" ")) for r in got) == 5
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("text is null")).count() == 0


def test_words_that_name_languages(spark):
    rows = [("en", "de de es")] * 12 + [("de", "en es")] * 15 + [("es", "de en")] * 11
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, lang string, text string")
    assert sorted(tuple(r) for r in collocations(docs).collect()) == sorted(plain(rows, 2000))
