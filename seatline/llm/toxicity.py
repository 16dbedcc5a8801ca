"""Toxic passages in documents, found as maximum-scoring segments.

Words are runs of letters and digits. A word's terms are the word itself and its first letters, so
inflected forms also count together; in scripts without spaces every character is a word, and its term
is the characters from there on. A word scores as its highest term. A term's score
is its log-odds between toxic and clean documents, with a Dirichlet prior in proportion to its
frequency in the whole corpus, less three standard errors; terms without clear evidence are
neutral and cost a little. A linear scan then finds all maximal segments of each text.

How high segments of clean text score by chance follows an extreme-value law. Its rate and
scale are estimated from clean documents whose labels the term scores have not seen. Each
passage counts by how unlikely it is under that law, and a document by the sum.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import small_text_batches, stored
from seatline.llm.words import column_types, slices, split_words

LETTERS = 4  # of a word that make its stem
PRIOR = 0.3  # weight of the corpus prior, as a share of the labelled counts
ERRORS = 3.0  # standard errors taken off a log-odds
NEUTRAL = 0.01  # what a neutral word costs
CLEAN_COST = 2  # how many missed toxic documents a wrongly marked clean one weighs
MARKS = ".,;:!?()[]\"'«»“”„‘’"
# Accents and vowel signs, which Python does not count as letters, and joiners that are not seen.
SIGNS = "".join(chr(c) for c in range(0x300, 0x1F000) if unicodedata.category(chr(c))[0] == "M") + "\u00ad\u200c\u200d"
RUN = re.compile(f"[^\\W_]+(?:[{SIGNS}]+[^\\W_]*)*")
# Thai, Lao, Burmese and Khmer; from SYLLABLES on kana and Chinese characters, which say more each.
SYLLABLES = "\u3040"
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
SCRIPTS = re.compile(f"([{UNSPACED}]+)|[^{UNSPACED}]+")
SPACED = re.compile(f"[^{UNSPACED}]*")


@dataclass(frozen=True)
class Calibration:
    """Chance segments per word of clean text, their mean score, and the evidence at which documents count as toxic."""

    rate: float
    scale: float
    threshold: float


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 100_000,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and ``passages`` for every whole text.

    ``labels`` (``doc_id``, ``toxic``) are what the operator learns from: at most ``most_labels`` of
    them, chosen by a hash of the id; corpus frequencies come from all documents. Passages have
    ``first_word``, ``last_word`` and ``score``. A missing or empty text scores 0. Rows with a repeated
    or missing ``doc_id`` are scored one by one. Without labels of both kinds every score is 0.
    Columns of ``docs`` named in ``carry`` are returned too.
    """
    small_text_batches(docs.sparkSession)
    texts = docs.select(*carry, F.col("doc_id").cast("long"), "text")
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    sample = stored(sample.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0), "labels")
    scores = term_scores(texts, sample.where("not calibrates"))
    found = stored(find_passages(texts, scores, carry), "passages")
    chance = calibrate(found, sample.where("calibrates"))
    evidence = _evidence(chance)
    return found.withColumn("evidence", evidence).select(
        "doc_id", *carry, (F.col("evidence") / (F.col("evidence") + chance.threshold)).alias("score"),
        (F.col("evidence") >= chance.threshold).cast("int").alias("predicted"), "passages")


def term_scores(texts: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Scores of the terms that clearly mark toxic documents; ``labels`` must be few enough to broadcast."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").fill_null(-1).to_numpy(zero_copy_only=False)
            for start, part in slices(batch.column("text")):
                words = split_terms(part)
                if len(words.codes):
                    yield _term_counts(words, toxic[start:start + len(part)])

    counts = (texts.join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id", "left").select("toxic", "text")
              .mapInArrow(count, "term string, docs long, toxic long, clean long")
              .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("docs", "toxic", "clean"))))
    counts = stored(counts, "terms")
    docs, toxic, clean = counts.agg(F.sum("docs"), F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    weight = PRIOR * (toxic + clean)
    prior = F.col("docs") * (weight / docs)

    def log_odds(count: str, total: int):
        return F.log((F.col(count) + prior) / (total + weight - F.col(count) - prior))

    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    score = log_odds("toxic", toxic) - log_odds("clean", clean) - ERRORS * error
    # Only terms of the labelled sample can pass, and few of them do.
    return {r.term: r.score for r in counts.where("toxic > 0").select("term", score.alias("score")).where("score > 0").collect()}


def find_passages(texts: DataFrame, scores: dict[str, float], carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``carry``, ``n_words`` and all maximal segments of each text as ``passages``."""
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])
    labels = (*carry, "doc_id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("text")):
                words = split_terms(part)
                value = np.array([max(scores.get(t, 0.0) for t in terms) for terms in words.distinct] or [0.0])[words.codes]
                at = np.flatnonzero(value)
                bounds = np.searchsorted(at, words.first)
                segments = [
                    [dict(zip(("first_word", "last_word", "score"), s)) for s in
                     maximal_segments((at[a:b] - first).tolist(), value[at[a:b]].tolist(), NEUTRAL)]
                    for a, b, first in zip(bounds, bounds[1:], words.first)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, len(part)) for c in labels), pa.array(np.diff(words.first)),
                     pa.array(segments, pa.list_(passage))], [*labels, "n_words", "passages"])

    return texts.mapInArrow(find, column_types(texts, labels) + "n_words long, "
                                  "passages array<struct<first_word: long, last_word: long, score: double>>")


def maximal_segments(at: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments of a sequence that scores ``scores`` at positions ``at`` and ``-cost`` elsewhere.

    Each segment is (first position, last position, sum). A candidate keeps the running total before
    and after it, and the nearest earlier candidate that starts lower. It is joined with that one if
    it ends higher; following these pointers keeps the scan linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, pointer
    total, previous = 0.0, -1
    for position, score in zip(at, scores, strict=True):
        first, low = position, total - cost * (position - previous - 1)
        total, previous = low + score, position
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, _, low, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, position, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def calibrate(found: DataFrame, labels: DataFrame) -> Calibration:
    """Fit the law of chance segments and the threshold on documents that ``labels`` (few) cover."""
    known = found.join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id")
    total = F.aggregate("passages", F.lit(0.0), lambda a, p: a + p["score"])
    words, segments, score = known.where("toxic = 0").agg(F.sum("n_words"), F.sum(F.size("passages")), F.sum(total)).first()
    # One segment of mean score a half stands for what was not seen.
    rate = ((segments or 0) + 1) / ((words or 0) + 1)
    chance = Calibration(rate, ((score or 0) + 0.5) / ((segments or 0) + 1), 3.0)
    # Most documents have no evidence at all, so equal values are counted before they come here.
    rows = sorted(known.groupBy(_evidence(chance).alias("evidence")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect())
    evidence, toxic, clean = (np.array(c) for c in zip(*rows, strict=True)) if rows else np.zeros((3, 0))
    if not toxic.sum() or not clean.sum():
        return chance
    # Values from position k on count as toxic: take the k with the least harm.
    wrong_clean = np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    mistakes = np.concatenate(([0], np.cumsum(toxic))) + CLEAN_COST * wrong_clean
    k = int(np.argmin(mistakes[1:])) + 1
    high = evidence[k] if k < len(evidence) else evidence[-1] + 2
    return Calibration(chance.rate, chance.scale, max(0.1, float(evidence[k - 1] + high) / 2))


def _evidence(chance: Calibration):
    """Sum over passages of minus the log of how many as high chance gives in a clean text of that length."""
    by_chance = F.log(F.greatest(F.col("n_words") * chance.rate, F.lit(math.e ** -2)))
    return F.aggregate("passages", F.lit(0.0), lambda a, p: a + F.greatest(F.lit(0.0), p["score"] / chance.scale - by_chance))


@dataclass
class TermWords:
    """Words of a batch of texts: ``codes`` index ``distinct``, the terms of each; text i has words first[i] to first[i + 1]."""

    codes: np.ndarray
    distinct: list[tuple[str, ...]]
    first: np.ndarray


def split_terms(texts: pa.LargeStringArray) -> TermWords:
    stretches = split_words(texts)
    distinct: list[tuple[str, ...]] = []
    ends = [0]
    for stretch in stretches.distinct.to_pylist():
        distinct += words_of(stretch)
        ends.append(len(distinct))
    codes, sizes = _expanded(stretches.codes, np.array(ends))
    return TermWords(codes, distinct, np.concatenate(([0], np.cumsum(sizes)))[stretches.first])


def words_of(stretch: str) -> list[tuple[str, ...]]:
    """The terms of each word in a stretch without white space; one without letters is a word as well."""
    stretch = stretch.strip(MARKS).lower()
    if stretch.isalnum() and (stretch.isascii() or SPACED.fullmatch(stretch)):
        return [(stretch, stretch[:LETTERS])]
    found: list[tuple[str, ...]] = []
    for run in RUN.findall(stretch):
        if run.isascii():
            found.append((run, run[:LETTERS]))
            continue
        for part in SCRIPTS.finditer(run):
            text = part[0]
            if part[1]:
                found += [(text[i:i + (2 if c >= SYLLABLES else LETTERS)],) for i, c in enumerate(text)]
            else:
                found.append((text, text[:LETTERS]))
    # Words can be written with other signs in place of letters.
    start = stretch[:LETTERS]
    if not found:
        return [(start,)]
    if start not in found[0]:
        found[0] += (start,)
    return found


def _expanded(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``ends[c]`` to before ``ends[c + 1]`` for each c of ``codes`` in turn, and how many each gives."""
    sizes = np.diff(ends)[codes]
    return np.repeat(ends[codes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), sizes


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.concatenate(([True], numbers[1:] != numbers[:-1]))]


def _term_counts(words: TermWords, toxic: np.ndarray) -> pa.RecordBatch:
    """In how many documents each term occurs: of all, of the toxic and of the clean ones."""
    numbers: dict[str, int] = {}
    terms = np.array([numbers.setdefault(t, len(numbers)) for word in words.distinct for t in word])
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words.distinct), np.int64, len(words.distinct)))))
    doc = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    at, sizes = _expanded(words.codes, ends)
    once = _distinct(np.repeat(doc, sizes) << 32 | terms[at])
    term, label = once & 0xFFFFFFFF, toxic[once >> 32]
    counts = [np.bincount(term[of], minlength=len(numbers)) for of in (slice(None), label == 1, label == 0)]
    return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.string()), *map(pa.array, counts)], ["term", "docs", "toxic", "clean"])
