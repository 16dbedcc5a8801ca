"""Collocations: words that stand together far more often than their own counts suggest.

Counting all short runs of words by their text would shuffle the corpus several times over. Instead, every
run gets a 64-bit fingerprint from prefix polynomials over the hashes of its words, and only fingerprints
are counted, each with a pointer to a text that holds the run. A run of three words or more is counted only
if both shorter runs inside it are frequent. The texts of the few frequent runs are looked up afterwards. Pointers carry part of a second, independent hash: where it differs within one
fingerprint, different runs were counted as one, and those are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from seatline.llm.storage import in_order, small_text_batches, stored
from seatline.llm.words import pieces, slices, text_bytes

BREAK = np.zeros(256, bool)
BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
GAP = BREAK.copy()
GAP[[9, 32]] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[ord("A"):ord("Z") + 1] = True

BASE = 0x9E3779B97F4A7C15  # of the polynomials; odd, so that it has an inverse
SLICE = 8 << 20
PLACES = (1 << 48) - 1
FILTER_BITS = 26
FOUND = "print long, mark int, n long, lang string, phrase string, n_words int"


def collocations(docs: DataFrame, most: int = 2000, longest: int = 3, least: int = 10, covered: int = 50, bits: int = 64) -> DataFrame:
    """The ``most`` strongest collocations of 2 to ``longest`` words in every language.

    Texts are split at punctuation marks and line ends, then into words at spaces and tabs; A to Z count as lower
    case. A phrase with at least ``least`` occurrences ``a`` scores a * a / (l * r) at its weakest cut, in whole
    millionths, where ``l`` and ``r`` count the parts. A phrase is left out where a longer frequent one covers
    ``covered`` percent of its occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``; equal scores rank by ``a``, then by phrase.

    A missing language is ``und``, a missing text an empty one. Every row counts, also repeated ones; an empty table
    gives an empty one. ``bits`` is the length of the fingerprints.
    """
    counted = phrase_counts(docs, longest, least, bits)
    phrases = counted.where("n_words > 0")
    candidates = phrases.where("n_words > 1").withColumnRenamed("count", "a").withColumn("words", F.split("phrase", " "))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), "
                   "start -> array_join(slice(words, start, size), ' '))))")
    longer = (candidates.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    ranked = in_order(kept, "lang", F.desc("score"), F.desc("a"), "phrase")
    words = counted.where("n_words = 0").select("lang", F.col("count").alias("n"))
    places = (ranked.groupBy("lang").agg(F.min("position").alias("first")).join(words, "lang")
              .select("lang", "n", F.posexplode(F.expr(f"sequence(first, first + {most - 1})")).alias("before", "position")))
    # By position too, so that the phrases of a large language meet their ranks in many tasks.
    return ranked.join(places, ["lang", "position"]).select("lang", (F.col("before") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``count`` of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase counts all words of a language. See ``collocations`` for odd rows.
    """
    small_text_batches(docs.sparkSession, rows=20_000)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("lang", "text")).bitwiseAND(PLACES).alias("place"))

    def frequent_runs(lengths: range, inner: np.ndarray | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for runs, part in _runs(batches, lengths, bits, inner):
                yield runs.counted(part.column("place").to_numpy())

        # Each slice of text sends a fingerprint once. Most are rare, so adding up before the shuffle would hardly shrink them.
        return stored(texts.mapInArrow(count, "print long, n long, pointer long").repartition("print").groupBy("print").agg(
            F.sum("n").alias("count"), F.min("pointer").alias("low"), F.max("pointer").alias("high")).where(F.col("count") >= least), "frequent")

    frequent = last = frequent_runs(range(min(longest, 2) + 1), None)
    for length in range(3, longest + 1):
        last = frequent_runs(range(length, length + 1), _bitmap(last))
        frequent = frequent.unionByName(last)
    frequent = frequent.groupBy("print").agg(F.sum("count").alias("count"), F.min("low").alias("low"), F.max("high").alias("high"))
    mixed = F.shiftright("low", 48) != F.shiftright("high", 48)
    wanted = frequent.where(~mixed).groupBy(F.col("low").bitwiseAND(PLACES).alias("place")).agg(F.collect_list("print").alias("prints"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("prints").flatten().to_numpy()
            for runs, _ in _runs([batch], range(longest + 1), bits, own=prints):
                yield runs.read()

    found = texts.join(wanted, "place").mapInArrow(read, FOUND).drop("n").dropDuplicates(["print", "mark"])
    marked = frequent.select("print", F.shiftrightunsigned("low", 48).cast("int").alias("mark"), "count")
    counted = found.join(marked, ["print", "mark"]).drop("print", "mark")

    # Fingerprints of 64 bits are shared by next to none of the frequent phrases, however large the corpus.
    shared = np.array([r[0] for r in frequent.where(mixed).select("print").collect()], np.int64)
    if not len(shared):
        return stored(counted, "phrases")

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _ in _runs(batches, range(longest + 1), bits, own=shared):
            yield runs.read()

    again = texts.mapInArrow(recount, FOUND).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("count"))
    return stored(counted.unionByName(again.where(F.col("count") >= least)), "phrases")


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """One bit for each fingerprint, by its last ``FILTER_BITS`` bits; of the same size for any corpus."""
    bit = F.col("print").bitwiseAND((1 << FILTER_BITS) - 1) + 1  # buckets and positions count from 1
    rows = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows.collect():
        found[(row.bucket - 1) * len(row.bits):][:len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def _has(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bit = prints & ((1 << FILTER_BITS) - 1)
    return bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def _runs(batches: Iterator[pa.RecordBatch], lengths: range, bits: int, inner: np.ndarray | None = None,
          own: np.ndarray | None = None) -> Iterator[tuple[Runs, pa.Table]]:
    """The runs of words in each slice of texts, by length, and the rows that the texts come from."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for start, texts in slices(batch.column("text"), SLICE):
            part = table.slice(start, len(texts))
            words = Words(texts, part.column("lang").combine_chunks(), bits)
            for length in lengths:  # one at a time, as their arrays are far larger than the text
                runs = Runs.of(words, length, inner, own)
                if len(runs.prints):
                    yield runs, part


class Words:
    """The words of a slice of texts in lower case, with sums that give the fingerprint of any run of them."""

    def __init__(self, texts: pa.LargeStringArray, langs: pa.StringArray, bits: int):
        data, offsets = text_bytes(texts)
        data = np.where(CAPITAL[data], data + np.uint8(32), data)
        gap = GAP[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = gap[1:] != gap[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        coded = pieces(data, cuts).dictionary_encode()
        is_word = ~gap[cuts[:-1]] if len(data) else np.zeros(0, bool)
        starts = cuts[:-1][is_word]
        self.codes, self.distinct = np.asarray(coded.indices)[is_word], coded.dictionary
        self.text = (np.searchsorted(offsets, starts, "right") - 1).astype(np.int32)
        self.stretch = np.cumsum(BREAK[data], dtype=np.int32)[starts] + self.text  # alike for words with no break between them
        spoken = langs.dictionary_encode()
        self.langs, self.lang = spoken.dictionary, np.asarray(spoken.indices)[self.text]
        self.bits = bits

        n = len(self.codes)
        power, self.inverse = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h[self.codes] * power[:-1], dtype=np.uint64)))
                     for h in _hashes(self.distinct.to_pylist()).T]
        # With a tab, which no word has: else the word 'en' in 'de' would count as the word 'de' in 'en'.
        self.lang_hash = _hashes([f"{lang}\t" for lang in self.langs.to_pylist()])

    def hashed(self, first: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        """The first or second hash of the runs of ``length`` words from ``first`` on."""
        sums, (salt,) = self.sums[which], _hashes([str(length)])
        run = (sums[first + length] - sums[first]) * self.inverse[first]
        return (run + self.lang_hash[self.lang[first], which]) * (salt[which] | np.uint64(1))

    def prints(self, first: np.ndarray, length: int) -> np.ndarray:
        return (self.hashed(first, length) >> np.uint64(64 - self.bits)).view(np.int64)


@dataclass
class Runs:
    """Runs of ``length`` words: fingerprint, top of the second hash, first word, occurrences."""

    words: Words
    length: int
    prints: np.ndarray
    checks: np.ndarray
    first: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int, inner: np.ndarray | None, own: np.ndarray | None) -> Runs:
        """All runs of the given length between breaks; the empty one, per language, counts its words.

        ``inner`` is a bitmap that must hold both runs shorter by a word; ``own`` lists the fingerprints looked for.
        """
        if length:
            first = np.flatnonzero(words.stretch[length - 1:] == words.stretch[:max(len(words.stretch) - length + 1, 0)])
            weight = np.ones(len(first), np.int32)
        else:
            _, first, weight = np.unique(words.lang, return_index=True, return_counts=True)
        if inner is not None:
            kept = _has(inner, words.prints(first, length - 1)) & _has(inner, words.prints(first + 1, length - 1))
            first, weight = first[kept], weight[kept]
        prints = words.prints(first, length)
        if own is not None:
            kept = np.isin(prints, own)
            first, weight, prints = first[kept], weight[kept], prints[kept]
        checks = (words.hashed(first, length, 1) >> np.uint64(48)).astype(np.uint16)
        return cls(words, length, prints, checks, first.astype(np.int32), weight)

    def counted(self, places: np.ndarray) -> pa.RecordBatch:
        """Occurrences of each fingerprint, with one pointer: 16 bits of the second hash, 48 bits for the row."""
        one, count = self._groups()
        pointer = (self.checks[one].astype(np.uint64) << np.uint64(48)) | places[self.words.text[self.first[one]]].astype(np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.prints[one]), pa.array(count), pa.array(pointer.view(np.int64))], ["print", "n", "pointer"])

    def read(self) -> pa.RecordBatch:
        """The words and occurrences of each run."""
        one, count = self._groups()
        codes = self.words.codes[self.first[one][:, None] + np.arange(self.length)]
        used, places = np.unique(codes, return_inverse=True)
        names = self.words.distinct.take(pa.array(used)).to_pylist()
        phrases = [" ".join(names[c] for c in run) for run in places.reshape(codes.shape).tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.prints[one]), pa.array(self.checks[one].astype(np.int32)), pa.array(count), self.words.langs.take(pa.array(self.words.lang[self.first[one]])).cast(pa.string()),
             pa.array(phrases, pa.string()), pa.array(np.full(len(one), self.length, np.int32))], ["print", "mark", "n", "lang", "phrase", "n_words"])

    def _groups(self) -> tuple[np.ndarray, np.ndarray]:
        """One run for each fingerprint and second hash, and how often it occurs; split groups do no harm."""
        order = np.argsort(self.prints, kind="stable")
        prints, checks = self.prints[order], self.checks[order]
        new = np.ones(len(order), bool)
        new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
        starts = np.flatnonzero(new)
        return order[starts], np.add.reduceat(self.weight[order], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _hashes(texts: list[str]) -> np.ndarray:
    """Two independent 64-bit hashes of each text."""
    return np.frombuffer(b"".join(xxh3_128_digest(t) for t in texts), np.uint64).reshape(-1, 2)
