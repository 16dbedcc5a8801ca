"""Quality rules for documents, judged by text and by host.

A document fails by itself if it is short or mostly repeats itself. Failures are then summed
by host. A host's failure rate is shrunk towards the rate of all hosts with a beta prior whose
strength comes from how much the hosts differ, so a host with few documents is judged mostly
by the others. Documents of hosts whose shrunk rate is too high are rejected as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import small_text_batches, stored
from seatline.llm.words import SPACE, column_types, slices, split_words, text_bytes

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                    most_failures: float = 0.5, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document (``doc_id``, ``source`` as its host, ``text``) with its measures and verdicts.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of them lie in
    repeated three-word windows. ``host_rate``: the host's shrunk failure rate. ``kept``: false for
    documents that failed and for all of a host whose rate exceeds ``most_failures``. A missing text has no
    words; documents without a source, or all of one source, are judged by themselves only (``host_rate`` is null). Every row gives one row,
    repeated ones too; an empty table gives an empty one. Columns of ``docs`` named in ``carry`` are returned too.
    """
    failed = ((F.col("n_words") < least_words)
              | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    measured = stored(measure_texts(docs, carry).withColumn("base_failed", failed), "text-measures")
    rates = host_rates(measured)
    rejected = F.coalesce(F.col("host_rate") > most_failures, F.lit(False))
    with_host = measured.where("source is not null").join(rates, "source", "left")
    without = measured.where("source is null").withColumn("host_rate", F.lit(None).cast("double"))
    return (with_host.unionByName(without)
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", *carry, "source", *MEASURES, "base_failed", "host_rate", "kept"))


def host_rates(measured: DataFrame) -> DataFrame:
    """``source`` and ``host_rate``: the failure rate shrunk with an empirical beta prior.

    The prior has the hosts' mean failure rate, and the strength at which binomial draws from it
    vary as the observed rates do (method of moments). A single host has no other to be compared with, and no rate.
    """
    hosts = stored(measured.where("source is not null").groupBy("source").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failures")), "hosts")
    n, bad = F.col("host_docs"), F.col("host_failures")
    total, failures, hosts_n, squares, spread = hosts.agg(
        F.sum(n), F.sum(bad), F.count("*"), F.sum(n * n), F.sum(bad * bad / n)).first()
    if hosts_n < 2:
        return hosts.select("source", F.lit(None).cast("double").alias("host_rate"))
    mean = failures / total
    within = mean * (1 - mean)
    # Weighted variance between hosts, less what chance alone gives.
    effective = total - squares / total
    between = (spread - total * mean * mean - (hosts_n - 1) * within) / effective
    strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.select("source", ((bad + mean * strength) / (n + strength)).alias("host_rate"))


def measure_texts(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``source``, the columns in ``carry`` and the measures of each whole text; words are parted by ASCII white space.

    ``word_chars``: characters in words. ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``:
    lines with a word that equal an earlier line. ``n_repeat_words``: words in three-word windows that
    the text has more than once, the first occurrence included.
    """
    small_text_batches(docs.sparkSession)
    labels = (*carry, "doc_id", "source")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, len(texts)) for c in labels), *map(pa.array, _measures(texts))],
                    [*labels, *MEASURES])

    columns = docs.select(*carry, F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return columns.mapInArrow(measure, column_types(columns, labels) + ", ".join(f"{m} long" for m in MEASURES))


def _measures(texts: pa.LargeStringArray) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    words = split_words(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    lines = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        full = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
        lines[i] = len(full) - len(set(full))
    starts_char = data & 0xC0 != 0x80
    return [np.diff(words.first), per_text(starts_char & ~SPACE[data]), per_text(SYMBOL[data]), lines,
            repeated_words(words.codes, words.first)]


def repeated_words(codes: np.ndarray, first: np.ndarray, window: int = 3) -> np.ndarray:
    """How many words of each text lie in word windows that occur in it more than once."""
    found = np.zeros(len(first) - 1, np.int64)
    for i, (start, stop) in enumerate(zip(first, first[1:])):
        n = stop - start - window + 1
        if n < 2:
            continue
        key = codes[start:start + n]
        for k in range(1, window):
            if k > 1:  # numbered anew, so that the keys stay exact
                key = np.unique(key, return_inverse=True)[1]
            key = key * (1 << 32) + codes[start + k:start + k + n]
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        at = np.flatnonzero(count[number] > 1)
        covered = np.zeros(stop - start, bool)
        for k in range(window):
            covered[at + k] = True
        found[i] = covered.sum()
    return found
