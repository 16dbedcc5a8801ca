"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of a text's
word shingles. To find fingerprints within a few bits, the 64 bits are cut into segments.
If two fingerprints differ in at most ``bits`` bits, they differ in few bits of at least one
segment. So each is stored under its segment values and looked up under all values in a small
Hamming ball around them; the matches are verified over all 64 bits.

Equal fingerprints are one entry, so copies cost nothing. A segment value that very many
different fingerprints share is not paired up: those are linked through the values halfway
between them instead, whose number grows with the entries and not with their square.

Spark can't foresee how many lookups a fingerprint makes and might take them for a small table to
broadcast. Joins of tables that grow with the corpus therefore ask for a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seatline.llm.components import smallest_reachable
from seatline.llm.storage import small_text_batches, stored
from seatline.llm.words import SPACE, column_types, slices, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, segments: int = 3,
                    crowd: int = 2000, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``group_print`` (longs) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``bits`` bits or fewer. Over links, ``group_print`` is
    the smallest fingerprint and ``component_id`` the smallest ``doc_id`` that can be reached; the latter is null
    in groups without ids. Columns of ``docs`` named in ``carry`` are returned too. Texts without words, missing ones too, have fingerprint 0
    and are linked like any other. More ``segments`` mean fewer lookups with more matches each: three
    suit up to some hundred million different fingerprints, two suit more.
    """
    prints = stored(fingerprints(docs, words, carry), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    links = stored(linked_fingerprints(distinct.select("fingerprint"), bits, segments, crowd), "links")
    smallest = smallest_reachable(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    members = stored(distinct.hint("merge").join(smallest, F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", "first_doc", F.coalesce("smallest", "fingerprint").alias("group_print")), "members")
    first = members.groupBy("group_print").agg(F.min("first_doc").alias("component_id"))
    # A large group makes one large key here; its rows are narrow, and Spark splits such a join.
    groups = stored(members.hint("merge").join(first, "group_print").select("fingerprint", "group_print", "component_id"), "groups")
    return prints.hint("merge").join(groups, "fingerprint").select("doc_id", *carry, "fingerprint", "group_print", "component_id")


def fingerprints(docs: DataFrame, words: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """The SimHash of each whole text over shingles of ``words`` words, with A-Z in lower case.

    Shingles are words joined by a space and hashed by XXH64 with seed 42, repeats included; a text
    with fewer words is one shingle.
    """
    small_text_batches(docs.sparkSession)
    labels = (*carry, "doc_id")
    columns = docs.select(*carry, F.col("doc_id").cast("long"), "text")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, len(texts)) for c in labels),
                     pa.array(simhashes(texts, words).view(np.int64))], [*labels, "fingerprint"])

    return columns.mapInArrow(fingerprint, column_types(columns, labels) + "fingerprint long")


def simhashes(texts: pa.LargeStringArray, words: int) -> np.ndarray:
    data, offsets = text_bytes(texts)
    found = np.zeros(len(texts), np.uint64)
    if not len(data):
        return found
    space = SPACE[data]
    starts = ~space & np.concatenate(([True], space[:-1]))
    inside = offsets[:-1][offsets[:-1] < len(data)]
    starts[inside] = ~space[inside]
    # One space before each word, none elsewhere: then a shingle is a stretch of these bytes.
    keep = np.flatnonzero(~space)
    word_of = np.cumsum(starts)[keep]
    tight = np.full(len(keep) + word_of[-1] if len(keep) else 0, ord(" "), np.uint8)
    tight[np.arange(len(keep)) + word_of] = LOWER[data[keep]]
    begin = np.searchsorted(word_of, np.arange(1, word_of[-1] + 1)) + np.arange(1, word_of[-1] + 1) if len(keep) else keep
    end = np.append(begin[1:] - 1, len(tight))
    first = np.concatenate(([0], np.cumsum(starts)))[offsets]
    memory = tight.tobytes()
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if b > a:
            last = max(a + 1, b - words + 1)
            stops = end[min(a + words, b) - 1:b]
            hashes = np.array([xxh64_intdigest(memory[x:y], 42) for x, y in zip(begin[a:last].tolist(), stops.tolist())],
                              np.uint64)
            found[i] = _majority(hashes)
    return found


def _majority(hashes: np.ndarray) -> np.uint64:
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]


def linked_fingerprints(distinct: DataFrame, bits: int, segments: int, crowd: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``bits`` bits of each other, directly or by steps as short."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    # With one more each, the radii add up to one more than bits: some segment must be within its radius.
    radii = [(bits + 1) // segments + (i < (bits + 1) % segments) - 1 for i in range(segments)]
    value = F.col("fingerprint")

    def part(i: int):
        return F.shiftrightunsigned(value, cuts[i]).bitwiseAND((1 << cuts[i + 1] - cuts[i]) - 1)

    used = [i for i in range(segments) if radii[i] >= 0]
    stored_under = F.array(*(F.struct(F.lit(i).alias("segment"), part(i).alias("value")) for i in used))
    balls = {i: [sum(1 << b for b in flips) for r in range(radii[i] + 1)
                 for flips in combinations(range(cuts[i + 1] - cuts[i]), r)] for i in used}

    def ball(i: int):
        return F.transform(F.array(*map(F.lit, balls[i])), lambda flip: F.struct(
            F.lit(i).alias("segment"), part(i).bitwiseXOR(flip.cast("long")).alias("value")))

    looked_up = F.concat(*map(ball, used))
    entries = distinct.select(value.alias("a"), F.inline(stored_under))
    lookups = distinct.select(value.alias("b"), F.inline(looked_up))

    crowded = stored(entries.groupBy("segment", "value").count().where(F.col("count") > crowd).drop("count"), "crowded")
    links = []
    if not crowded.isEmpty():
        members = lookups.join(crowded, ["segment", "value"], "left_semi").select(F.col("b").alias("fingerprint")).distinct()
        links.append(_linked_halfway(members, bits))
        entries = entries.join(crowded, ["segment", "value"], "left_anti")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    links.append(entries.hint("merge").join(lookups, ["segment", "value"]).where((F.col("a") != F.col("b")) & near).select("a", "b"))
    return reduce(DataFrame.unionByName, links).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked_halfway(members: DataFrame, bits: int) -> DataFrame:
    """Link fingerprints through the 64-bit values between them.

    Two fingerprints within ``bits`` bits have a value between them that is within half of ``bits`` from
    one (rounded down) and from the other (rounded up). Everything around a value is linked to the
    smallest fingerprint that is within the rounded-down half of it.
    """
    single = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    around = F.array("fingerprint")
    for _ in range((bits + 1) // 2):
        around = F.array_distinct(F.concat(around, F.flatten(F.transform(
            around, lambda x: F.transform(single, lambda flip: x.bitwiseXOR(flip))))))
    spread = members.select("fingerprint", F.explode(around).alias("between"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("between"))) <= bits // 2
    smallest = spread.groupBy("between").agg(F.min(F.when(close, F.col("fingerprint"))).alias("a"), F.count("*").alias("n"))
    return (spread.withColumnRenamed("fingerprint", "b").hint("merge").join(smallest.where("n > 1"), "between")
            .where("a != b").select("a", "b"))
