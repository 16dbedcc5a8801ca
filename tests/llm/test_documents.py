"""Quality rules, toxicity and near-duplicates against plain versions over single texts."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from seatline.llm import simhash
from seatline.llm.components import smallest_reachable
from seatline.llm.quality import judge_documents
from seatline.llm.simhash import linked_fingerprints, near_duplicates
from seatline.llm.toxicity import maximal_segments, score_toxicity

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark, odd_documents):
    extra = [(100, "a b c d\na b c d\n \n x a b c\n", "h"), (101, "#a $b &c " * 30, "h"), (102, "a a a a a", "h")]
    docs = odd_documents.select("doc_id", "text", "source").union(spark.createDataFrame(extra, "doc_id long, text string, source string"))
    got = sorted(tuple(r)[:1] + tuple(r)[2:7] + (r.base_failed,) for r in judge_documents(docs).where("doc_id != 3").collect())
    expected = []
    for r in docs.where("doc_id != 3").collect():
        m = plain_measures(r.text)
        expected.append((r.doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0]))
    assert got == sorted(expected)
    assert judge_documents(docs).count() == docs.count()
    assert judge_documents(docs.limit(0)).count() == 0


def test_small_hosts_are_judged_like_large_ones(spark):
    good = " ".join(f"word{i}" for i in range(60))  # made up for the test
    rows = [(100 * h + i, good if h % 2 or i == 0 else "short", f"host{h}") for h in range(8) for i in range(5)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("not base_failed").collect()
    assert {(int(r.source[4:]) % 2, r.kept) for r in judged} == {(0, False), (1, True)}


def test_bad_hosts_are_rejected_whole(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 10 else bad, f"fine{i % 4}") for i in range(400)]
    rows += [(1000 + i, good if i < 5 else bad, "spam") for i in range(60)] + [(2000, good, None), (2001, bad, "tiny")]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[1000 + i] for i in range(60))
    assert kept[2000] and not kept[2001] and all(kept[i] == (i % 10 != 0) for i in range(400))


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments(seed):
    rng = random.Random(seed)
    scores = [rng.choice([0, 0, 0, 1.0, 2.5]) for _ in range(60)]
    values = [s or -0.7 for s in scores]

    def plain(start, stop):
        """The highest-scoring stretch (the shortest of equals), then those on either side of it."""
        best = max(((sum(values[a:b]), a - b, -a) for a in range(start, stop) for b in range(a + 1, stop + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return [*plain(start, a), (a, b - 1, round(best[0], 6)), *plain(b, stop)]

    at = [i for i, s in enumerate(scores) if s]
    found = [(a, b, round(s, 6)) for a, b, s in maximal_segments(at, [scores[i] for i in at], 0.7)]
    assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in plain(0, 60)))
    assert max(s for *_, s in found) == max(s for *_, s in plain(0, 60))


def test_toxicity_on_held_out_texts(spark, odd_documents):
    rng = random.Random(5)
    common, rude = [f"{a}{b}" for a in "bcdfglmn" for b in ("amol", "erin", "osta", "ulip")], ["vilesque", "grobber", "snarkle"]
    rows, labels = [], []
    for i in range(600):  # made up: every sixth text holds rude words
        words = rng.choices(common, k=80)
        if i % 6 == 0:
            for k in range(20, 32, 3):
                words[k] = rng.choice(rude) + rng.choice(["", "s", "!"])
        rows.append((1000 + i, " ".join(words)))
        labels.append((1000 + i, int(i % 6 == 0)))
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    known = spark.createDataFrame(labels[:400] + [(None, 1), (1, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, known).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    wrong = [r.doc_id for r in got if r.doc_id and r.doc_id >= 1400 and r.predicted != ((r.doc_id - 1000) % 6 == 0)]
    assert len(wrong) <= 2
    toxic = next(r for r in got if r.doc_id == 1000)
    assert any(p.first_word >= 20 and p.last_word <= 31 for p in toxic.passages)
    assert {r.predicted for r in score_toxicity(odd_documents, known.limit(0)).collect()} == {0}


def test_toxic_words_anywhere_between_spaces(spark):
    """Made up: unspaced scripts, words joined by other signs than spaces, and rude words that start like clean ones."""
    rng = random.Random(6)
    common = [f"{a}{b}" for a in "bcdfglmn" for b in ("amol", "erin", "osta", "ulip")] + ["grobnik", "vileda"]
    signs = {"han": [chr(0x4E00 + i) for i in range(300)], "thai": [chr(0x0E01 + i) for i in range(40)]}
    kinds = [(signs["han"], "", ["\u767d\u75f4", "\u7b28\u86cb"]), (signs["thai"], "", ["\u0e04\u0e27\u0e32\u0e22"]),
             (common, "\u00a0", ["snarkle"]), (common, "/", ["snarkle"]), (common, " ", ["grobber", "vilesque"])]
    rows = []
    for i in range(1500):
        units, joint, rude = kinds[i % 5]
        words = rng.choices(units, k=80)
        if i // 5 % 3 == 0:
            for k in range(20, 32, 3):
                words[k] = rng.choice(rude)
        rows.append((i, joint.join(words), int(i // 5 % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 1000")).collect()}
    for kind in range(5):
        held_out = [(got[i], toxic) for i, _, toxic in rows[1000:] if i % 5 == kind]
        assert sum(a != b for a, b in held_out) <= 3, kind


def plain_fingerprint(text):
    words = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest node reachable from each, by flooding."""
    found = {}
    for node in sorted(nodes):
        queue = [] if node in found else [node]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = node
                queue += [n for n in nodes if n not in found and linked(at, n)]
    return found


def test_near_duplicates(spark, odd_documents):
    rng = random.Random(2)
    base = [f"word{rng.randrange(500)}" for _ in range(400)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(400)] = "changed"
        rows.append((100 + i, " ".join(words).upper() if i % 2 else "\n".join(words)))
    docs = odd_documents.where("doc_id != 3").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = plain_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {d: (prints[d], expected[d]) for d in prints}
    assert near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(odd_documents).count() == odd_documents.count()


@pytest.mark.parametrize(("bits", "segments", "crowd"), [(4, 3, 2000), (4, 4, 2000), (4, 3, 10), (3, 2, 5), (2, 4, 2000)])
def test_linked_fingerprints(spark, bits, segments, crowd):
    rng = random.Random(bits * segments)
    prints = [rng.getrandbits(64) for _ in range(30)]
    while len(prints) < 120:  # clusters whose members differ in a few bits
        prints.append(prints[rng.randrange(len(prints))] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"), bits, segments, crowd).collect()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
    assert all(near(r.a, r.b) for r in links)
    nodes, pairs = [s[0] for s in signed], {(r.a, r.b) for r in links}
    assert plain_components(nodes, lambda a, b: (min(a, b), max(a, b)) in pairs) == plain_components(nodes, near)


def test_components_of_long_chains(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    chains = [(a, b) for a, b in zip(order[:200], order[1:200])] + [(a, b) for a, b in zip(order[200:], order[201:])]
    got = {r.node: r.smallest for r in smallest_reachable(spark.createDataFrame(chains, "u long, v long")).collect()}
    assert got == {n: min(part) for part in (order[:200], order[200:]) for n in part}
    assert smallest_reachable(spark.createDataFrame([], "u long, v long")).select(F.col("node")).count() == 0


def test_lookups_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash._linked_halfway(spark.range(50).withColumnRenamed("id", "fingerprint"), bits=4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
