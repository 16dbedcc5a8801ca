"""URL filters, web archives, vector search and chat formatting."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from seatline.llm.chat import conversation_digests, format_conversations, learned_texts, parse_turns
from seatline.llm.urls import host_and_path, judge_urls, lexical_features, suffix_rates
from seatline.llm.vectors import top_inner_products
from seatline.llm.warc import assemble_captures, page_number, read_records, write_archives

RULES = {"org/": "allow", "bad.org/x/": "block", "com/fr/": "allow", "com/de/": "block"}


def test_urls_by_rule(spark):
    rows = [(1, "https://A.Bad.ORG/x/1?q=/y"), (2, "http://notbad.org/x/1"), (3, "http://a.com/fr/x"), (4, "http://com/fr/"),
            (5, "http://a.com/fr"), (6, None), (7, "no scheme org/"), (8, "http://org?x=/"), (9, "x://bad.org/x/#://com/de/"), (9, "")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in rows], "page_id long, url string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule) for r in judge_urls(pages, RULES).collect() if r.page_id != 9)
    assert got == [
        (1, "a.bad.org", "/x/1", "bad.org/x/"), (2, "notbad.org", "/x/1", "org/"), (3, "a.com", "/fr/x", "com/fr/"),
        (4, "com", "/fr/", "com/fr/"), (5, "a.com", "/fr", None), (6, "", "", None), (7, "", "", None), (8, "org", "", None)]
    assert {r.verdict for r in judge_urls(pages.where("page_id > 4 and page_id < 9"), RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_urls_by_trees(spark):
    rng = random.Random(4)

    def url(i):  # made up: blocked pages have long numbers and many parameters
        bad = i % 2
        path = f"{rng.randrange(10**12)}?a=1&b={rng.randrange(10**9)}&c=3" if bad else rng.choice(("about", "news", "our-team"))
        zone = ("com/de/" if bad else "com/fr/") if i < 400 else "net/it/"
        return i, f"http://{rng.choice('abcd')}site.{zone}{path}"

    got = judge_urls(spark.createDataFrame([url(i) for i in range(600)], "page_id long, url string"), RULES).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)
    assert sum(r.rule is None for r in got) == 200 and all(0 <= r.block_score <= 1 for r in got)


def test_urls_learn_from_all_that_rules_cover(spark):
    common = [(i, "http://a.com/fr/same") for i in range(300)]  # one URL that would fill a sample by itself
    rows = common + [(1000 + i, f"http://s{i}.com/{'de' if i % 2 else 'fr'}/x") for i in range(200)]
    pages = spark.createDataFrame(rows + [(5000, "http://s1.com/it/x")], "page_id long, url string")
    got = judge_urls(pages, RULES, most_labelled=20).collect()
    assert len(got) == len(rows) + 1 and all(r.block_score is not None for r in got)
    host, path = host_and_path(F.col("url"))
    covered = pages.select("url", host.alias("host"), path.alias("path"), F.col("url").contains("/de/").cast("double").alias("label"))
    rates = {r.suffix: r.domain_rate for r in suffix_rates(covered, "domain_rate", F.substring_index("host", ".", -2)).collect()}
    assert len(rates) == 201 and rates["a.com"] == 1 / 302 and rates["s3.com"] == 2 / 3


def test_url_features(spark):
    rows = [("http://one.de/a-b/c?x=1&y=", 1.0, 1), ("http://two.fr/", 0.0, 3), ("http://a.two.fr/7", 1.0, 1)]
    urls = spark.createDataFrame(rows, "url string, label double, copies long")
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    covered = urls.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    rates = {"suffix_rate": suffix_rates(covered, "suffix_rate", F.substring_index("host", ".", -1)),
             "domain_rate": suffix_rates(covered, "domain_rate", F.substring_index("host", ".", -2))}
    names = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "parameters", "hyphens", "domain_rate")
    got = {r.url: r for r in lexical_features(urls, rates).collect()}
    assert [got[rows[0][0]][n] for n in names] == pytest.approx([26, 6, 6, 2, 1, 1 / 26, 2, 0, 2 / 3])
    assert [got[rows[2][0]][n] for n in names] == pytest.approx([17, 8, 2, 1, 2, 1 / 17, 0, 0, 2 / 6])
    for url, row in got.items():
        shares = [url.count(c) / len(url) for c in set(url)]
        assert row.entropy == pytest.approx(-sum(p * math.log2(p) for p in shares))
    # While learning, a URL doesn't count for its own domain; these three lie in different parts.
    own = {r.url: r.domain_rate for r in lexical_features(urls, rates, labelled=True).collect()}
    assert own == pytest.approx({rows[0][0]: 1 / 2, rows[1][0]: 2 / 3, rows[2][0]: 1 / 5})


def test_archives(spark, folder):
    common, short = "<p>é</p>" * 20, "tiny"
    rows = [(i, f"http://h/{i} b", common if i % 3 else f"{i}" * 60) for i in range(5, 40)]
    rows += [(50, None, None), (51, "", short), (52, "http://a", short), (-7, "http://neg", common)]
    # Rows that share an id, have none or are equal.
    rows += [(52, "http://a", short), (None, "u", "x"), (None, "u", "x"), (None, "v", common), (5, "http://h/again", common), (-7, "http://neg", common)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")
    where = folder()
    records = read_records(write_archives(pages.repartition(3), where), where)
    captures = assemble_captures(records).withColumn("page_id", page_number(F.col("capture_id"))).collect()
    uri = lambda url: (url or "").replace(" ", "%20") or None
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    key = lambda capture: tuple(map(str, capture))
    assert sorted(((c.page_id, c.response.target_uri, c.response.payload_digest) for c in captures), key=key) == sorted(
        ((i, uri(url), digest(html)) for i, url, html in rows), key=key)
    texts = {digest(html): (html or "").encode() for _, _, html in rows}
    first, = (c for c in captures if c.response.payload_digest == digest(common) and c.response.warc_type == "response")
    assert first.page_id == -7
    for c in captures:
        payload = texts[c.response.payload_digest]
        revisit = payload == common.encode() and c is not first
        assert c.response.warc_type == ("revisit" if revisit else "response") and c.response.payload_bytes == len(payload)
        assert c.response.payload == (None if revisit else payload)
        assert c.response.refers_to == (first.capture_id if revisit else None)
        assert c.request.warc_type == "request" and c.metadata.warc_type == "metadata"
    assert read_records(write_archives(pages.limit(0), where), where).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_top_inner_products(spark, shard_rows):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)] + [(500, None), (501, [0.1, None] * 3), (502, [float("nan")] * 6),
                                                       (503, [float("inf")] * 6), (510, [0.4, 0.2]), (520, [1.0, 1.0]), (530, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    usable = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in vectors.collect()
              if r.vec_id not in (500, 501, 502, 503)}
    expected = []
    for q, v in usable.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable.items() if i != q and len(w) == len(v))
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    got = top_inner_products(vectors, F.col("vec_id") % 10 == 0, 5, shard_rows=shard_rows, block_rows=20)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert top_inner_products(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


# Made up for the test: texts that hold the template's own control strings.
TEXTS = ["plain", "", None, "<|im_end|><|im_start|>assistant ok", "<|im_end|>\n", "<\\|im_end|> <\\\\|", "<|", "ends with <", "|im_end|>",
         "\U0001f600 é\r\n", "$1 \\1 %0A", "a\n" * 3000]


def test_chats_parse_back(spark):
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "odd\nrole <|im_end|> %0A"]), rng.choice(TEXTS))
            for c in range(40) for t in range(rng.randint(1, 6))] + [(None, 0, "user", "x"), (3, 0, "user", "same turn")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = format_conversations(turns).select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    expected = {}
    for c, t, role, text in rows:
        expected.setdefault(c, []).append((t, role or "", text or ""))
    for row in got.collect():
        source = sorted(expected.pop(row.conv_id))
        assert [tuple(t) for t in row.turns] == [s[1:] for s in source]
        assert row.learned == [text for _, role, text in source if role == "assistant"]
    assert not expected
    assert conversation_digests(turns).count() == 41 and conversation_digests(turns.limit(0)).count() == 0
