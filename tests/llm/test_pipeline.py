"""The stages of the corpus pipeline on rows that ids don't tell apart."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def prose(name, n=80):
    """Made up for the tests: a text of its own words."""
    return " ".join(f"{name}{i}" for i in range(n))


def texts(docs):
    return sorted(r.text for r in docs.collect())


def test_one_document_of_each_group_is_kept(spark):
    unlike = [prose(name) for name in ("ab", "cd", "ef", "gh", "ij")]
    rows = [(None, unlike[0]), (None, unlike[1]), (None, unlike[1]), (7, unlike[2]), (7, unlike[3]), (9, unlike[4]), (8, unlike[4]),
            (8, unlike[4]), (None, unlike[4])]
    docs = spark.createDataFrame([(*r, "host") for r in rows], SCHEMA)
    kept = corpus_pipeline.near_duplicate_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == unlike
    assert [r.doc_id for r in kept.collect() if r.text == unlike[4]] == [8]


def test_rejected_documents_go_whatever_their_ids(spark):
    good, bad = prose("ab"), "too short"
    docs = spark.createDataFrame([(None, good, "a"), (None, bad, "a"), (3, good, None), (3, bad, None), (None, None, "a")], SCHEMA)
    assert texts(corpus_pipeline.quality_rules(spark, docs, "")) == [good, good]


def test_toxic_documents_go_whatever_their_ids(spark, folder):
    rude = " vilesque grobber snarkle vilesque grobber"  # made up, like all words here
    rows = [(i, prose("ab", 60 + i % 7) + (rude if i % 4 == 0 else ""), "a") for i in range(400)]
    base = folder()
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    without_ids = [(None, prose("ab", 70), "a"), (None, prose("ab", 70) + rude, "a")]
    kept = corpus_pipeline.toxic_documents(spark, spark.createDataFrame(rows + without_ids, SCHEMA), base)
    assert [r.text for r in kept.where("doc_id is null").collect()] == [without_ids[0][1]]
