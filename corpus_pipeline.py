"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before it kept and the
folder of landed tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.llm import jobs
from seatline.llm.packing import pack_documents
from seatline.llm.quality import judge_documents
from seatline.llm.simhash import near_duplicates
from seatline.llm.storage import stored
from seatline.llm.toxicity import score_toxicity

KEY = "_row_key"


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that pass the quality rules, by themselves and by their host."""
    docs = _keyed(docs)
    return _kept(docs, judge_documents(docs, carry=(KEY,)).where("kept"))


def toxic_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that are not toxic, as learned from the labels."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    docs = _keyed(docs)
    return _kept(docs, score_toxicity(docs, labels, carry=(KEY,)).where("predicted = 0"))


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: one with the group's smallest id, if it has ids at all."""
    docs = _keyed(docs)
    first = near_duplicates(docs, carry=(KEY,)).where("doc_id <=> component_id").groupBy("group_print").agg(F.min(KEY).alias(KEY))
    return docs.join(first.select(KEY), KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near_duplicates", near_duplicate_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the landed documents; every stage starts from the stored result of the one before."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of id, source and text, which are all that a verdict depends on.

    So it tells rows apart that have no id or share one. Lengths and marks for what is missing keep it unambiguous.
    """
    parts = (F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce(F.length("source"), F.lit(-1)).cast("string"),
             "source", "text")
    return docs.withColumn(KEY, F.sha2(F.concat_ws(" ", *parts).cast("binary"), 256))


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``verdicts``, without the key."""
    return docs.join(verdicts.select(KEY), KEY, "left_semi").drop(KEY)
