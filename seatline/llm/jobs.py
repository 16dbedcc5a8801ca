"""The operators of this package applied to whole landed tables, one function per job.

Each takes the Spark session and the folder of landed Parquet tables (``documents``, ``labels``, ``pages``,
``embeddings``, ``conversations``). Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.llm import chunked_bpe, packing, phrases, quality, simhash, token_counts, token_files, toxicity, urls, vectors, warc
from seatline.session import scratch_path
from seatline.sources.tables import Tables

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return urls.judge_urls(Tables(spark, base).read("pages"), URL_RULES)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the quality rules, by themselves and by their host."""
    return quality.judge_documents(Tables(spark, base).read("documents"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out to measure the scores on."""
    tables = Tables(spark, base)
    scores = toxicity.score_toxicity(tables.read("documents"), tables.read("labels").where(f"not ({HELD_OUT})"))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted", "passages")


def token_file_positions(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token files and say where each document lies in them."""
    folder = scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(
        Tables(spark, base).read("documents"), tokenizer_file("byte_bpe_50k.json"), 0, folder)
    return token_files.read_token_files(manifest, folder, ids=False)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC files and describe each capture read back from them."""
    folder = scratch_path(spark, "archives")
    files = warc.write_archives(Tables(spark, base).read("pages"), folder)
    captures = warc.assemble_captures(warc.read_records(files, folder, payload=False))
    return captures.select(
        warc.page_number(F.col("capture_id")).alias("page_id"), F.col("response.payload_bytes"), F.col("response.payload_digest"),
        F.col("response.warc_type").alias("record_type"), warc.page_number(F.col("response.refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors most like every fiftieth one."""
    return vectors.top_inner_products(Tables(spark, base).read("embeddings"), F.col("vec_id") % 50 == 0, k=5)


def tokenizer_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = chunked_bpe.round_trip(Tables(spark, base).read("documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    pieces = packing.pack_documents(Tables(spark, base).read("documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_id")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(Tables(spark, base).read("documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(Tables(spark, base).read("documents"))


def document_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds a window of 4,096 tokens."""
    counted = token_counts.count_tokens(Tables(spark, base).read("documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
