"""Ad-spend CSV exports landed as text lines: parsed per file, rejected per file.

A file is one (file_name, generation). Its header (line 1) maps synonyms to the five
required columns; data lines are cut into fields by CSV's quoting rules, whatever their number. A missing column, an unparseable date or number rejects
the whole file; nothing from a rejected file is loaded. Validation runs as one
grouped aggregate per file, so files are checked in parallel and no file is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.operators.dedupe import latest_per_key
from seatline.session import materialize
from seatline.sources.keyed_table import KeyedTable

# Header synonyms (lower-cased, trimmed) to the canonical column.
HEADER_SYNONYMS = {
    "day": "date",
    "date": "date",
    "reporting starts": "date",
    "campaign name": "campaign_name",
    "campaign": "campaign_name",
    "amount spent (usd)": "spend",
    "amount spent": "spend",
    "spend": "spend",
    "spend (usd)": "spend",
    "impressions": "impressions",
    "link clicks": "clicks",
    "clicks (all)": "clicks",
    "pin clicks": "clicks",
    "clicks": "clicks",
}
REQUIRED = ["date", "campaign_name", "spend", "impressions", "clicks"]
FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
NUMBER = r"^-?\$?-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?$"


def _fields(line: Column) -> Column:
    """The fields of a CSV line, however many; quoted ones can hold commas and doubled quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(found, lambda f: F.trim(F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f)))


def _canon(h: Column) -> Column:
    name = F.lower(F.trim(F.regexp_replace(h, "﻿", "")))
    expr = F.lit(None).cast("string")
    for k, v in HEADER_SYNONYMS.items():
        expr = F.when(name == k, F.lit(v)).otherwise(expr)
    return expr


def parse_date(s: Column) -> Column:
    """YYYY-M-D, M/D/YYYY or YYYY/M/D; anything else (or an impossible date) is NULL."""
    iso = F.regexp_extract(s, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 0) != ""
    us = F.regexp_extract(s, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 0) != ""
    ymd = F.regexp_extract(s, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 0) != ""

    def mk(y, m, d):
        return F.try_to_date(F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int")), "yyyy-MM-dd")

    g = lambda p, i: F.regexp_extract(s, p, i)
    return (
        F.when(iso, mk(g(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1), g(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 2), g(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 3)))
        .when(us, mk(g(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3), g(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1), g(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 2)))
        .when(ymd, mk(g(r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1), g(r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 2), g(r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 3)))
    )


def parse_number(s: Column) -> Column:
    """US number with optional '$', thousands commas and minus; empty is 0; bad is NULL."""
    empty = s.isNull() | (s == "")
    clean = F.regexp_replace(s, r"[$,]", "")
    return F.when(empty, F.lit(0.0)).when(s.rlike(NUMBER), clean.try_cast("double"))


def _platform(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, r"(?:^|/)(meta|pinterest)(?:/|$)", 1), F.lit(""))


SPEND = ["platform", "key", "date", "campaign_name", "spend", "impressions", "clicks", "file_name", "updated_at"]
TABLE = ["key", "platform", "date", "campaign_name", "spend", "impressions", "clicks", "file_name", "generation", "line_number"]
REPORT = ("file_name string, generation long, platform string, status string, data_rows long, skipped_rows long, "
          "error_line int, error_value string")


def parse_spend_lines(lines: DataFrame) -> DataFrame:
    """Every data line of every file, typed, with its file's header positions and a
    per-row error (field text) where a value cannot be parsed."""
    slim = lines.select("file_name", "generation", "line_number", "line")
    headers = slim.where(F.col("line_number") == 1).select(
        "file_name", "generation", _fields(F.col("line")).alias("h")
    )
    canon = F.transform("h", lambda x: _canon(x))
    header_pos = headers.select(
        "file_name", "generation",
        *[(F.array_position(canon, F.lit(c)).cast("int")).alias(f"pos_{c}") for c in REQUIRED],
    )
    data = slim.where(F.col("line_number") > 1).withColumn("f", _fields(F.col("line")))
    j = data.join(header_pos, ["file_name", "generation"], "left")
    pick = lambda c: F.when(F.col(f"pos_{c}") > 0, F.element_at("f", F.col(f"pos_{c}")))
    typed = j.select(
        "file_name", "generation", "line_number",
        _platform(F.col("file_name")).alias("platform"),
        pick("date").alias("date_text"),
        pick("campaign_name").alias("campaign_name"),
        pick("spend").alias("spend_text"),
        pick("impressions").alias("impressions_text"),
        pick("clicks").alias("clicks_text"),
    ).withColumn("date", parse_date(F.col("date_text"))).withColumn(
        "spend", parse_number(F.col("spend_text"))
    ).withColumn("impressions", parse_number(F.col("impressions_text"))).withColumn(
        "clicks", parse_number(F.col("clicks_text"))
    )
    has_campaign = F.coalesce(F.col("campaign_name"), F.lit("")) != ""
    error_value = (
        F.when(F.col("date").isNull(), F.col("date_text"))
        .when(F.col("spend").isNull(), F.col("spend_text"))
        .when(F.col("impressions").isNull(), F.col("impressions_text"))
        .when(F.col("clicks").isNull(), F.col("clicks_text"))
    )
    bad = F.col("date").isNull() | F.col("spend").isNull() | F.col("impressions").isNull() | F.col("clicks").isNull()
    return typed.withColumn("has_campaign", has_campaign).withColumn(
        "row_error", F.when(has_campaign & bad, F.coalesce(error_value, F.lit("")))
    )


def spend_file_report(lines: DataFrame) -> DataFrame:
    """Per file version: accepted or rejected, rows given and skipped, first offending line."""
    slim = lines.select("file_name", "generation", "line_number", "line")
    files = slim.groupBy("file_name", "generation").agg(F.min("line_number").alias("_first"))
    headers = slim.where(F.col("line_number") == 1).select(
        "file_name", "generation", F.transform(_fields(F.col("line")), lambda x: _canon(x)).alias("canon")
    )
    missing = F.exists("req", lambda r: ~F.array_contains(F.col("canon"), r))
    head = headers.withColumn("req", F.array(*[F.lit(c) for c in REQUIRED])).select(
        "file_name", "generation", F.coalesce(missing, F.lit(True)).alias("missing_column")
    )
    rows = parse_spend_lines(lines)
    per_file = rows.groupBy("file_name", "generation").agg(
        F.count_if("has_campaign").alias("data_rows"),
        F.count_if(~F.col("has_campaign")).alias("skipped_rows"),
        F.min(F.when(F.col("row_error").isNotNull(), F.struct("line_number", "row_error"))).alias("_err"),
    )
    j = files.join(head, ["file_name", "generation"], "left").join(per_file, ["file_name", "generation"], "left")
    missing_col = F.coalesce(F.col("missing_column"), F.lit(True))
    rejected = missing_col | F.col("_err").isNotNull()
    return j.select(
        "file_name", "generation", _platform(F.col("file_name")).alias("platform"),
        F.when(rejected, "rejected").otherwise("accepted").alias("status"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("skipped_rows", F.lit(0)).cast("bigint").alias("skipped_rows"),
        F.when(missing_col, F.lit(1)).when(rejected, F.col("_err.line_number")).cast("int").alias("error_line"),
        F.when(missing_col, F.lit(None).cast("string")).when(rejected, F.col("_err.row_error")).alias("error_value"),
    )


def ingest_spend_csv(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed daily spend rows of accepted files."""
    accepted = spend_file_report(lines).where("status = 'accepted'")
    return _accepted_rows(lines, accepted).select(*SPEND, *(["line_number"] if keep_line else []))


def _accepted_rows(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    rows = parse_spend_lines(lines).where("has_campaign").join(accepted, ["file_name", "generation"], "left_semi")
    return rows.withColumns({
        "key": F.lower(F.sha1(F.concat_ws("|", F.col("platform"), F.date_format("date", "yyyy-MM-dd"), F.col("campaign_name")))),
        "impressions": F.col("impressions").cast("bigint"), "clicks": F.col("clicks").cast("bigint"),
        "updated_at": F.timestamp_micros(F.col("generation"))})


# ---------------------------------------------------------------- loading with a ledger

def spend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Stored spend, one row per platform, day and campaign: that of the newest upload."""
    return KeyedTable(spark, path, ["key"], ["generation", "file_name", "line_number"], buckets=8)


def spend_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What became of every upload: the newest entry of each, with the columns of ``spend_file_report``."""
    entries = spend_table(spark, path).notes(REPORT)
    return latest_per_key(entries, ["file_name", "generation"], ["merge"])


def load_spend_files(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Load the uploads among ``lines`` that were not loaded before; returns their new entries in the ledger.

    An upload is one generation of a file. Its rows and its entry become visible together. A rejected upload changes no
    row and is looked at again in later runs, but enters the ledger only once while the finding stays the same.
    """
    known = spend_ledger(spark, path)
    loaded = known.where("status = 'accepted'")
    fresh = lines.join(loaded, ["file_name", "generation"], "left_anti")
    report = materialize(spend_file_report(fresh), "spend-report")
    news = report.exceptAll(known.select(report.columns))
    if not news.isEmpty():
        rows = _accepted_rows(fresh, report.where("status = 'accepted'")).select(*TABLE)
        spend_table(spark, path).merge(rows, notes=news)
    return news
