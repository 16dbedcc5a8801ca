"""Tables kept up to date by merges and streams: any split into runs, any order and any repeat give the same rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatline import jobs
from seatline.config import Params
from seatline.plans import builds
from seatline.plans.core import Core
from seatline.sources import spend_csv
from seatline.sources.tables import Tables
from seatline.streaming import latest

ROWS = "k string, v int, t string"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_newest_versions_from_a_stream_with_a_stop(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    logs, landed = Tables(spark, base).change_logs(), str(tmp_path / "landed")
    early = F.crc32(F.coalesce("payload", F.lit("")).cast("binary")) % 3 == 0  # rows arrive in no order
    for part in (early, ~early):
        latest.land_change_logs(logs.where(part), landed)
        versions = latest.merge_change_logs(spark, [landed], str(tmp_path / "newest"), files_per_batch=3, buckets=4)
    again = latest.merge_change_logs(spark, [landed], str(tmp_path / "newest"))
    expected = jobs.latest_versions(spark, base)
    assert rows_of(versions.read().select(expected.columns)) == rows_of(expected) == rows_of(again.read().select(expected.columns))


def hit(user, session, order, at):
    """Made up for the test: a purchase hit with the few fields that links need."""
    micros = int(dt.datetime.fromisoformat(at).replace(tzinfo=dt.UTC).timestamp() * 1e6)
    return {"event_date": at[:10].replace("-", ""), "shard": at[:10].replace("-", ""), "event_timestamp": micros, "event_name": "purchase",
            "user_pseudo_id": user, "ecommerce": {"transaction_id": order},
            "event_params": [{"key": "ga_session_id", "value": {"int_value": session}}]}


HEADER = "Day,Campaign name,Amount spent (USD),Impressions,Link clicks"


def upload(name, generation, *lines):
    return [(name, generation, i, line) for i, line in enumerate((HEADER, *lines), 1)]


def test_spend_files_load_once_with_a_ledger(spark, tmp_path):
    uploads = [
        upload("meta/a.csv", 1, "2026-01-01,Spring,10,1,1", "2026-01-02,Spring,20,2,2", "2026-01-02,,5,1,1"),
        upload("meta/a.csv", 2, "2026-01-01,Spring,11,1,1"),  # no longer has the second day, which stays
        upload("meta/b.csv", 1, "2026-01-01,Spring,99,9,9"),  # an older upload never replaces a newer one
        upload("meta/b.csv", 3, "2026-01-02,Spring,\"12,5\",1,1"),
    ]
    schema = "file_name string, generation long, line_number int, line string"
    results = []
    for k, order in enumerate(([0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2])):
        path, arrived = str(tmp_path / str(k)), []
        for number in order:
            arrived += uploads[number]
            news = spend_csv.load_spend_files(spark, spark.createDataFrame(arrived, schema), path)
            assert [(r.file_name, r.generation) for r in news.collect()] == [uploads[number][0][:2]]
        merges = spend_csv.spend_table(spark, path).merges().count()
        assert spend_csv.load_spend_files(spark, spark.createDataFrame(arrived, schema), path).isEmpty()
        assert spend_csv.spend_table(spark, path).merges().count() == merges
        ledger = {(r.file_name, r.generation): (r.status, r.data_rows, r.skipped_rows, r.error_value)
                  for r in spend_csv.spend_ledger(spark, path).collect()}
        assert ledger == {("meta/a.csv", 1): ("accepted", 2, 1, None), ("meta/a.csv", 2): ("accepted", 1, 0, None),
                          ("meta/b.csv", 1): ("accepted", 1, 0, None), ("meta/b.csv", 3): ("rejected", 1, 0, "12,5")}
        results.append(sorted((str(r.date), r.spend, r.generation) for r in spend_csv.spend_table(spark, path).read().collect()))
    assert results == [[("2026-01-01", 11.0, 2), ("2026-01-02", 20.0, 1)]] * 3


def test_an_hourly_build_stages_from_stored_versions(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    core, whole, rows = Core(spark, base, Params(), keep=False), Core(spark, base, Params(), keep=False), []
    for _ in range(2):
        builds.refresh_versions(core, str(tmp_path), rows)
    assert rows[0][2] == rows[1][2] == jobs.latest_versions(spark, base).count()
    for table in ("orders", "metros", "ledger"):
        assert rows_of(getattr(core, table)) == rows_of(getattr(whole, table))
