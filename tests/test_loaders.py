"""Loaders: stored values equal landed ones, reruns change nothing, and only a missing table means a first run."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from seatline.functions.columns import iso_ts, json_object, text_struct
from seatline.operators import staging
from seatline.operators.dedupe import latest_per_key
from seatline.sources import ingest
from seatline.sources.tables import read_if_written

ROWS = "entity string, key string, updated_at timestamp, payload string"
DAY = dt.datetime(2026, 10, 1)


def test_only_bare_tokens_become_null(spark):
    # Made-up payloads with tokens inside and outside strings.
    cases = {
        '{"a": NaN, "b": [-Infinity, Infinity,NaN]}': '{"a": null, "b": [null, null,null]}',
        '{"t": "x, NaN, y"}': '{"t": "x, NaN, y"}',
        '{"t": "quote \\" , NaN, \\\\", "n": NaN}': '{"t": "quote \\" , NaN, \\\\", "n": null}',
        '{"plain": 1}': '{"plain": 1}',
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    assert {r.p: r.q for r in df.select("p", ingest.null_non_finite(F.col("p")).alias("q")).collect()} == cases


def test_malformed_objects_and_times_without_a_date(spark):
    df = spark.createDataFrame([('{"a":"1"}',), ('{"a":"1","b":',), ("[1]",), (None,), ('{"b":NaN}',)], "p string")
    assert [r.o is not None and (r.o.a or "") for r in df.select(json_object("p", text_struct(["a"])).alias("o")).collect()] == ["1", False, False, False, ""]
    times = spark.createDataFrame([("19:00",), ("2026-01-02T03:04:05.1234567Z",), ("TBD",)], "t string")
    assert [r.t for r in times.select(iso_ts("t").alias("t")).collect()] == [None, dt.datetime(2026, 1, 2, 3, 4, 5, 123456), None]


def test_a_rerun_changes_nothing(spark, tmp_path):
    landed = spark.createDataFrame([("orders", f"o{i}", DAY + dt.timedelta(hours=i), json.dumps({"n": i})) for i in range(30)]
                                   + [("venues", "v1", DAY, "{}")], ROWS)
    raw, state = str(tmp_path / "raw"), str(tmp_path / "state")
    newest = []
    for _ in range(3):
        ingest.ingest_shop_exports(spark, landed, raw, state, DAY + dt.timedelta(days=9))
        stored = spark.read.parquet(raw)
        newest.append(sorted(map(tuple, latest_per_key(stored, ["entity", "key"], ["updated_at"]).select("entity", "key", "updated_at", "payload").collect())))
        assert ingest.read_state(spark, state).groupBy("source", "entity").count().where("count > 1").isEmpty()
    assert newest[0] == newest[1] == newest[2] == sorted(map(tuple, landed.collect()))
    # Facts of the last two hours come again, and never twice in one run.
    assert stored.where("entity = 'orders'").count() == 30 + 2 + 2


def test_stored_search_rows_stage_like_landed_ones(spark, tmp_path):
    payload = json.dumps({"property": "p", "date": "2026-09-20", "clicks": 3, "impressions": 9, "ctr": 0.3, "position": 2.0})
    landed = spark.createDataFrame([("totals", "k", DAY, payload), ("totals", "bad", DAY, '{"date": "19:00"}')], ROWS)
    ingest.ingest_search_stats(spark, landed, str(tmp_path / "raw"), str(tmp_path / "state"), DAY.date(), DAY)
    stored = spark.read.parquet(str(tmp_path / "raw"))
    landed = landed.where("key = 'k'").select("*", F.lit(DAY).alias("_loaded_at"), F.lit("r").alias("_run_id"))
    assert staging.search_totals_daily(stored).collect() == staging.search_totals_daily(landed).collect()


def test_only_a_missing_table_is_a_first_run(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception) as error:
        read_if_written(spark, str(tmp_path / "broken"))
    assert not (isinstance(error.value, AnalysisException) and error.value.getCondition() == "PATH_NOT_FOUND")
