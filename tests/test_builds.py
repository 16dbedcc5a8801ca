"""Stored web tables over several runs."""

import dataclasses
import datetime as dt
import os

from seatline.config import Params
from seatline.plans.builds import refresh_web
from seatline.plans.core import Core


def test_second_run_only_refreshes_the_web_tables(spark, data_dir, tmp_path):
    params = Params()
    early = dataclasses.replace(params, as_of=params.as_of - dt.timedelta(days=5))
    cores, written = [], []
    for run, folder in ((early, "twice"), (params, "twice"), (params, "once")):
        core, rows = Core(spark, os.path.join(data_dir, "sf0.001"), run, keep=False), []
        refresh_web(core, f"{tmp_path}/{folder}", rows)
        cores.append(core)
        written.append({r[0]: r[2] for r in rows})
    assert 0 < written[1]["sessions"] < written[0]["sessions"]
    for table, key in (("sessions", "session_key"), ("classified_sessions", "session_key"), ("bridge", "order_key")):
        twice, once = (getattr(core, table).select(key) for core in cores[1:])
        assert twice.count() == once.count() and twice.exceptAll(once).isEmpty()


def test_each_date_of_sessions_is_one_file(spark, data_dir, tmp_path):
    params, coalesce = Params(), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so that several tasks hold rows of the same date
    try:
        refresh_web(Core(spark, os.path.join(data_dir, "sf0.001"), params, keep=False), str(tmp_path), [])
    finally:
        spark.conf.set(coalesce, before)
    files = [len(list(date.glob("*.parquet"))) for date in tmp_path.glob("sessions/session_date=*")]
    assert len(files) > 1 and set(files) == {1}
