"""Queries against independently written DuckDB SQL over the smallest landed tables."""

import math
import os

import duckdb
import pytest

from seatline import jobs
from seatline.oracles import ORACLES, PARTIAL_ORACLES

ALL = {**ORACLES, **PARTIAL_ORACLES}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ALL))
def test_query_matches_oracle(spark, data_dir, name):
    base = os.path.join(data_dir, os.environ.get("ORACLE_SF", "sf0.001"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(base, f)}')")
    expected = con.execute(ALL[name]).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(jobs, name)(spark, base).select(*cols).collect()
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted((tuple(_norm(v) for v in r) for r in got), key=key) == sorted(
        (tuple(_norm(v) for v in r) for r in expected), key=key)
