"""Sliding medians against the plain definition."""

import random
import statistics

import pytest

from seatline.operators.medians import sliding_medians


@pytest.mark.parametrize("bands", [2, 7, 64])
def test_medians_of_sliding_windows(spark, bands):
    rng = random.Random(8)
    values = [("busy", rng.randrange(-40, 60), rng.choice((float(rng.randrange(4)), rng.gauss(0, 9)))) for _ in range(700)]
    values += [("ties", 5, 1.5)] * 9 + [("ties", 6, 2.5)] * 9 + [("one", 3, -7.0)]
    windows = [(series, day) for series in ("busy", "ties", "one", "empty") for day in range(-45, 90)]
    got = sliding_medians(spark.createDataFrame(values, "series string, day int, value double"),
                          spark.createDataFrame(windows, "series string, day int"), reach=10, bands=bands)
    expected = {}
    for series, day in windows:
        inside = [v for s, d, v in values if s == series and day - 10 <= d < day]
        if inside:
            expected[series, day] = len(inside), pytest.approx(statistics.median(inside))
    assert {(r.series, r.day): (r.n, r.median) for r in got.collect()} == expected
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
