"""Results must not depend on how many shuffle partitions Spark uses."""

import os

from seatline.plans.core import Core


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_bookings_and_events_independent_of_partition_count(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            c = Core(spark, base)
            results.append((_rows(c.bookings), _rows(c.event_econ), _rows(c.repaired_sessions)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
