"""Marts over small hand-computed rows (all made up for the tests), and their freshness."""

import datetime as dt

from seatline import jobs
from seatline.operators.spend import map_campaigns


def july(day, year=2026):
    return dt.date(year, 7, day)


def test_longest_prefix_names_the_metro(spark):
    names = ["Denver North | May", "Denver | May", "denver", "Den", None]
    spend = spark.createDataFrame([(july(1), "meta", None, n, 1.0) for n in names],
                                  "date date, platform string, campaign_id string, campaign_name string, spend double")
    prefixes = spark.createDataFrame([("Denver", "denver"), ("Denver North", "boulder"), ("Den", "none")],
                                     "campaign_name_pattern string, metro_slug string")
    metros = spark.createDataFrame([("k1", "denver"), ("k2", "boulder")], "metro_key string, slug string")
    got = {r[0]: (r[1], r[2]) for r in map_campaigns(spend, prefixes, metros).select("campaign_name", "metro_slug", "metro_key").collect()}
    assert got == {"Denver North | May": ("boulder", "k2"), "Denver | May": ("denver", "k1"), "denver": (None, None),
                   "Den": ("none", None), None: (None, None)}


def test_new_rows_show_in_the_next_query(spark, tmp_path):
    stats = spark.createDataFrame([(july(1), 1, 2_000_000, 3, 1, "Denver", july(2))],
                                  "segments_date date, campaign_id long, metrics_cost_micros long, metrics_impressions long, "
                                  "metrics_clicks long, campaign_name string, _data_date date")
    stats.write.parquet(f"{tmp_path}/ad_stats.parquet")
    spark.createDataFrame([], "file_name string, generation long, line_number int, line string").write.parquet(
        f"{tmp_path}/spend_csv_lines.parquet")
    assert [r["spend"] for r in jobs.unify_spend(spark, str(tmp_path)).collect()] == [2.0]
    stats.write.mode("append").parquet(f"{tmp_path}/ad_stats.parquet")
    assert [r["spend"] for r in jobs.unify_spend(spark, str(tmp_path)).collect()] == [4.0]
