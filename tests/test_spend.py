import datetime as dt
from seatline.sources.spend_csv import ingest_spend_csv, spend_file_report

LINES = "file_name string, generation bigint, line_number int, line string"
D = dt.date(2025, 9, 25)


def lines(name, gen, rows):
    return [(name, gen, i + 1, r) for i, r in enumerate(rows)]


def test_csv_numbers_dates_and_whole_file_rejection(spark):
    good = lines("landing/spend/meta/a.csv", 1, [
        "﻿Day,Campaign name,Amount spent (USD),Impressions,Link clicks",
        '9/25/2025,"Social | Rostor, Fall","$1,234.56","1,000",7',
        "2025/9/26,Social | Rostor,,5,",
        "2025-09-27,,3.00,1,1",
    ])
    bad = []
    for i, value in enumerate(["12,5", "(12.00)"]):
        bad += lines(f"landing/spend/pinterest/b{i}.csv", 2, [
            "Date,Campaign,Spend,Impressions,Pin clicks", f'2025-09-25,Pins,"{value}",1,1', "2025-09-26,Pins,1.00,1,1"])
    bad += lines("landing/spend/meta/c.csv", 3, ["Day,Campaign name,Amount spent (USD),Impressions,Link clicks",
                                                 "25/09/2026,X,1.00,1,1"])
    bad += lines("landing/spend/meta/d.csv", 4, ["Day,Campaign name,Impressions,Link clicks", "2025-09-25,X,1,1"])
    df = spark.createDataFrame(good + bad, LINES)
    rows = sorted(ingest_spend_csv(df).collect(), key=lambda r: r["date"])
    assert [(r["campaign_name"], r["spend"], r["impressions"], r["clicks"]) for r in rows] == [
        ("Social | Rostor, Fall", 1234.56, 1000, 7), ("Social | Rostor", 0.0, 5, 0)]
    assert rows[0]["platform"] == "meta" and rows[0]["date"] == D
    rep = {r["file_name"]: r for r in spend_file_report(df).collect()}
    a = rep["landing/spend/meta/a.csv"]
    assert (a["status"], a["data_rows"], a["skipped_rows"]) == ("accepted", 2, 1)
    assert (rep["landing/spend/pinterest/b0.csv"]["status"], rep["landing/spend/pinterest/b0.csv"]["error_value"]) == ("rejected", "12,5")
    assert rep["landing/spend/pinterest/b1.csv"]["error_line"] == 2
    assert rep["landing/spend/meta/c.csv"]["error_value"] == "25/09/2026"
    assert (rep["landing/spend/meta/d.csv"]["error_line"], rep["landing/spend/meta/d.csv"]["error_value"]) == (1, None)


def test_many_columns_and_doubled_quotes(spark):
    extra = ",".join(f"extra {i}" for i in range(40))
    file = lines("landing/spend/meta/wide.csv", 1, [
        f"{extra},Day,Campaign name,Amount spent (USD),Impressions,Link clicks",
        ",".join(["x"] * 40) + ',2025-09-25,"The ""Big"" one, again",3.50,10,1',
    ])
    df = spark.createDataFrame(file, LINES)
    assert [r.status for r in spend_file_report(df).collect()] == ["accepted"]
    assert [(r.campaign_name, r.spend, r.clicks) for r in ingest_spend_csv(df).collect()] == [('The "Big" one, again', 3.5, 1)]
