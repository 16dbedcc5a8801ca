import datetime as dt
import math
import random

from seatline.config import Params
from seatline.operators.geo import cluster_points, next_geo_targets, promotion_streaks

R = 3958.8


def hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def greedy(listings, miles):
    """Plain sequential greedy cover, the definition the distributed rounds must equal."""
    pts = {}
    for key, lat, lng, city in listings:
        p = pts.setdefault((lat, lng), {"cnt": 0, "key": key, "cities": []})
        p["cnt"] += 1
        p["key"] = min(p["key"], key)
        p["cities"].append(city)
    remaining = set(pts)
    out = []
    while remaining:
        def members(c):
            return [q for q in remaining if hav(c, q) <= miles]
        best = min(remaining, key=lambda c: (-sum(pts[q]["cnt"] for q in members(c)), pts[c]["key"]))
        m = members(best)
        out.append((pts[best]["key"], sum(pts[q]["cnt"] for q in m)))
        remaining -= set(m)
    return out


def test_cluster_rounds_equal_sequential_greedy(spark):
    rnd = random.Random(7)
    listings = []
    for i in range(60):
        lat = 35 + rnd.uniform(-1.5, 1.5)
        lng = -100 + rnd.uniform(-1.5, 1.5)
        listings.append((f"ev{i:03d}", round(lat, 3), round(lng, 3), rnd.choice(["A", "B"])))
    listings.append(("ev999", listings[0][1], listings[0][2], "A"))  # two classes at one venue
    df = spark.createDataFrame(listings, "event_key string, lat double, lng double, city string")
    got = [(r["center_event_key"], r["members"]) for r in cluster_points(df, 40.0).orderBy("circle_no").collect()]
    assert got == greedy(listings, 40.0)


def test_promotion_needs_four_busy_runs(spark):
    base = dt.datetime(2026, 9, 1)
    rows = []
    for run in range(4):
        t = base + dt.timedelta(days=7 * run)
        rows.append((t, 1, "radius", "r", "ENABLED", None, 30.001, -90.004, 20.0, 13))
        if run > 0:
            rows.append((t, 2, "radius", "s", "ENABLED", None, 31.0, -91.0, 20.0, 20))
        rows.append((t, 3, "metro", "m", "ENABLED", False, 32.0, -92.0, 30.0, 99))
    df = spark.createDataFrame(rows, "run_at timestamp, target_id long, kind string, name string, status string, "
                                     "sync_paused boolean, lat double, lng double, miles double, classes long")
    got = {(r["lat2"], r["lng2"]): r for r in promotion_streaks(df, Params()).collect()}
    assert got[(30.0, -90.0)]["promoted"] is True and got[(30.0, -90.0)]["last4_min"] == 13
    assert got[(31.0, -91.0)]["promoted"] is False and got[(31.0, -91.0)]["last4_min"] is None
    assert (32.0, -92.0) not in got


def test_circles_across_the_date_line(spark):
    import math
    import random

    from seatline.operators.spatial import points_in_circles

    rng = random.Random(6)
    points = [(i, rng.uniform(-89.9, 89.9), rng.choice((-1, 1)) * rng.uniform(176, 180)) for i in range(1500)]
    circles = [(i, rng.uniform(-88, 88), rng.choice((-1, 1)) * rng.uniform(177, 180), rng.uniform(5, 130)) for i in range(60)]

    def miles(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))

    got = points_in_circles(
        spark.createDataFrame(points, "p long, lat double, lon double"),
        spark.createDataFrame(circles, "c long, c_lat double, c_lon double, r double"),
        point_lat="lat", point_lon="lon", circle_lat="c_lat", circle_lon="c_lon", circle_miles="r", max_miles=130.0)
    assert {(r.p, r.c) for r in got.collect()} == {(p[0], c[0]) for p in points for c in circles if miles(*p[1:], *c[1:3]) <= c[3]}


def test_the_next_targets_carry_their_history(spark):
    runs = [dt.datetime(2026, 9, 1) + dt.timedelta(days=7 * k) for k in range(13)]
    schema = ("run_at timestamp, target_id long, kind string, name string, status string, sync_paused boolean, lat double, lng double, "
              "miles double, classes long")
    targets = [(t, 1, "metro", "city", "ENABLED", False, 30.0, -90.0, 20.0, k) for k, t in enumerate(runs)]
    targets += [(runs[-1], 2, "metro", "quiet", "ENABLED", False, 40.0, -90.0, 20.0, 3), (runs[-1], 3, "metro", "back", "PAUSED", True, 45.0, -90.0, 20.0, None),
                (runs[-1], 4, "radius", "near", "ENABLED", None, 30.0, -89.5, 30.0, 5), (runs[-1], 5, "radius", "in", "ENABLED", None, 30.0, -90.1, 30.0, 5),
                (runs[0], 9, "radius", "old", "ENABLED", None, 30.601, -90.0, 9.0, 7), (runs[0], 8, "radius", "old", "ENABLED", None, 30.6, -90.0, 9.0, None)]
    # A degree of latitude has about 69.1 miles, one of longitude at 30 degrees north about 59.8.
    listings = [("a", 30.0, -90.0), ("b", 30.0, -89.55), ("c", 45.0, -90.0), ("d", 30.6, -90.0), ("e", 30.9, -90.0), ("f", 35.0, -90.0), ("g", 35.5, -90.0)]
    listings = spark.createDataFrame([(*r, "Town") for r in listings], "event_key string, lat double, lng double, city string")
    targets = spark.createDataFrame(targets, schema)
    got = {r.target_id or r.center_event_key: r for r in next_geo_targets(listings, targets, Params()).collect()}
    assert {k: (r.status, r.sync_paused, r.miles, r.classes, r.history) for k, r in got.items()} == {
        1: ("ENABLED", False, 20.0, 1, [*range(2, 13), 1]),
        2: ("PAUSED", True, 20.0, 0, [3, 0]), 3: ("ENABLED", False, 20.0, 1, [0, 1]),
        4: ("ENABLED", None, 10.0, 1, [5, 1]),  # trimmed to the least radius, as the metro's edge is 9.9 miles away
        "d": ("ENABLED", None, 21.5, 2, [7, 2]),  # 41.5 miles from the metro's centre
        "f": ("ENABLED", None, 40.0, 2, [2]),
    }
    stored = {r.target_id: r for r in next_geo_targets(listings, targets, Params(), allowed=False).collect()}
    assert set(stored) == {1, 2, 3, 4, 5} and stored[1].history == list(range(1, 13)) and stored[3].status == "PAUSED"
