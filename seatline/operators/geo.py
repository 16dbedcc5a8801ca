"""Geographic ad targeting: bookable listings, coverage of targeted circles, new radius
circles by greedy cover, changes to existing targets, and promotion of busy radii.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatline.config import Params
from seatline.operators.spatial import max_radius, points_in_circles
from seatline.session import materialize

LIVE_TICKET = ("Active", "Paid", "Used")


def bookable_inventory(events: DataFrame, tickets: DataFrame, venues_c: DataFrame, as_of: dt.date) -> DataFrame:
    """Published classes from ``as_of`` on, at a located venue, not sold out; one per event."""
    sold = tickets.where(F.col("status").isin(*LIVE_TICKET)).groupBy(F.col("event_key").alias("_sk")).agg(
        F.count(F.lit(1)).alias("live"))
    v = venues_c.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("venue_key").alias("_vk"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), "city", "state")
    e = events.where((F.col("status") == "publish") & (F.col("event_date") >= F.lit(as_of)))
    j = e.join(v, F.col("venue_key") == F.col("_vk")).join(sold, F.col("event_key") == F.col("_sk"), "left")
    # A class without a known capacity can't be sold out.
    sold_out = F.coalesce((F.col("capacity") > 0) & (F.coalesce("live", F.lit(0)) >= F.col("capacity")), F.lit(False))
    return j.where(~sold_out).select("event_key", "venue_key", "lat", "lng", "city", "state")


def inventory_verdict(spark: SparkSession, listings: DataFrame, previous_count: int | None, params: Params) -> DataFrame:
    """'blocked' when fewer than the minimum remain or the count fell by more than half."""
    n = listings.count()
    blocked = n < params.min_inventory or (
        previous_count is not None and previous_count > 0 and n < previous_count * (1 - params.max_inventory_drop)
    )
    return spark.createDataFrame(
        [(n, previous_count, "blocked" if blocked else "allowed")], "listings long, previous_count long, verdict string"
    )


def latest_targets(geo_targets: DataFrame) -> DataFrame:
    """Targets of the latest sync run."""
    last = geo_targets.agg(F.max("run_at").alias("_last"))
    return geo_targets.join(F.broadcast(last), F.col("run_at") == F.col("_last")).drop("_last")


def _circles(targets: DataFrame, miles_col: str = "miles") -> DataFrame:
    return targets.select(F.col("target_id").alias("c_id"), F.col("kind").alias("c_kind"), F.col("lat").alias("c_lat"),
                          F.col("lng").alias("c_lng"), F.col(miles_col).alias("c_miles"))


def _pairs(points: DataFrame, circles: DataFrame) -> DataFrame:
    max_miles = circles.agg(F.max("c_miles")).first()[0] or 0.0
    pts = points.select(F.col("event_key").alias("p_key"), F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"),
                        F.col("city").alias("p_city"))
    return points_in_circles(pts, circles, point_lat="p_lat", point_lon="p_lng", circle_lat="c_lat",
                             circle_lon="c_lng", circle_miles="c_miles", max_miles=float(max_miles))


def _top_city(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.where(F.col("p_city").isNotNull()).groupBy(key, "p_city").agg(F.count(F.lit(1)).alias("n")).groupBy(
        F.col(key).alias("_tk")).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("p_city").alias("c"))).alias("_b")).select(
        "_tk", F.col("_b.c").alias("top_city"))


def circle_coverage(listings: DataFrame, geo_targets: DataFrame) -> DataFrame:
    """Listings inside each enabled circle of the latest run, its most common city, and a
    row for the listings inside no circle."""
    circles = _circles(latest_targets(geo_targets).where(F.col("status") == "ENABLED"))
    pairs = _pairs(listings, circles)
    counts = pairs.groupBy("c_id").agg(F.count(F.lit(1)).alias("points"))
    per = (
        circles.select("c_id", "c_kind").join(counts, "c_id", "left").join(_top_city(pairs, "c_id"), F.col("c_id") == F.col("_tk"), "left")
        .select(F.col("c_id").alias("target_id"), F.col("c_kind").alias("kind"),
                F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "top_city")
    )
    outside = listings.join(pairs.select(F.col("p_key").alias("event_key")).distinct(), "event_key", "left_anti")
    unc = outside.select(F.lit(0).alias("_u"), F.col("city").alias("p_city"))
    unc_row = unc.groupBy().agg(F.count(F.lit(1)).alias("points")).crossJoin(
        _top_city(unc, "_u").select("top_city").unionByName(
            unc.limit(0).select(F.lit(None).cast("string").alias("top_city"))).groupBy().agg(F.max("top_city").alias("top_city"))
    ).select(F.lit(None).cast("bigint").alias("target_id"), F.lit("uncovered").alias("kind"),
             F.col("points").cast("bigint").alias("points"), "top_city")
    return per.unionByName(unc_row)


def uncovered_listings(listings: DataFrame, geo_targets: DataFrame) -> DataFrame:
    circles = _circles(latest_targets(geo_targets).where(F.col("status") == "ENABLED"))
    inside = _pairs(listings, circles).select(F.col("p_key").alias("event_key")).distinct()
    return listings.join(inside, "event_key", "left_anti")


def cluster_points(listings: DataFrame, miles: float = 40.0) -> DataFrame:
    """Greedy cover of listings with circles: repeatedly centre a circle on the
    point whose circle holds the most remaining listings (ties: smallest event key) and
    remove its members. A point's circle has ``miles``, or its own radius if listings have a column ``miles``.

    Distributed as rounds of local maxima: in each round every centre that ranks first
    (by remaining members, then key) among all centres sharing a remaining member with
    it is accepted at once. Such a centre is untouched by any better pick, so it is the
    pick the sequential procedure makes, with the same members. Member counts never rise,
    so the sequential pick order is members descending, then key. Each round's state is
    checkpointed, keeping the plan of the next round short.
    """
    spark = listings.sparkSession
    if "miles" not in listings.columns:
        listings = listings.withColumn("miles", F.lit(float(miles)))
    pts = listings.groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("event_key").alias("pid"), F.max("miles").alias("miles")).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    pts = materialize(pts)
    centres = pts.select(F.col("pid").alias("c_id"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"),
                         F.col("miles").alias("c_miles"))
    pairs = points_in_circles(
        pts.select(F.col("pid").alias("m_id"), F.col("lat").alias("m_lat"), F.col("lng").alias("m_lng"), F.col("cnt").alias("m_cnt")),
        centres, point_lat="m_lat", point_lon="m_lng", circle_lat="c_lat", circle_lon="c_lng", circle_miles="c_miles",
        max_miles=max_radius(pts, "miles"),
    ).select("c_id", "m_id", "m_cnt")
    pairs = materialize(pairs)
    accepted_all = None
    remaining = pts.select("pid")
    while not remaining.isEmpty():
        live = pairs.join(remaining.select(F.col("pid").alias("_c")), F.col("c_id") == F.col("_c"), "left_semi").join(
            remaining.select(F.col("pid").alias("_m")), F.col("m_id") == F.col("_m"), "left_semi")
        score = live.groupBy("c_id").agg(F.sum("m_cnt").alias("score"))
        scored = live.join(score, "c_id")
        best = scored.groupBy("m_id").agg(F.min(F.struct((-F.col("score")).alias("s"), F.col("c_id").alias("c"))).alias("_b")).select(
            F.col("m_id").alias("_bm"), F.col("_b.c").alias("best"))
        winners = scored.join(best, F.col("m_id") == F.col("_bm")).groupBy("c_id", "score").agg(
            F.bool_and(F.col("best") == F.col("c_id")).alias("ok")).where("ok").select("c_id", "score")
        members = live.join(winners.select(F.col("c_id").alias("_w")), F.col("c_id") == F.col("_w"), "left_semi").select(
            "c_id", "m_id")
        round_out = materialize(winners.join(members, "c_id"))
        accepted_all = round_out if accepted_all is None else accepted_all.unionByName(round_out)
        remaining = materialize(remaining.join(round_out.select(F.col("m_id").alias("pid")), "pid", "left_anti"))
    if accepted_all is None:
        return spark.createDataFrame([], "circle_no int, center_event_key string, lat double, lng double, miles double, members bigint, name string")
    accepted_all = materialize(accepted_all)
    # Name: most frequent city among the listings covered in that round.
    listing_points = listings.join(pts.select("lat", "lng", "pid"), ["lat", "lng"]).select("pid", "city")
    cities = accepted_all.join(listing_points, F.col("m_id") == F.col("pid")).where(F.col("city").isNotNull()).groupBy(
        "c_id", "city").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("c_id").alias("_nc")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("city").alias("c"))).alias("_b")).select("_nc", F.col("_b.c").alias("name"))
    circles = accepted_all.groupBy("c_id").agg(F.first("score").alias("members")).join(
        pts.select(F.col("pid").alias("c_id"), "lat", "lng", "miles"), "c_id").join(cities, F.col("c_id") == F.col("_nc"), "left")
    w = Window.orderBy(F.col("members").desc(), F.col("c_id"))
    return circles.select(
        F.row_number().over(w).cast("int").alias("circle_no"), F.col("c_id").alias("center_event_key"), "lat", "lng",
        "miles", F.col("members").cast("bigint").alias("members"), "name")


def plan_radii(listings: DataFrame, geo_targets: DataFrame, params: Params) -> DataFrame:
    """Pause or re-enable metros, and remove or shrink radius circles clear of metros."""
    t = latest_targets(geo_targets)
    cov = circle_coverage(listings, geo_targets).where(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("_ct"), "points")
    all_circles = _circles(t)
    all_pairs = _pairs(listings, all_circles).groupBy(F.col("c_id").alias("_ac")).agg(F.count(F.lit(1)).alias("inside"))
    radii = t.where((F.col("kind") == "radius") & (F.col("status") == "ENABLED"))
    widest = max_radius(radii, "miles")
    # Only metros whose circle comes within the widest radius of a centre can matter to it.
    metros = t.where((F.col("kind") == "metro") & (F.col("status") == "ENABLED")).select(
        F.col("lat").alias("m_lat"), F.col("lng").alias("m_lng"), F.col("miles").alias("m_miles"),
        (F.col("miles") + widest).alias("m_reach"))
    near = points_in_circles(radii.select("target_id", "lat", "lng"), metros, point_lat="lat", point_lon="lng", circle_lat="m_lat",
                             circle_lon="m_lng", circle_miles="m_reach", max_miles=max_radius(metros, "m_reach"))
    beyond = F.col("distance_miles") - F.col("m_miles")
    gap = near.groupBy(F.col("target_id").alias("_gt")).agg(F.min(beyond).alias("gap"), F.bool_or(beyond <= 0).alias("in_metro"))
    r = radii.join(gap, F.col("target_id") == F.col("_gt"), "left").withColumn(
        "new_miles",
        F.when(F.col("gap").isNull() | (F.col("gap") >= F.col("miles")), F.col("miles")).otherwise(
            F.greatest(F.lit(params.radius_floor_miles), F.round("gap", 1))),
    )
    held = _pairs(listings, r.select(F.col("target_id").alias("c_id"), F.lit("radius").alias("c_kind"),
                                         F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"),
                                         F.col("new_miles").alias("c_miles"))).groupBy(F.col("c_id").alias("_hc")).agg(
        F.count(F.lit(1)).alias("held"))
    radius_plan = r.join(held, F.col("target_id") == F.col("_hc"), "left").select(
        "target_id", "kind",
        F.when(F.coalesce("in_metro", F.lit(False)), "remove")
        .when(F.coalesce("held", F.lit(0)) == 0, "remove")
        .when(F.col("miles") - F.col("new_miles") > 0.5, "trim").otherwise("keep").alias("action"),
        F.col("miles").alias("old_miles"), "new_miles",
    ).withColumn("new_miles", F.when(F.col("action") == "remove", F.lit(None).cast("double")).otherwise(F.col("new_miles")))
    other = t.join(radii.select(F.col("target_id").alias("_rt")), F.col("target_id") == F.col("_rt"), "left_anti").join(
        all_pairs, F.col("target_id") == F.col("_ac"), "left").join(cov, F.col("target_id") == F.col("_ct"), "left")
    inside = F.coalesce("inside", F.lit(0))
    metro_action = (
        F.when((F.col("kind") == "metro") & (F.col("status") == "ENABLED") & (inside == 0), "pause")
        .when((F.col("kind") == "metro") & (F.col("status") == "PAUSED") & F.coalesce("sync_paused", F.lit(False)) & (inside > 0), "enable")
        .otherwise("keep")
    )
    other_plan = other.select("target_id", "kind", metro_action.alias("action"), F.col("miles").alias("old_miles"),
                              F.col("miles").alias("new_miles"))
    return radius_plan.unionByName(other_plan)


def promotion_streaks(geo_targets: DataFrame, params: Params) -> DataFrame:
    """Radius keys busy enough (at least ``promote_at`` classes) in each of their last
    ``promote_runs`` sync runs, over the last ``history_runs`` runs."""
    runs = geo_targets.select("run_at").distinct().withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("run_at").desc()))).where(F.col("_r") <= params.history_runs).select(
        F.col("run_at").alias("_run"))
    h = geo_targets.where(F.col("kind") == "radius").join(F.broadcast(runs), F.col("run_at") == F.col("_run")).select(
        F.round("lat", 2).alias("lat2"), F.round("lng", 2).alias("lng2"), "run_at", F.coalesce("classes", F.lit(0)).alias("classes"))
    per_run = h.groupBy("lat2", "lng2", "run_at").agg(F.max("classes").alias("classes"))
    w = Window.partitionBy("lat2", "lng2").orderBy(F.col("run_at").desc())
    ranked = per_run.withColumn("_k", F.row_number().over(w))
    g = ranked.groupBy("lat2", "lng2").agg(
        F.count(F.lit(1)).alias("runs_seen"),
        F.min(F.when(F.col("_k") <= params.promote_runs, F.col("classes"))).alias("_m"),
    )
    return g.select(
        "lat2", "lng2", F.col("runs_seen").cast("bigint").alias("runs_seen"),
        F.when(F.col("runs_seen") >= params.promote_runs, F.col("_m")).cast("bigint").alias("last4_min"),
        ((F.col("runs_seen") >= params.promote_runs) & (F.col("_m") >= params.promote_at)).alias("promoted"),
    )


def radius_sync_plan(spark: SparkSession, listings: DataFrame, geo_targets: DataFrame, params: Params,
                     previous_count: int | None = None) -> DataFrame:
    """The whole targeting job as one plan table: the inventory guard, then (when allowed)
    target changes, new clusters for uncovered listings and promotions."""
    verdict = inventory_verdict(spark, listings, previous_count, params)
    allowed = verdict.first()["verdict"] == "allowed"
    head = verdict.select(F.lit("guard").alias("section"), F.lit(None).cast("long").alias("target_id"), F.lit(None).cast("string").alias("kind"),
                          F.col("verdict").alias("action"), F.lit(None).cast("double").alias("old_miles"),
                          F.lit(None).cast("double").alias("new_miles"), F.lit(None).cast("double").alias("lat"),
                          F.lit(None).cast("double").alias("lng"), F.lit(None).cast("string").alias("name"),
                          F.concat(F.lit("listings="), F.col("listings").cast("string")).alias("detail"))
    if not allowed:
        return head
    plan = plan_radii(listings, geo_targets, params).select(
        F.lit("target").alias("section"), F.col("target_id").cast("long"), "kind", "action", "old_miles", "new_miles",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("detail"))
    clusters = cluster_points(uncovered_listings(listings, geo_targets), params.cluster_miles).select(
        F.lit("new_circle").alias("section"), F.lit(None).cast("long").alias("target_id"), F.lit("radius").alias("kind"),
        F.lit("add").alias("action"), F.lit(None).cast("double").alias("old_miles"), F.col("miles").alias("new_miles"),
        "lat", "lng", "name", F.concat(F.lit("members="), F.col("members").cast("string")).alias("detail"))
    promos = promotion_streaks(geo_targets, params).where("promoted").select(
        F.lit("promotion").alias("section"), F.lit(None).cast("long").alias("target_id"), F.lit("radius").alias("kind"),
        F.lit("promote").alias("action"), F.lit(None).cast("double").alias("old_miles"), F.lit(None).cast("double").alias("new_miles"),
        F.col("lat2").alias("lat"), F.col("lng2").alias("lng"), F.lit(None).cast("string").alias("name"),
        F.concat(F.lit("last4_min="), F.col("last4_min").cast("string")).alias("detail"))
    return head.unionByName(plan).unionByName(clusters).unionByName(promos)


def _classes_inside(listings: DataFrame, circles: DataFrame) -> DataFrame:
    """``target_id`` and the number of listings in its circle, for circles with any."""
    return _pairs(listings, _circles(circles)).groupBy(F.col("c_id").alias("target_id")).agg(F.count("*").alias("inside"))


def circles_near_metros(listings: DataFrame, metros: DataFrame, params: Params) -> DataFrame:
    """``listings`` with the radius of a new circle around each: it stops at the edge of the nearest metro, within limits."""
    reach = metros.select(F.col("lat").alias("m_lat"), F.col("lng").alias("m_lng"), F.col("miles").alias("m_miles"),
                          (F.col("miles") + params.cluster_miles).alias("m_reach"))
    near = points_in_circles(listings.select("event_key", "lat", "lng"), reach, point_lat="lat", point_lon="lng", circle_lat="m_lat",
                             circle_lon="m_lng", circle_miles="m_reach", max_miles=max_radius(reach, "m_reach"))
    gaps = near.groupBy("event_key").agg(F.min(F.col("distance_miles") - F.col("m_miles")).alias("gap"))
    widest = F.least(F.col("gap"), F.lit(params.cluster_miles))
    return listings.join(gaps, "event_key", "left").withColumn(
        "miles", F.greatest(F.lit(params.radius_floor_miles), F.round(widest, 1))).drop("gap")


def class_history(geo_targets: DataFrame, runs: int) -> DataFrame:
    """``kind``, ``lat2``, ``lng2`` and ``earlier``: the most classes in each of the place's last ``runs`` runs, oldest first."""
    place = ["kind", F.round("lat", 2).alias("lat2"), F.round("lng", 2).alias("lng2")]
    per_run = geo_targets.groupBy(*place, "run_at").agg(F.max(F.coalesce("classes", F.lit(0))).alias("classes"))
    newest = Window.partitionBy("kind", "lat2", "lng2").orderBy(F.desc("run_at"))
    kept = per_run.withColumn("n", F.row_number().over(newest)).where(F.col("n") <= runs)
    return kept.groupBy("kind", "lat2", "lng2").agg(F.sort_array(F.collect_list(F.struct("run_at", "classes")))["classes"].alias("earlier"))


TARGETS = ["target_id", "center_event_key", "kind", "status", "sync_paused", "lat", "lng", "miles", "classes", "history"]


def next_geo_targets(listings: DataFrame, geo_targets: DataFrame, params: Params, allowed: bool = True) -> DataFrame:
    """The targets after this run: as ``plan_radii`` changes them, with new circles around classes that none covers.

    ``history`` ends with this run's count of classes. If the run is not ``allowed``, as the inventory can't be trusted,
    targets and history stay what they were.
    """
    latest = latest_targets(geo_targets).withColumn("center_event_key", F.lit(None).cast("string"))
    place = [F.round("lat", 2).alias("lat2"), F.round("lng", 2).alias("lng2")]

    def with_history(targets: DataFrame, history: Column) -> DataFrame:
        earlier = class_history(geo_targets, params.history_runs)
        return targets.select("*", *place).join(earlier, ["kind", "lat2", "lng2"], "left").withColumn("history", history).select(*TARGETS)

    if not allowed:
        return with_history(latest.withColumn("classes", F.col("classes").cast("bigint")), F.col("earlier"))

    plan = plan_radii(listings, geo_targets, params).select("target_id", "action", "new_miles")
    kept = materialize(latest.drop("classes").join(plan, "target_id").where((F.col("kind") == "metro") | (F.col("action") != "remove")))
    circles = kept.withColumn("miles", F.coalesce("new_miles", "miles"))
    changed = kept.join(_classes_inside(listings, circles), "target_id", "left").withColumns({
        "status": F.when(F.col("action") == "pause", "PAUSED").when(F.col("action") == "enable", "ENABLED").otherwise(F.col("status")),
        "sync_paused": F.when(F.col("action") == "pause", True).when(F.col("action") == "enable", False).otherwise(F.col("sync_paused")),
        "miles": F.when(F.col("action") == "trim", F.col("new_miles")).otherwise(F.col("miles")),
        "classes": F.coalesce("inside", F.lit(0)).cast("bigint")})

    covering = circles.where("kind = 'metro' or status = 'ENABLED'")
    inside = _pairs(listings, _circles(covering)).select(F.col("p_key").alias("event_key")).distinct()
    outside = circles_near_metros(listings.join(inside, "event_key", "left_anti"), latest.where("kind = 'metro'"), params)
    added = cluster_points(outside).select(
        F.lit(None).cast("bigint").alias("target_id"), "center_event_key", F.lit("radius").alias("kind"), F.lit("ENABLED").alias("status"),
        F.lit(None).cast("boolean").alias("sync_paused"), "lat", "lng", "miles", F.col("members").alias("classes"))
    counted = F.concat(F.coalesce("earlier", F.array().cast("array<bigint>")), F.array("classes"))
    newest = F.slice(counted, F.greatest(F.size(counted) - params.history_runs + 1, F.lit(1)), params.history_runs)
    return with_history(changed.select(*added.columns).unionByName(added), newest)
