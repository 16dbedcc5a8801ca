"""Exact medians of the values in a sliding window of days.

Pairing every window with all values inside would repeat each value once per window. Here the values of a series are first
dealt into bands by their size. Running counts per band and day tell which band holds the middle of a window,
and only the values of that band are then looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatline.functions.columns import grows


def sliding_medians(values: DataFrame, windows: DataFrame, reach: int, bands: int = 64) -> DataFrame:
    """``series``, ``day``, ``n`` and ``median`` of the values from ``reach`` days to one day before each ``day`` of ``windows``.

    ``values`` have ``series``, ``day`` (a number) and ``value`` (not NULL), ``windows`` have ``series`` and ``day`` once each.
    Windows without values are left out. ``bands``, the most bands of a series, changes the work, not the result.
    """
    counted = values.groupBy("series", "day", "value").agg(F.count("*").alias("n"))
    # Bands are as many as keep counting them about as cheap as looking at the values of one: few where windows hold little.
    inside = F.count("*") * reach / F.greatest(F.max("day") - F.min("day") + 1, F.lit(reach))
    cuts = counted.groupBy("series").agg(
        F.percentile_approx("value", [k / bands for k in range(1, bands)]).alias("cuts"), F.least(F.sqrt(inside) / 2, F.lit(bands)).alias("useful"))
    step = lambda place: F.floor(place * F.col("useful") / bands)
    cuts = cuts.select("series", F.filter("cuts", lambda cut, place: step(place + 1) > step(place)).alias("cuts"))
    counted = grows(counted).join(cuts, "series").withColumn("band", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    # What a window holds of a band is the count up to its last day less the count up to the day before its first.
    daily = counted.groupBy("series", "band", "day").agg(F.sum("n").alias("n"))
    ends = F.array(F.struct((F.col("day") - 1).alias("day"), F.lit(1).alias("sign")),
                   F.struct((F.col("day") - reach - 1).alias("day"), F.lit(-1).alias("sign")))
    ends = grows(windows).join(daily.select("series", "band").distinct(), "series").select(
        "series", "band", F.col("day").alias("window"), F.inline(ends))
    so_far = F.sum("n").over(Window.partitionBy("series", "band").orderBy("day"))
    held = (daily.unionByName(ends, allowMissingColumns=True).withColumn("n", F.coalesce(so_far, F.lit(0)) * F.col("sign"))
            .where("sign is not null").groupBy("series", "window", "band").agg(F.sum("n").alias("held")).where("held > 0"))

    window = Window.partitionBy("series", "window")
    held = held.withColumns({"total": F.sum("held").over(window), "below": F.sum("held").over(window.orderBy("band")) - F.col("held")})
    held = held.withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
    middle = held.where("below < high and below + held >= low").withColumn("stretch", F.floor(F.col("window") / reach))

    # A value can only lie in windows of its own stretch of days and the next one.
    reached = F.sequence(F.floor((F.col("day") + 1) / reach), F.floor((F.col("day") + reach) / reach))
    near = middle.join(grows(counted.withColumn("stretch", F.explode(reached))), ["series", "band", "stretch"]).where(
        F.col("day").between(F.col("window") - reach, F.col("window") - 1))
    ranks = ["total", "below", "low", "high"]
    sizes = near.groupBy("series", "window", "band", *ranks, "value").agg(F.sum("n").alias("n"))
    rank = F.col("below") + F.sum("n").over(Window.partitionBy("series", "window", "band").orderBy("value"))
    at = lambda place: F.min(F.when(F.col("rank") >= F.col(place), F.col("value")))
    return sizes.withColumn("rank", rank).groupBy("series", F.col("window").alias("day")).agg(
        F.max("total").alias("n"), ((at("low") + at("high")) / 2).alias("median"))
