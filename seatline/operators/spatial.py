"""Points within circles, as an equi-join on grid cells plus an exact distance filter.

Spark has no spatial join, and a theta join over all (point, circle) pairs is
quadratic. Each point lands in exactly one grid cell; each circle is expanded to the
cells its bounding box touches (longitude wraps at the date line, and the box widens
with latitude, covering a pole when the cap contains one). The equi-join on the cell
needs both sides by cell, so work is proportional to the candidate pairs, and
AQE's skew-join split handles a dense city cell. Where the circles' cells are few, as
for metros, Spark broadcasts them by their measured size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.config import EARTH_RADIUS_MILES
from seatline.functions.columns import haversine_miles


def _cell_of(lat, lon, cell_deg: float, n_lon: int):
    """Row and column of a point; the columns divide the full circle evenly, so they meet at the date line."""
    return (
        F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("int"),
        F.pmod(F.floor((lon + F.lit(180.0)) * F.lit(n_lon / 360.0)).cast("int"), F.lit(n_lon)),
    )


def _circle_cells(circles: DataFrame, lat: str, lon: str, miles: str, cell_deg: float, n_lon: int) -> DataFrame:
    """Explode each circle into the grid cells of its bounding box."""
    d = F.col(miles) / F.lit(EARTH_RADIUS_MILES)  # angular radius, radians
    dlat = F.degrees(d) + 1e-9  # a rounding error must not lose a cell
    phi = F.radians(F.col(lat))
    covers_pole = F.degrees(d) >= (F.lit(90.0) - F.abs(F.col(lat)))
    ratio = F.sin(d) / F.greatest(F.cos(phi), F.lit(1e-12))
    dlon = F.when(covers_pole | (ratio >= 1), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) + 1e-9)
    lat_lo = F.floor((F.greatest(F.col(lat) - dlat, F.lit(-90.0)) + 90.0) / cell_deg).cast("int")
    lat_hi = F.floor((F.least(F.col(lat) + dlat, F.lit(90.0)) + 90.0) / cell_deg).cast("int")
    lon_lo = F.floor((F.col(lon) - dlon + 180.0) * (n_lon / 360.0)).cast("int")
    lon_hi = F.floor((F.col(lon) + dlon + 180.0) * (n_lon / 360.0)).cast("int")
    full = (dlon >= 180.0)
    lon_cells = F.when(full, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.array_distinct(F.transform(F.sequence(lon_lo, lon_hi), lambda k: F.pmod(k, F.lit(n_lon))))
    )
    return (
        circles.withColumn("_clat", F.explode(F.sequence(lat_lo, lat_hi)))
        .withColumn("_clon", F.explode(lon_cells))
    )


def points_in_circles(
    points: DataFrame,
    circles: DataFrame,
    *,
    point_lat: str,
    point_lon: str,
    circle_lat: str,
    circle_lon: str,
    circle_miles: str,
    max_miles: float,
) -> DataFrame:
    """Every (point, circle) pair with haversine distance <= the circle's radius (inclusive).

    The result has all point and circle columns plus ``distance_miles``. Column names
    of the two sides must not overlap. Points or circles with NULL coordinates match
    nothing. ``max_miles`` bounds every circle radius and sizes the grid.
    """
    pts = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    cir = circles.where(
        F.col(circle_lat).isNotNull() & F.col(circle_lon).isNotNull() & F.col(circle_miles).isNotNull()
    )
    dist = haversine_miles(F.col(point_lat), F.col(point_lon), F.col(circle_lat), F.col(circle_lon))
    cell_deg = max(math.degrees(max(max_miles, 1e-3) / EARTH_RADIUS_MILES), 0.01)
    n_lon = max(1, int(360.0 / cell_deg))
    plat, plon = _cell_of(F.col(point_lat), F.col(point_lon), cell_deg, n_lon)
    pcells = pts.withColumn("_plat", plat).withColumn("_plon", plon)
    ccells = _circle_cells(cir, circle_lat, circle_lon, circle_miles, cell_deg, n_lon)
    joined = pcells.join(
        ccells, (F.col("_plat") == F.col("_clat")) & (F.col("_plon") == F.col("_clon")), "inner"
    )
    return (
        joined.withColumn("distance_miles", dist)
        .where(F.col("distance_miles") <= F.col(circle_miles))
        .drop("_plat", "_plon", "_clat", "_clon")
    )


def max_radius(circles: DataFrame, miles: str) -> float:
    """Largest radius of a circle set (one scalar aggregate)."""
    v = circles.agg(F.max(miles)).first()[0]
    return float(v) if v is not None else 0.0
