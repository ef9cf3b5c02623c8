"""Distance join of points without comparing all pairs.

Points are bucketed into a latitude/longitude grid whose cells are at least
``radius_km`` wide; two points closer than the radius lie in the same or in
adjacent cells. Each point is matched only against the points of its own and
the eight neighbouring cells (an equi-join on the cell), then the exact
distance filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import EARTH_RADIUS_KM, haversine_km


def _cell_size_deg(radius_km: float) -> float:
    # Degrees of latitude spanned by radius_km, widened by 5% so that rounding
    # in the distance formula can never push a close pair two cells apart.
    return math.degrees(radius_km / EARTH_RADIUS_KM) * 1.05


def _column(lng, lng_step, shift=None):
    """Longitude cell of a point, counted eastward from 180 degrees west and
    wrapping around the antimeridian (the last cell neighbours the first).

    The band is cut into a whole number of equal cells at least ``lng_step``
    wide, so no narrow remainder cell can separate two close points.
    """
    cells = F.greatest(F.lit(1), F.floor(F.lit(360.0) / lng_step).cast("long"))
    col = F.floor((lng + F.lit(180.0)) * cells / F.lit(360.0)).cast("long")
    if shift is not None:
        col = col + shift
    return F.pmod(col, cells)


def near_pairs(points: DataFrame, id_col: str, lat: str, lng: str, radius_km: float) -> DataFrame:
    """Pairs (a, b) of distinct points with distance < ``radius_km``.

    Longitude degrees shrink toward the poles, so a band's longitude cell
    width is widened by 1/cos of the most poleward latitude a close pair
    touching that band can have (its poleward edge plus one band); that keeps
    every close pair within one cell of each other in both directions.
    """
    step = _cell_size_deg(radius_km)
    band = F.floor(F.col(lat) / F.lit(step)).cast("long")
    # Widest longitude step needed in this latitude band (edge nearest a pole).
    edge = F.least(
        F.lit(89.999),
        F.greatest(F.abs(band * F.lit(step)), F.abs((band + 1) * F.lit(step))) + F.lit(step),
    )
    lng_step = F.lit(step) / F.cos(F.radians(edge))
    cells = points.select(
        F.col(id_col).alias("id"),
        F.col(lat).alias("lat"),
        F.col(lng).alias("lng"),
        band.alias("band"),
        _column(F.col(lng), lng_step).alias("col"),
        lng_step.alias("lng_step"),
    )
    # Each point is probed from its own band and the two neighbours; within a
    # probed band the neighbour's own grid is used to find the columns.
    probes = cells.select(
        "id", "lat", "lng", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("db")
    ).withColumn("band", F.floor(F.col("lat") / F.lit(step)).cast("long") + F.col("db"))
    probe_edge = F.least(
        F.lit(89.999),
        F.greatest(F.abs(F.col("band") * F.lit(step)), F.abs((F.col("band") + 1) * F.lit(step)))
        + F.lit(step),
    )
    probes = probes.withColumn("probe_step", F.lit(step) / F.cos(F.radians(probe_edge))).withColumn(
        "dc", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    ).withColumn("col", _column(F.col("lng"), F.col("probe_step"), F.col("dc")))
    a = probes.select(F.col("id").alias("a"), F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"), "band", "col")
    b = cells.select(F.col("id").alias("b"), F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng"), "band", "col")
    joined = a.join(b, ["band", "col"]).where(F.col("a") != F.col("b"))
    dist = haversine_km(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"))
    return joined.where(dist < F.lit(radius_km)).select("a", "b").distinct()
