"""Outlines of areas from the points seen in them, and how far a point lies beyond one.

An outline is the convex polygon around an area's points, kept as the farthest
reach in each of a fixed number of directions.  The reach of two sets of points
is the greater of their reaches, so outlines build up inside Spark's partial
aggregation: what is shuffled does not grow with the points of an area.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.operators.spatial import EARTH_RADIUS_M

METRES_PER_DEGREE = math.radians(1) * EARTH_RADIUS_M

#: Directions in which the reach is kept; the polygon has as many sides at most.
DIRECTIONS = 32


def _reaches(x: Column, y: Column) -> list[Column]:
    angles = [2 * math.pi * i / DIRECTIONS for i in range(DIRECTIONS)]
    return [x * math.cos(a) + y * math.sin(a) for a in angles]


def beyond_outline(points: DataFrame, area: list[str], core: float = 2.5, least: int = 20) -> DataFrame:
    """Add ``beyond_m``: how many metres a point lies outside the outline of its area, 0 within it.

    ``points`` has ``latitude`` and ``longitude``, each point once.  Only an
    area's core shapes its outline: the points within ``core`` times the median
    distance from its median position.  So misplaced points do not stretch it
    as long as they are fewer than half.  Areas of fewer than ``least`` points
    have no outline, and ``beyond_m`` is NULL there.

    Medians are taken over values rounded to about 10 metres, whose number is
    bounded by the size of an area and not by its points.
    """
    middle = points.groupBy(*area).agg(
        F.count("*").alias("_n"), F.median(F.round("latitude", 4)).alias("_lat"), F.median(F.round("longitude", 4)).alias("_lon"))
    x = (F.col("longitude") - F.col("_lon")) * F.cos(F.radians("_lat")) * METRES_PER_DEGREE
    y = (F.col("latitude") - F.col("_lat")) * METRES_PER_DEGREE
    placed = points.join(middle, area).withColumns({"_x": x, "_y": y})
    away = F.hypot("_x", "_y")
    spread = placed.groupBy(*area).agg(F.median(F.round(away, -1)).alias("_spread"))
    outlines = placed.join(spread, area).where(away <= core * F.col("_spread") + 10).groupBy(*area).agg(
        F.array(*[F.max(r) for r in _reaches(F.col("_x"), F.col("_y"))]).alias("_outline"))
    over = [r - F.col("_outline")[i] for i, r in enumerate(_reaches(F.col("_x"), F.col("_y")))]
    beyond = F.when(F.col("_n") >= least, F.greatest(F.lit(0.0), *over))
    return placed.join(outlines, area, "left").select(*points.columns, beyond.alias("beyond_m"))
