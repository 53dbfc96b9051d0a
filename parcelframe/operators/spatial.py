"""Nearest neighbours within a radius on the sphere, exact, with bounded candidate sets.

Points with the same coordinates collapse into one *site* that keeps only its
``k + 1`` smallest ids: from one site every id is at the same distance, so no
query can select more than that many of them.

Each site then looks for candidates on the finest of a ladder of grids
(cells halve in size level by level) whose 3x3 block around it holds several
times ``k + 1`` ids, so that the nearest of them nearly always lie within one
cell's width; the block is found from per-cell counts, a small aggregate.
Within that block the site's ``k + 1`` nearest ids are exact as soon as the
last of them is closer than the block's guaranteed clearance around the site
(no point outside the block can be nearer).  Dense areas therefore resolve on
small cells with a handful of candidates each, never comparing all pairs of a
crowded cell.  Sites that do not resolve (sparse areas) search the cells of
about one radius that their search box overlaps.  Exact great-circle
distances decide and rank the neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_008.8

# Grid levels below the radius-sized cells: level L has cells 2**-L radius wide.
FINE_LEVELS = 6

# A site's block holds at least this many times the ids it looks for.  A circle
# of one cell's width covers a third of the block, so evenly spread points
# settle there in nearly all cases.
BLOCK_SURPLUS = 5


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cell(c: str, size: Column | float) -> Column:
    return F.floor(F.col(c) / size).cast("bigint")


# Sub-groups a site is split into before its smallest ids are picked.
SITE_SALTS = 64


def smallest_ids_per_site(pts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest ids of each site (same group and coordinates).

    A site holding a large share of all points (a placeholder location, say)
    is first split by a hash of the id into sub-groups, each keeping its own
    ``n`` smallest; the site then picks from at most ``SITE_SALTS * n`` rows,
    so no task sorts a whole crowded site.
    """
    salted = pts.withColumn("_s", F.pmod(F.xxhash64("id"), F.lit(SITE_SALTS)))
    part = Window.partitionBy("g", "lat", "lon", "_s").orderBy("id")
    first = salted.withColumn("_r", F.row_number().over(part)).where(F.col("_r") <= n).drop("_r", "_s")
    whole = Window.partitionBy("g", "lat", "lon").orderBy("id")
    return first.withColumn("_r", F.row_number().over(whole)).where(F.col("_r") <= n).drop("_r")


def nearest_within(points: DataFrame, id_col: str, group_col: str, k: int, radius_m: float,
                   lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For each point, its ``k`` nearest other points of the same group within ``radius_m``.

    Returns ``(id, rank, nid, distance_m)`` ranked by distance then neighbour id.
    """
    theta = radius_m / EARTH_RADIUS_M
    cell_deg = math.degrees(theta)
    pts = points.select(F.col(id_col).alias("id"), F.col(group_col).alias("g"),
                        F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    ensure_checkpoint_dir(points.sparkSession)
    ref_ids = smallest_ids_per_site(pts, k + 1).checkpoint()
    sites = ref_ids.groupBy("g", "lat", "lon").agg(F.count(F.lit(1)).alias("w"))

    # ids per cell at every fine level, summed over each cell's 3x3 block
    levels = F.explode(F.sequence(F.lit(1), F.lit(FINE_LEVELS))).alias("L")
    size = F.lit(cell_deg) / F.pow(F.lit(2.0), F.col("L"))
    leveled = sites.select("g", "lat", "lon", "w", levels).withColumn("ci", _cell("lat", size)).withColumn("cj", _cell("lon", size))
    counts = leveled.groupBy("g", "L", "ci", "cj").agg(F.sum("w").alias("n"))
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                                  for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("o")
    blocks = (counts.select("g", "L", "n", "ci", "cj", offsets)
              .select("g", "L", "n", (F.col("ci") + F.col("o.a")).alias("ci"), (F.col("cj") + F.col("o.b")).alias("cj"))
              .groupBy("g", "L", "ci", "cj").agg(F.sum("n").alias("block")))
    finest = (leveled.join(blocks, ["g", "L", "ci", "cj"]).where(F.col("block") >= BLOCK_SURPLUS * (k + 1))
              .groupBy("g", "lat", "lon").agg(F.max("L").alias("L")))

    # candidates from the 3x3 block on each site's finest level
    q = finest.withColumn("size", F.lit(cell_deg) / F.pow(F.lit(2.0), F.col("L")))
    q = q.withColumn("ci0", _cell("lat", F.col("size"))).withColumn("cj0", _cell("lon", F.col("size")))
    q = q.select("g", "lat", "lon", "L", "size", offsets, "ci0", "cj0") \
         .select("g", "lat", "lon", "L", "size", (F.col("ci0") + F.col("o.a")).alias("ci"), (F.col("cj0") + F.col("o.b")).alias("cj"))
    ref_level = ref_ids.select("g", F.col("lat").alias("rlat"), F.col("lon").alias("rlon"), F.col("id").alias("nid"), levels)
    ref_level = ref_level.withColumn("ci", _cell("rlat", F.lit(cell_deg) / F.pow(F.lit(2.0), F.col("L")))) \
                         .withColumn("cj", _cell("rlon", F.lit(cell_deg) / F.pow(F.lit(2.0), F.col("L"))))
    fine = (q.join(ref_level, ["g", "L", "ci", "cj"])
            .select("g", "lat", "lon", "size", "nid",
                    haversine_m(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon")).alias("d")))
    top_w = Window.partitionBy("g", "lat", "lon").orderBy("d", "nid")
    fine_top = fine.withColumn("_r", F.row_number().over(top_w)).where(F.col("_r") <= k + 1)
    # clearance: no point outside the block is nearer than this (latitude and longitude sides)
    size_rad = F.radians(F.col("size"))
    phi_max = F.radians(F.least(F.abs(F.col("lat")) + 2 * F.col("size"), F.lit(89.999999)))
    clearance = F.least(size_rad * EARTH_RADIUS_M,
                        2 * EARTH_RADIUS_M * F.asin(F.cos(phi_max) * F.sin(size_rad / 2)))
    settled = (fine_top.groupBy("g", "lat", "lon")
               .agg(F.max("d").alias("dk"), F.count(F.lit(1)).alias("c"), F.first("size").alias("size"))
               .where((F.col("c") == k + 1) & (F.col("dk") < clearance.cast("double")))
               .select("g", "lat", "lon"))
    fine_lists = fine_top.join(settled, ["g", "lat", "lon"], "left_semi").select("g", "lat", "lon", "nid", "d")

    # the rest search every radius-sized cell their search box overlaps
    rest = sites.select("g", "lat", "lon").join(settled, ["g", "lat", "lon"], "left_anti")
    phi_box = F.least(F.abs(F.col("lat")) + cell_deg, F.lit(89.999999))
    ratio = F.least(F.lit(1.0), F.lit(math.sin(theta / 2)) / F.cos(F.radians(phi_box)))
    dlon = F.degrees(2 * F.asin(ratio))
    wide_q = (rest.withColumn("ci0", _cell("lat", cell_deg))
              .withColumn("cj_lo", F.floor((F.col("lon") - dlon) / cell_deg).cast("bigint"))
              .withColumn("cj_hi", F.floor((F.col("lon") + dlon) / cell_deg).cast("bigint"))
              .select("g", "lat", "lon", F.explode(F.sequence(F.col("ci0") - 1, F.col("ci0") + 1)).alias("ci"),
                      "cj_lo", "cj_hi")
              .select("g", "lat", "lon", "ci", F.explode(F.sequence("cj_lo", "cj_hi")).alias("cj")))
    wide_ref = ref_ids.select("g", F.col("lat").alias("rlat"), F.col("lon").alias("rlon"), F.col("id").alias("nid"),
                              _cell("lat", cell_deg).alias("ci"), _cell("lon", cell_deg).alias("cj"))
    wide = (wide_q.join(wide_ref, ["g", "ci", "cj"])
            .select("g", "lat", "lon", "nid", haversine_m(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon")).alias("d"))
            .where(F.col("d") <= radius_m))
    wide_lists = wide.withColumn("_r", F.row_number().over(top_w)).where(F.col("_r") <= k + 1).drop("_r")

    lists = fine_lists.unionByName(wide_lists)
    per_id = (pts.join(lists, ["g", "lat", "lon"]).where(F.col("nid") != F.col("id")).where(F.col("d") <= radius_m))
    w = Window.partitionBy("id").orderBy("d", "nid")
    return (per_id.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("id", "rank", "nid", F.col("d").alias("distance_m")))
