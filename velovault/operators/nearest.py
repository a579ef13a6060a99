"""Exact nearest neighbour on the sphere without pairing every point with every candidate.

Candidates are indexed by the cells they occupy, on grids from 36 degrees down to
a 36th of a degree (three kilometres). Each occupied cell knows the box that its
candidates fill and one of them. A point descends from the whole globe: on every
grid it keeps the cells whose box is no farther away than the nearest candidate
known so far, and goes on with the occupied cells inside them. However far away
the nearest candidate is, a point meets those of a few small cells only.
Ties in distance go to the smallest candidate id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velovault.functions.geo import EARTH_RADIUS_KM, haversine_km

CELLS_A_DEGREE = 36
#: Cells of one grid along each side of a cell of the next coarser grid.
SPLIT = 6
GRIDS = 5
#: Grids of the whole globe that can't have more than 90,000 cells, and so can always be broadcast.
SMALL_GRIDS = 3
#: Distances to boxes and to candidates are computed in different ways and rounded differently.
SLACK_KM = 0.001


def _coarser(name: str) -> Column:
    return F.floor(F.col(name) / SPLIT)


def _grids(candidates: DataFrame, keys: list[str]) -> list[DataFrame]:
    """The occupied cells of every grid, coarsest first, with the cell of the grid above (``up_y``, ``up_x``)."""
    one = F.struct("cid", "clat", "clon")
    parts = {"south": F.min("clat"), "north": F.max("clat"), "west": F.min("clon"), "east": F.max("clon"), "one": F.min(one)}
    grids = [candidates.groupBy(*keys, "y", "x").agg(*[c.alias(name) for name, c in parts.items()])]
    merged = [F.min("south"), F.max("north"), F.min("west"), F.max("east"), F.min("one")]
    for _ in range(GRIDS - 1):
        cells = grids[0].groupBy(*keys, _coarser("y").alias("y"), _coarser("x").alias("x"))
        grids.insert(0, cells.agg(*[c.alias(name) for name, c in zip(parts, merged)]))
    return [g.withColumns({"up_y": _coarser("y"), "up_x": _coarser("x")}) for g in grids]


def _box_km() -> Column:
    """No more than the distance from the point to anything in the box.

    A path into the box has to cross the box's nearer parallel and its nearer meridian.
    """
    north_south = F.radians(F.greatest(F.col("south") - F.col("plat"), F.col("plat") - F.col("north"), F.lit(0.0)))

    def to_meridian(edge: str) -> Column:
        apart = F.abs(F.col("plon") - F.col(edge))
        turn = F.least(apart, 360 - apart, F.lit(90.0))  # beyond a quarter turn the way leads over a pole
        return F.asin(F.sin(F.radians(turn)) * F.cos(F.radians("plat")))

    beside = F.col("plon").between(F.col("west"), F.col("east"))
    east_west = F.when(beside, 0.0).otherwise(F.least(to_meridian("west"), to_meridian("east")))
    return F.greatest(north_south, east_west) * EARTH_RADIUS_KM


def nearest(
    points: DataFrame,
    candidates: DataFrame,
    point_id: str,
    point_lat: str,
    point_lon: str,
    cand_id: str,
    cand_lat: str,
    cand_lon: str,
    within: str | None = None,
) -> DataFrame:
    """For each point, the nearest candidate: ``point_id``, ``cand_id``, ``distance_km``.

    Points and candidates without coordinates are left out. ``within`` names a
    column of both sides whose values have to be equal.
    """
    keys = [] if within is None else ["part"]
    part = [F.col(within).alias("part")] if within else []
    pairs = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()).select(
        F.col(point_id).alias("pid"), F.col(point_lat).alias("plat"), F.col(point_lon).alias("plon"), *part,
        F.lit(0).cast("long").alias("y"), F.explode(F.array(F.lit(0), F.lit(1)).cast("array<long>")).alias("x"),
    )
    cands = candidates.where(F.col(cand_lat).isNotNull() & F.col(cand_lon).isNotNull()).select(
        F.col(cand_id).alias("cid"), F.col(cand_lat).alias("clat"), F.col(cand_lon).alias("clon"), *part,
        F.floor((F.col(cand_lat) + 90) * CELLS_A_DEGREE).alias("y"),
        F.floor((F.col(cand_lon) + 180) * CELLS_A_DEGREE).alias("x"),
    )
    point = ["pid", "plat", "plon", *keys]
    known = F.min(haversine_km("plat", "plon", "one.clat", "one.clon")).over(Window.partitionBy(*point))
    for i, grid in enumerate(_grids(cands, keys)):
        above = pairs.select(*point, F.col("y").alias("up_y"), F.col("x").alias("up_x"))
        cells = F.broadcast(grid) if within is None and i < SMALL_GRIDS else grid
        inside = above.join(cells, [*keys, "up_y", "up_x"]).select(*point, "y", "x", _box_km().alias("box_km"), known.alias("known_km"))
        pairs = inside.where(F.col("box_km") <= F.col("known_km") + SLACK_KM)
    # A row for each place and then for each cell: a point has as many rows to sort as cells, not as candidates in them.
    cell = [*keys, "y", "x"]
    places = cands.repartition(*cell).groupBy(*cell, "clat", "clon").agg(F.min(F.struct("cid")).alias("first"))
    held = places.groupBy(*cell).agg(F.collect_list(F.struct("clat", "clon", "first.cid")).alias("held"))
    km = F.transform("held", lambda c: F.struct(haversine_km(F.col("plat"), F.col("plon"), c["clat"], c["clon"]).alias("km"), c["cid"].alias("cid")))
    met = pairs.select(*point, "y", "x").join(held, cell).select(*point, F.array_min(km).alias("near"))
    best = met.groupBy(*point).agg(F.min("near").alias("best"))
    return best.select(F.col("pid").alias(point_id), F.col("best.cid").alias(cand_id), F.col("best.km").alias("distance_km"))
