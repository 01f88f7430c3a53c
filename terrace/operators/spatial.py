"""Hexagonal binning of points, in Column arithmetic.

Points are projected to metres on a sinusoidal (equal-area) projection and
assigned to pointy-top hexagons with the given edge length, using axial
coordinates and cube rounding. Cell ids are ``q:r`` strings of the axial
coordinates; they are stable for a given edge length but are not the ids of
any other hexagonal grid system.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hex_cell(lon, lat, edge_metres: float) -> Column:
    """Struct (q, r) of the hexagon holding the point."""
    lat_r = F.radians(_c(lat))
    x = F.lit(EARTH_RADIUS_M) * F.radians(_c(lon)) * F.cos(lat_r)
    y = F.lit(EARTH_RADIUS_M) * lat_r
    qf = (F.lit(math.sqrt(3) / 3) * x - F.lit(1 / 3) * y) / F.lit(edge_metres)
    rf = (F.lit(2 / 3) * y) / F.lit(edge_metres)
    sf = -qf - rf
    q, r, s = F.round(qf), F.round(rf), F.round(sf)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return F.struct(q_fixed.cast("bigint").alias("q"), r_fixed.cast("bigint").alias("r"))


def hex_center(q, r, edge_metres: float) -> tuple[Column, Column]:
    """(lon, lat) of a hexagon's centre, inverting the projection."""
    x = F.lit(edge_metres) * (F.lit(math.sqrt(3)) * _c(q) + F.lit(math.sqrt(3) / 2) * _c(r))
    y = F.lit(edge_metres) * F.lit(1.5) * _c(r)
    lat_r = y / F.lit(EARTH_RADIUS_M)
    lon = F.degrees(x / (F.lit(EARTH_RADIUS_M) * F.cos(lat_r)))
    return lon, F.degrees(lat_r)


def hex_cell_counts(df: DataFrame, lon: str, lat: str, edge_metres: float) -> DataFrame:
    """Points per hexagonal cell; points without valid coordinates are left out.

    A grouped count with map-side partial aggregation: a dense cell costs one
    partial row per task, not one row per point in a single task.
    """
    valid = df.filter(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
    cells = valid.select(hex_cell(lon, lat, edge_metres).alias("cell"))
    counts = cells.groupBy(F.col("cell.q").alias("q"), F.col("cell.r").alias("r")).agg(F.count(F.lit(1)).alias("n_points"))
    clon, clat = hex_center(F.col("q"), F.col("r"), edge_metres)
    return counts.select(
        F.concat_ws(":", F.col("q").cast("string"), F.col("r").cast("string")).alias("cell_id"),
        "q",
        "r",
        clat.alias("center_latitude"),
        clon.alias("center_longitude"),
        "n_points",
    )
