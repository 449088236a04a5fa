"""Proximity join of points on the sphere without comparing all pairs.

Each point gets a cell of a 3-D grid over the unit sphere whose step is the
chord length of the distance limit. Two points within the limit are then in the
same or adjacent cells, so the join is an equi-join of each point's cell with
the 27 cells around every other point. Work grows with the number of close
pairs, not with the square of the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkload.functions import geo


def valid_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose latitude is in [-90, 90] and longitude in [-180, 180]."""
    return df.where(
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & F.col(lat).between(-90.0, 90.0)
        & F.col(lon).between(-180.0, 180.0)
    )


def _with_cell(df: DataFrame, key: str, lat: str, lon: str, step: float) -> DataFrame:
    x, y, z = geo.unit_vector(F.col(lat), F.col(lon))
    return df.select(
        F.col(key).alias("_id"),
        F.col(lat).alias("_lat"),
        F.col(lon).alias("_lon"),
        F.floor(x / step).alias("_cx"),
        F.floor(y / step).alias("_cy"),
        F.floor(z / step).alias("_cz"),
    )


def proximity_pairs(
    points: DataFrame,
    max_km: float,
    key: str = "location_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Unordered pairs ``(a, b)`` with ``a < b`` of points within ``max_km``
    (haversine), with ``distance_km``."""
    step = geo.cell_size(max_km)
    cells = _with_cell(valid_coordinates(points, lat, lon), key, lat, lon, step)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = (
        cells.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            F.col("_id").alias("_id_b"),
            F.col("_lat").alias("_lat_b"),
            F.col("_lon").alias("_lon_b"),
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
        )
    )
    joined = cells.join(around, ["_cx", "_cy", "_cz"]).where(F.col("_id") < F.col("_id_b"))
    dist = geo.haversine_km(F.col("_lat"), F.col("_lon"), F.col("_lat_b"), F.col("_lon_b"))
    return (
        joined.select(
            F.col("_id").alias("location_a"), F.col("_id_b").alias("location_b"), dist.alias("distance_km")
        ).where(F.col("distance_km") <= max_km)
    )
