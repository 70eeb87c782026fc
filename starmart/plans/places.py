"""Distances between stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.transforms import join_spread
from starmart.plans.star import Star

EARTH_RADIUS_KM = 6371.0
#: Grids laid over the unit sphere; each has half the cell size of the one before.
GRIDS = 24


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places on a sphere, from degrees."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(axis: str, grid: Column) -> Column:
    return F.floor((F.col(axis) + 2) / 4 * F.pow(F.lit(2.0), grid)).cast("long")


def nearest_store(star: Star) -> DataFrame:
    """For each store row with coordinates, the closest store of another code.

    Places are points on the unit sphere under ever finer grids.  The finest cell
    that a store shares with another code bounds how far its nearest one can be;
    with cells twice that size, only its own cell and those around it are searched.
    A lone store thus looks far and a city store near, without comparing all pairs.
    Several codes at one place are 0 km apart and need no search.
    """
    stores = star.dim_store_details.select("store_code", "latitude", "longitude").where(
        "store_code is not null and latitude between -90 and 90 and longitude between -180 and 180")
    place = ["latitude", "longitude"]
    two = F.row_number().over(Window.partitionBy(*place).orderBy("store_code"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (stores.distinct().withColumn("_n", two).where("_n <= 2").groupBy(*place)
              .agg(F.array_sort(F.collect_list("store_code")).alias("codes"))
              .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    grid = F.col("grid")
    cell = ["grid", "cx", "cy", "cz"]
    gridded = places.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS)))).withColumns(
        {"cx": _cell("x", grid), "cy": _cell("y", grid), "cz": _cell("z", grid)})

    shared = (gridded.groupBy(*cell).agg(F.min(F.element_at("codes", 1)).alias("_lo"), F.max(F.element_at("codes", -1)).alias("_hi"))
              .where("_lo <> _hi").select(*cell))
    alone = gridded.where("size(codes) = 1")
    finest = join_spread(alone, shared, cell, "latitude").groupBy(*place, "x", "y", "z", "codes").agg(
        F.greatest(F.max("grid") - 1, F.lit(0)).alias("grid"))
    around = lambda c, a: F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: _cell(a, grid) + d)).alias(c)
    search = finest.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           F.element_at("codes", 1).alias("store"), "grid", "x", "y", "z")
    for c, a in (("cx", "x"), ("cy", "y"), ("cz", "z")):
        search = search.select("*", around(c, a))
    other = F.get(F.filter("codes", lambda c: c != F.col("store")), F.lit(0))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    found = (search.select("lat", "lon", "store", *cell).join(gridded.select(*cell, *place, "codes"), cell)
             .select("lat", "lon", km.alias("km"), other.alias("code")).where("code is not null")
             .groupBy("lat", "lon").agg(F.min(F.struct("km", "code")).alias("_near")))

    known = places.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "codes").join(
        found, ["lat", "lon"], "left")
    here = F.size("codes") > 1
    neighbour = F.when(F.element_at("codes", 1) != F.col("store_code"), F.element_at("codes", 1)).otherwise(
        F.element_at("codes", -1))
    return stores.join(known, (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon"))).select(
        "store_code", F.when(here, neighbour).otherwise(F.col("_near.code")).alias("nearest_store_code"),
        F.when(here, F.lit(0.0)).otherwise(F.col("_near.km")).alias("distance_km"))


# Reference SQL (DuckDB) over the star tables: every pair of stores compared.
NEAREST_STORE_SQL = """
WITH s AS (SELECT row_number() OVER () AS n, store_code, latitude AS lat, longitude AS lon FROM dim_store_details
           WHERE store_code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.n, b.store_code AS other, 12742.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM s a JOIN s b ON a.store_code <> b.store_code),
m AS (SELECT n, min((km, other)) AS near FROM p GROUP BY n)
SELECT store_code, near[2] AS nearest_store_code, near[1] AS distance_km FROM s LEFT JOIN m USING (n)
"""
