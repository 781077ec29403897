"""The station dimension: stations with region, neighborhood and borough.

Built from the flattened feeds: typed station objects are inner-joined to the
regions on ``region_id`` (a station without a known region is dropped), then
matched to every neighborhood polygon that strictly contains them (a station
in none keeps one row with NULL neighborhood). Overlapping neighborhoods give
a station several rows, and its trips are counted once per row downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import field
from spokewise.functions.geo import point, polygons
from spokewise.operators.dimension import sized
from spokewise.operators.spatial import spatial_join

STATION_COLUMNS = [
    "station_id",
    "station_name",
    "station_lat",
    "station_lon",
    "station_type",
    "station_capacity",
    "rental_methods",
    "region_name",
    "nhood_name",
    "borough_name",
]


def station_records(spatial: DataFrame) -> DataFrame:
    """Typed station objects: ids from numeric strings, name and position as given."""
    v = F.col("v")
    return spatial.where(F.col("type") == "station").select(
        field(v, "$.station_id", "bigint").alias("station_id"),
        field(v, "$.region_id", "bigint").alias("region_id"),
        field(v, "$.name", "string").alias("station_name"),
        field(v, "$.lat", "double").alias("station_lat"),
        field(v, "$.lon", "double").alias("station_lon"),
        field(v, "$.station_type", "string").alias("station_type"),
        field(v, "$.capacity", "bigint").alias("station_capacity"),
        field(v, "$.rental_methods", "array<string>").alias("rental_methods"),
    )


def region_records(spatial: DataFrame) -> DataFrame:
    """Typed region objects; the id arrives as a numeric string."""
    v = F.col("v")
    return spatial.where(F.col("type") == "region").select(
        field(v, "$.region_id", "bigint").alias("region_id"),
        field(v, "$.name", "string").alias("region_name"),
    )


def neighborhood_records(spatial: DataFrame) -> DataFrame:
    """Name, borough, geometry type and polygon rings of each neighborhood feature."""
    v = F.col("v")
    gtype = field(v, "$.geometry.type", "string")
    return spatial.where(F.col("type") == "neighborhood").select(
        field(v, "$.properties.neighborhood", "string").alias("nhood_name"),
        field(v, "$.properties.borough", "string").alias("borough_name"),
        gtype.alias("geometry_type"),
        polygons(gtype, field(v, "$.geometry.coordinates", "variant")).alias("polygons"),
    )


def station_neighborhoods(stations: DataFrame, nhoods: DataFrame) -> DataFrame:
    """Every (station row, containing neighborhood); stations in none keep one NULL row."""
    pts = stations.withColumn("pt", point("station_lon", "station_lat"))
    return spatial_join(pts, nhoods.select("nhood_name", "borough_name", "polygons"), "pt", "polygons", "left")


def build_stations(spatial: DataFrame) -> DataFrame:
    """The 10-column station dimension (point and polygon columns left out)."""
    regions = sized(region_records(spatial), store=False)
    with_region = station_records(spatial).join(regions, "region_id", "inner")
    matched = station_neighborhoods(with_region, neighborhood_records(spatial))
    return matched.select(*STATION_COLUMNS)
