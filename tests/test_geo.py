import math

import pytest
from pyspark.sql import functions as F

from spokewise.functions.geo import contains, distance_m, point
from spokewise.operators.spatial import spatial_join

SQUARE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]
WITH_HOLE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
             [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
FAR = [[[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]]


@pytest.mark.parametrize(
    "polys, lon, lat, expected",
    [
        ([SQUARE], 1.0, 3.0, True),
        ([SQUARE], 5.0, 1.0, False),
        ([SQUARE], 0.0, 2.0, False),  # on an edge
        ([SQUARE], 4.0, 4.0, False),  # on a vertex
        ([WITH_HOLE], 1.5, 1.5, False),  # inside the hole
        ([WITH_HOLE], 1.0, 1.5, False),  # on the hole's edge
        ([WITH_HOLE], 3.0, 3.0, True),
        ([FAR, SQUARE], 2.0, 3.0, True),  # second polygon of a multipolygon
        ([], 1.0, 1.0, False),
    ],
)
def test_contains(spark, polys, lon, lat, expected):
    df = spark.createDataFrame([(polys, lon, lat)], "polys array<array<array<array<double>>>>, lon double, lat double")
    got = df.select(point("lon", "lat").alias("pt"), "polys").select(contains("polys", "pt").alias("c")).first().c
    assert got is expected


def test_null_point_is_outside(spark):
    df = spark.createDataFrame([([SQUARE], None, 1.0)], "polys array<array<array<array<double>>>>, lon double, lat double")
    assert df.select(point("lon", "lat").alias("pt"), "polys").select(contains("polys", "pt").alias("c")).first().c is False


def test_distance(spark):
    df = spark.createDataFrame([(-74.0, 40.7, -74.0, 40.7), (-74.0, 40.7, -73.0, 40.7), (None, 40.7, -73.0, 40.7)],
                               "a double, b double, c double, d double")
    got = [r.m for r in df.select(distance_m(point("a", "b"), point("c", "d")).alias("m")).collect()]
    assert got[0] == 0.0
    assert got[2] is None
    expected = 2 * 6371008.8 * math.asin(math.sqrt(math.cos(math.radians(40.7)) ** 2 * math.sin(math.radians(0.5)) ** 2))
    assert abs(got[1] - expected) < 1e-6


def test_gridded_join_equals_brute_force(spark):
    polys = spark.createDataFrame(
        [("sq", [SQUARE]), ("hole", [WITH_HOLE]), ("far", [FAR]), ("overlap", [[[[3.0, 3.0], [6.0, 3.0], [6.0, 6.0], [3.0, 6.0], [3.0, 3.0]]]])],
        "name string, polygons array<array<array<array<double>>>>",
    )
    pts = spark.range(0, 400).select(
        F.col("id").alias("pid"), ((F.col("id") % 20) * 0.5 - 1).alias("lon"), ((F.col("id") / 20).cast("int") * 0.5 - 1).alias("lat")
    ).withColumn("pt", point("lon", "lat"))
    nulls = spark.createDataFrame([(1000, None, 1.0)], "pid long, lon double, lat double").withColumn("pt", point("lon", "lat"))
    pts = pts.unionByName(nulls)
    gridded = spatial_join(pts, polys, "pt", "polygons", "left", cell_deg=0.7)
    got = sorted(((r.pid, r.name) for r in gridded.select("pid", "name").collect()), key=lambda t: (t[0], t[1] or ""))
    brute_rows = []
    for p in pts.collect():
        hits = [q.name for q in polys.collect() if p.lon is not None and _inside(q.polygons, p.lon, p.lat)]
        brute_rows += [(p.pid, h) for h in hits] or [(p.pid, None)]
    assert got == sorted(brute_rows, key=lambda t: (t[0], t[1] or ""))


def _ring(ring, x, y):
    inside, edge = False, False
    n = len(ring)
    for i in range(n):
        (xa, ya), (xb, yb) = ring[i], ring[(i + 1) % n]
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            inside = not inside
        if (xb - xa) * (y - ya) - (yb - ya) * (x - xa) == 0 and min(xa, xb) <= x <= max(xa, xb) and min(ya, yb) <= y <= max(ya, yb):
            edge = True
    return inside, edge


def _inside(polys, x, y):
    for poly in polys:
        odd, edge = _ring(poly[0], x, y)
        if odd and not edge and not any(any(_ring(h, x, y)) for h in poly[1:]):
            return True
    return False
