"""Points, polygons, containment and distance as native Column expressions.

A point is ``struct<lon double, lat double>``. A polygon set is
``array<array<array<array<double>>>>``: polygons, each a list of rings
(exterior first, then holes), each a list of ``[lon, lat]`` vertices.

Edges are straight lines in longitude and latitude, which is right for a city
and wrong across the antimeridian. Points on an edge or a vertex are outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.columns import _col

EARTH_RADIUS_M = 6_371_008.8


def point(lon: Column | str, lat: Column | str) -> Column:
    """A point, or NULL when either coordinate is NULL."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def polygons(geometry_type: Column | str, coordinates_variant: Column | str) -> Column:
    """Read GeoJSON coordinates as a list of polygons; a Polygon becomes a list of one."""
    gtype, coords = _col(geometry_type), _col(coordinates_variant)
    one = F.try_variant_get(coords, "$", "array<array<array<double>>>")
    many = F.try_variant_get(coords, "$", "array<array<array<array<double>>>>")
    return (
        F.when(gtype == "Polygon", F.when(one.isNotNull(), F.array(one)))
        .when(gtype == "MultiPolygon", many)
    )


def bounding_box(polys: Column | str) -> Column:
    """struct<min_lon, min_lat, max_lon, max_lat> over every vertex of a polygon set."""
    verts = F.flatten(F.flatten(_col(polys)))
    lons = F.transform(verts, lambda v: v[0])
    lats = F.transform(verts, lambda v: v[1])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def _ring_sql(ring: str, x: str, y: str, tag: str) -> tuple[str, str]:
    """SQL for (odd number of ray crossings, point on an edge) of one ring.

    Each edge runs from vertex i to vertex i+1, wrapping around, so an
    unclosed ring is closed implicitly and a closed one adds a null edge.
    """
    n = f"size({ring})"
    a = f"{ring}[{tag}]"
    b = f"{ring}[({tag} + 1) % {n}]"
    xa, ya, xb, yb = f"{a}[0]", f"{a}[1]", f"{b}[0]", f"{b}[1]"
    crosses = (
        f"(({ya} > {y}) != ({yb} > {y})) AND "
        f"({x} < try_divide(({xb} - {xa}) * ({y} - {ya}), ({yb} - {ya})) + {xa})"
    )
    on_edge = (
        f"(({xb} - {xa}) * ({y} - {ya}) - ({yb} - {ya}) * ({x} - {xa}) = 0) AND "
        f"{x} BETWEEN least({xa}, {xb}) AND greatest({xa}, {xb}) AND "
        f"{y} BETWEEN least({ya}, {yb}) AND greatest({ya}, {yb})"
    )
    idx = f"sequence(0, {n} - 1)"
    odd = (
        f"(CASE WHEN coalesce({n}, 0) < 3 THEN false "
        f"ELSE size(filter({idx}, {tag} -> {crosses})) % 2 = 1 END)"
    )
    edge = (
        f"(CASE WHEN coalesce({n}, 0) < 3 THEN false "
        f"ELSE coalesce(exists({idx}, {tag} -> {on_edge}), false) END)"
    )
    return odd, edge


def contains_sql(polys: str, lon: str, lat: str) -> str:
    """SQL text of: some polygon holds the point strictly inside, outside its holes."""
    ext_odd, ext_edge = _ring_sql("p_[0]", lon, lat, "i_")
    hole_odd, hole_edge = _ring_sql("h_", lon, lat, "j_")
    polygon = (
        f"CASE WHEN coalesce(size(p_), 0) = 0 THEN false "
        f"ELSE {ext_odd} AND NOT {ext_edge} AND "
        f"NOT coalesce(exists(slice(p_, 2, greatest(size(p_) - 1, 1)), h_ -> "
        f"{hole_odd} OR {hole_edge}), false) END"
    )
    return f"coalesce(exists({polys}, p_ -> {polygon}), false)"


def contains(polys: Column | str, pt: Column | str) -> Column:
    """True when the point lies strictly inside the polygon set; NULL point gives false."""
    p = polys if isinstance(polys, str) else None
    q = pt if isinstance(pt, str) else None
    if p is None or q is None:
        raise TypeError("contains() takes column names so the expression can be built in SQL")
    return F.expr(
        f"CASE WHEN {q} IS NULL OR {p} IS NULL THEN false ELSE "
        f"{contains_sql(p, q + '.lon', q + '.lat')} END"
    )


def distance_m(a: Column | str, b: Column | str) -> Column:
    """Great-circle distance in metres between two points (haversine); NULL if either is NULL."""
    a, b = _col(a), _col(b)
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(b["lon"]) - F.radians(a["lon"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.when(a.isNotNull() & b.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.sqrt(h)))
