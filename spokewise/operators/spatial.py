"""Point-in-polygon join without a spatial index.

Each polygon set is exploded over the grid cells its bounding box touches;
each point falls in exactly one cell. The join is then an equi-join on the
cell plus the exact containment test, so no pair of point and polygon is
tested twice and no point is compared with polygons far away. A left join
keeps points that lie in no polygon, with NULL polygon columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import bounding_box, contains
from spokewise.operators.dimension import sized

DEFAULT_CELL_DEG = 0.01


def polygon_cells(polys: DataFrame, geom: str = "polygons", cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (polygon row, grid cell touched by its bounding box)."""
    box = bounding_box(geom)
    with_box = polys.withColumn("_box", box).where(F.col("_box.min_lon").isNotNull())
    cx = F.sequence(
        F.floor(F.col("_box.min_lon") / cell_deg).cast("long"),
        F.floor(F.col("_box.max_lon") / cell_deg).cast("long"),
    )
    cy = F.sequence(
        F.floor(F.col("_box.min_lat") / cell_deg).cast("long"),
        F.floor(F.col("_box.max_lat") / cell_deg).cast("long"),
    )
    return with_box.withColumn("_cx", F.explode(cx)).withColumn("_cy", F.explode(cy))


def spatial_join(
    points: DataFrame,
    polys: DataFrame,
    point_col: str = "pt",
    geom: str = "polygons",
    how: str = "left",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Join each point to every polygon set that strictly contains it.

    ``how='left'`` keeps points in no polygon (and NULL points) once, with
    NULL polygon columns; ``how='inner'`` drops them. The polygon side is
    broadcast only when its cell table is proven small.
    """
    cells = polygon_cells(polys, geom, cell_deg)
    located = points.withColumn("_px", F.floor(F.col(f"{point_col}.lon") / cell_deg).cast("long")).withColumn(
        "_py", F.floor(F.col(f"{point_col}.lat") / cell_deg).cast("long")
    )
    cond = (
        (F.col("_px") == F.col("_cx"))
        & (F.col("_py") == F.col("_cy"))
        & contains(geom, point_col)
    )
    joined = located.join(sized(cells, store=False), cond, how)
    return joined.drop("_px", "_py", "_cx", "_cy", "_box")
