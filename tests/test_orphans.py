"""Orphan cleanup: the cleaned table is the loaded table minus orphan lines, ids unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from spokewise.jobs import analytics, pipeline
from spokewise.jobs import tables as T
from spokewise.operators import quality
from spokewise.plans.enrich import with_stations
from spokewise.plans.trips import typed_loaded_trips


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delete_orphans_keeps_exactly_the_non_orphans(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cleaned = analytics.delete_orphans_job(spark, root)
    loaded = pipeline.load_trips_incremental_job(spark, root)
    orphan_lines = analytics.orphan_documents_job(spark, root).select("source_file", "line_no")

    key = ["source_file", "line_no", "v"]
    expected = loaded.join(orphan_lines, ["source_file", "line_no"], "left_anti").select(*key)
    assert cleaned.select(*key).exceptAll(expected).count() == 0
    assert expected.exceptAll(cleaned.select(*key)).count() == 0
    removed = loaded.join(orphan_lines, ["source_file", "line_no"], "left_semi").count()
    assert cleaned.count() + removed == loaded.count()
    assert cleaned.select("tripid").distinct().count() == cleaned.count()

    again = with_stations(typed_loaded_trips(cleaned).drop("tripid"), T.stations(spark, root))
    assert again.where(quality.is_orphan()).count() == 0
    assert again.where(F.col("start_station_id").isNull()).count() == 0
