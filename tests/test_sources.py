"""Declared-schema readers: delimited files by position, provider tables in place."""

import os
import tempfile

import pytest

from spokewise.jobs import tables as T
from spokewise.sources.tables import RIDERS_SCHEMA, read_delimited, read_external, riders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delimited_riders_round_trip(spark, data_root, folder):
    raw = T.table(spark, os.path.join(data_root, folder), "riders")
    path = tempfile.mkdtemp(prefix="run-")
    # Header names differ from the schema on purpose: columns are taken by position.
    renamed = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
    (
        renamed.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    back = riders(read_delimited(spark, path, RIDERS_SCHEMA))
    direct = riders(raw)
    assert back.columns == direct.columns
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_read_external_checks_columns_first(spark, data_root):
    history = T.table(spark, os.path.join(data_root, "odd"), "weather_history")
    assert read_external(history).count() == history.count()
    with pytest.raises(ValueError, match="postal_code"):
        read_external(history.drop("postal_code"))
