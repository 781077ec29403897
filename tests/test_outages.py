"""Outages in batch and as a stream against a plain walk along each station's snapshots, made up for the tests."""

import datetime as dt
import random

from spokewise.plans.outages import dock_outages
from spokewise.streaming.outages import STATUS_SCHEMA, outage_stream, streamed_outages

START = dt.datetime(2024, 6, 1)


def made_up_status(seed=1, stations=6, hours=24 * 12):
    rng = random.Random(seed)
    rows = []
    for station in range(stations):
        for k in range(hours):
            if rng.random() < 0.3 or station == 1 and 40 < k < 150:  # silent
                continue
            at = START + dt.timedelta(hours=k, minutes=rng.randrange(60))
            late = dt.timedelta(hours=rng.choice([0, 0, 0, 1, 30, 200]))
            count = lambda: rng.choice([0, 0, 0, 5, None])
            rows.append((station, at, at + late, count(), count(), rng.choice([True] * 8 + [False, None])))
    return rows + rng.sample(rows, 40)


def plainly(rows):
    out = []
    for station in {r[0] for r in rows}:
        own = sorted({(r[1], r[5] is True and r[3] == 0, r[5] is True and r[4] == 0) for r in rows if r[0] == station})
        for at, kind in ((1, "no_bikes"), (2, "no_docks")):
            began = None
            for r in own:
                if r[at] and began is None:
                    began = r[0]
                elif not r[at] and began is not None:
                    out.append((station, kind, began, r[0]))
                    began = None
            if began is not None:
                out.append((station, kind, began, None))
    return sorted(out, key=str)


def test_batch_equals_plain_walk(spark):
    rows = made_up_status()
    got = dock_outages(spark.createDataFrame(rows, STATUS_SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == plainly(rows)
    assert dock_outages(spark.createDataFrame([], STATUS_SCHEMA)).count() == 0


def test_stream_corrects_itself_after_late_snapshots_and_restarts(spark, scratch):
    rows = sorted(made_up_status(2), key=lambda r: r[2])
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    spark.createDataFrame([], STATUS_SCHEMA).write.parquet(landing)
    for wave in range(1, 4):
        start, end = (len(rows) * k // 3 for k in (wave - 1, wave))
        spark.createDataFrame(rows[start:end], STATUS_SCHEMA).coalesce(2).write.mode("append").parquet(landing)
        outage_stream(spark, landing, store, checkpoint, max_files_per_trigger=1).awaitTermination()
        assert sorted(map(tuple, streamed_outages(spark, store).collect()), key=str) == plainly(rows[:end])
