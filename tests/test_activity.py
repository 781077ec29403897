"""Recent tagged activity: window bounds, newest-first limit, tie order, tag after limit."""

import datetime as dt

from spokewise.plans.activity import latest_event, recent_tagged_activity

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def brute(rows, user, tag, as_of, minutes, limit):
    lo = as_of - dt.timedelta(minutes=minutes)
    win = [r for r in rows if r[2] == user and r[1] is not None and lo <= r[1] <= as_of]
    win.sort(key=lambda r: (r[1], r[0]), reverse=True)
    return sorted(r for r in win[:limit] if r[3] == tag)


def test_matches_brute_force(spark):
    rows = []
    for i in range(40):
        rows.append((i, T0 - dt.timedelta(minutes=i * 2), 7, "click" if i % 3 else "view"))
    rows += [
        (100, T0, 7, "click"),  # same time as event 0: the higher id comes first
        (100, T0, 7, "click"),  # a repeated event row stays a separate row
        (101, T0 + dt.timedelta(seconds=1), 7, "click"),  # after as_of
        (102, T0 - dt.timedelta(minutes=60), 7, "click"),  # exactly at the window start
        (103, None, 7, "click"),
        (104, T0, 8, "click"),  # another user
        (105, T0, 7, None),
    ]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    for limit in (1, 5, 12, 500):
        got = sorted(tuple(r) for r in recent_tagged_activity(df, 7, "click", T0, 60, limit).collect())
        assert got == brute(rows, 7, "click", T0, 60, limit)
    assert latest_event(df)["event_id"] == 101
