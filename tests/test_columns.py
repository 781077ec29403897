import datetime as dt

from pyspark.sql import functions as F

from spokewise.functions.columns import (
    bucket,
    days_after_monday,
    format_date,
    format_timestamp,
    minutes_between,
    is_one_object,
    object_candidates,
    object_of,
    to_integer,
    truncate,
    week_day,
)


def one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} {t}" for k, (_, t) in zip(cols, cols.values())))
    return df.select(expr.alias("r")).first()["r"]


def test_minutes_count_boundaries(spark):
    df = spark.sql(
        "select timestamp_ntz'2020-01-01 00:00:59' a, timestamp_ntz'2020-01-01 00:01:01' b, "
        "timestamp_ntz'2020-12-31 23:59:59' c, timestamp_ntz'2021-01-01 00:00:00' d"
    )
    r = df.select(minutes_between("a", "b").alias("x"), minutes_between("c", "d").alias("y"),
                  minutes_between("b", "a").alias("z")).first()
    assert (r.x, r.y, r.z) == (1, 1, -1)


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(0.29 * 100 / 100,), (-1.25,), (2.9999,), (None,)], "x double")
    got = [r.t for r in df.select(truncate("x", 2).alias("t")).collect()]
    assert got == [0.29, -1.25, 2.99, None]
    assert df.select(truncate(F.lit(-1.29), 1).alias("t")).first().t == -1.2


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,)], "x double")
    assert [r.t for r in df.select(to_integer("x").alias("t")).collect()] == [3, -3, 0]


def test_weekdays(spark):
    # 2024-01-07 is a Sunday, 2024-01-08 a Monday.
    df = spark.sql("select timestamp_ntz'2024-01-07 10:00:00' s, timestamp_ntz'2024-01-08 10:00:00' m")
    r = df.select(week_day("s").alias("a"), week_day("m").alias("b"),
                  days_after_monday("s").alias("c"), days_after_monday("m").alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == (0, 1, 6, 0)


def test_bucket_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; wall-clock values must not move.
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.123' ts")
        r = df.select(*[bucket("ts", g).alias(g) for g in ("minute", "hour", "day", "week", "month")],
                      format_timestamp("ts").alias("f")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.minute == dt.datetime(2024, 3, 10, 2, 30)
    assert r.hour == dt.datetime(2024, 3, 10, 2, 0)
    assert r.day == dt.datetime(2024, 3, 10)
    assert r.week == dt.datetime(2024, 3, 4)
    assert r.month == dt.datetime(2024, 3, 1)
    assert r.f == "2024-03-10 02:30:15.123"


def test_format_date(spark):
    df = spark.sql("select date'1953-06-06' d")
    assert df.select(format_date("d").alias("t")).first().t == "1953/06/06"


def test_is_one_object_accepts_exactly_one_object(spark):
    docs = ['{"a":1}', '  {"a":2} ', '', '{"a":', '[1]', 'null', '{"a":1}{"b":2}', '{"a":1},0', '"x"', '{}', '{"a":1} x',
            '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}\n']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [r.ok for r in df.select(is_one_object("doc").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, True, False, False, False, True]


def test_object_of_reads_named_keys_as_text(spark):
    docs = ['{"A":12,"B":{"C":"x"},"a":5}', '{"A":"007","B":"flat"}', '{"A":{"n":1},"B":null}', '{"A":1,"A":2}', '{"A":1']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    c = object_candidates("doc", "A string, B struct<C string>")
    got = [tuple(r.o) if r.o else None for r in df.select(object_of("doc", c).alias("o")).collect()]
    assert got == [("12", ("x",)), ("007", None), ('{"n":1}', None), ("2", None), None]
