"""Erased riders leave countable trips behind; the rider below is made up for the test."""

import json

from pyspark.sql import functions as F

from spokewise.jobs import analytics
from spokewise.plans.erasure import erase_from_documents
from spokewise.plans.trips import trips_typed

ERASED = ["riderid", "rider_name", "dob", "gender", "payment_type", "payment_num"]


def test_document_keeps_all_but_the_person(spark):
    rider = {"RIDERID": 7, "EMAIL": "a@example.com", "MEMBER_TYPE": "day", "PAYMENT": {"TYPE": "phone", "PHONE_NUM": "1"}}
    doc = {"START_STATION_ID": "12", "BIKE": {"BIKEID": "a}"}, "RIDER": rider, "EXTRA": [1, None, 2.5]}
    texts = [json.dumps(doc), json.dumps({"RIDER": {"RIDERID": "7"}}), json.dumps({"RIDER": {"RIDERID": 8}}), "{cut off", ""]
    lines = spark.createDataFrame([("f", k, x) for k, x in enumerate(texts)], "source_file string, line_no long, doc string")
    once = erase_from_documents(lines, [7])
    got = {r.line_no: r.doc for r in once.collect()}
    assert json.loads(got[0]) == doc | {"RIDER": {"MEMBER_TYPE": "day", "PAYMENT": {"TYPE": "phone"}}}
    assert json.loads(got[1]) == {"RIDER": {}}
    assert [got[k] for k in (2, 3, 4)] == texts[2:]
    assert {r.line_no: r.doc for r in erase_from_documents(once, [7]).collect()} == got


def test_unusual_documents_stay_whole(spark):
    """Repeated keys, long numbers, escapes and a rider inside another object."""
    start, rider = '"STARTTIME": "2024-01-01 08:00:00.000"', '"RIDER": {"RIDERID": 7, "LAST_NAME": "}{\\"", "MEMBER_TYPE": "day"}'
    others = [
        start + ', "BIKE": {"BIKEID":"a","BIKEID":"b"}',
        start + ', "BIKE": {"BIKEID":12345678901234567890123456789012345678901}, "N": 1.50',
        start + ', "START_STATION_ID": "5", "BIKE": {"RIDER": [1, {"RIDER": 2}], "BIKEID": "x,}"}',
        start + ', "START_STATION_ID": 3, "START_STATION_ID": 4',
    ]
    texts = [f"{{{x}, {rider}}}" for x in others] + [f"{{{rider},{x}}}" for x in others] + [f'{{{start}, "RID\\u0045R": {{"RIDERID": 7}}}}', f"{{ {rider} , {rider} }}"]
    lines = spark.createDataFrame([("f", k, x) for k, x in enumerate(texts)], "source_file string, line_no long, doc string")
    erased = erase_from_documents(lines, [7]).orderBy("line_no")
    got = [r.doc for r in erased.collect()]
    kept = '"RIDER":{"MEMBER_TYPE":"day"}}'
    assert got == [f"{{{x},{kept}" for x in others * 2] + [f'{{{start},"RIDER":{{}}}}', f"{{{kept}"]
    before, after = (trips_typed(x).orderBy("line_no") for x in (lines, erased))
    assert before.where("riderid = 7").count() == len(texts) and after.count() == len(texts)
    assert after.drop(*ERASED).collect() == before.drop(*ERASED).collect()


def test_typed_trips_differ_only_in_the_erased_columns(spark, odd):
    before = analytics.trips_typed_job(spark, odd)
    ids = [r.riderid for r in before.where("riderid IS NOT NULL").groupBy("riderid").count().orderBy(F.desc("count")).limit(3).collect()]
    hidden = [F.when(F.col("riderid").isin(ids), None).otherwise(F.col(c)).alias(c) if c in ERASED else F.col(c) for c in before.columns]
    after = analytics.erase_riders_job(spark, odd, rider_ids=ids)
    order = ["source_file", "line_no"]
    assert after.orderBy(order).collect() == before.select(*hidden).orderBy(order).collect()
    assert after.where("riderid IS NULL").count() > before.where("riderid IS NULL").count()
