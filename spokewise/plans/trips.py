"""Trip documents: validation and typing.

A trip line is a distinct ``(source_file, line_no)``; its ``doc`` holds one
trip as a JSON object with upper-case keys. Each line is parsed exactly once,
on the map side before any shuffle, by a streaming JSON read of only the keys
trips use; every typed column is then a cast of one of those texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import in_years, minutes_between, object_candidates, object_of
from spokewise.functions.masking import apply_masks
from spokewise.sources.stage import LINE_KEY

TYPED_COLUMNS = [
    "source_file",
    "line_no",
    "starttime",
    "endtime",
    "duration",
    "start_station_id",
    "end_station_id",
    "bikeid",
    "bike_type",
    "riderid",
    "rider_name",
    "dob",
    "gender",
    "member_type",
    "payment",
    "payment_type",
    "payment_num",
]

# The document keys (dotted paths) each typed column is read from.
SOURCE_KEYS = {
    "starttime": ["STARTTIME"],
    "endtime": ["ENDTIME"],
    "duration": ["STARTTIME", "ENDTIME"],
    "start_station_id": ["START_STATION_ID"],
    "end_station_id": ["END_STATION_ID"],
    "bikeid": ["BIKE.BIKEID"],
    "bike_type": ["BIKE.BIKE_TYPE"],
    "riderid": ["RIDER.RIDERID"],
    "rider_name": ["RIDER.FIRST_NAME", "RIDER.LAST_NAME"],
    "dob": ["RIDER.DOB"],
    "gender": ["RIDER.GENDER"],
    "member_type": ["RIDER.MEMBER_TYPE"],
    "payment": ["RIDER.PAYMENT.TYPE"],
    "payment_type": ["RIDER.PAYMENT.CC_TYPE", "RIDER.PAYMENT.PHONE_TYPE"],
    "payment_num": ["RIDER.PAYMENT.PHONE_NUM", "RIDER.PAYMENT.CC_NUM"],
}


def doc_fields(paths: Iterable[str]) -> str:
    """A DDL field list holding the dotted key ``paths`` as text, nested keys as structs."""
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})

    def ddl(node: dict) -> str:
        return ", ".join(f"{k} struct<{ddl(v)}>" if v else f"{k} string" for k, v in node.items())

    return ddl(tree)


def fields_for(columns: Iterable[str]) -> str:
    """The document fields that typing ``columns`` reads (STARTTIME at least)."""
    return doc_fields(["STARTTIME"] + [k for c in columns for k in SOURCE_KEYS.get(c, [])])


# Every key typing reads.
TRIP_DOC_FIELDS = fields_for(SOURCE_KEYS)

_STARTTIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$"
_INTEGER_TEXT = r"^-?[0-9]+$"


def parse_documents(
    docs: DataFrame, doc_col: str = "doc", keep: Iterable[str] = LINE_KEY, fields: str = TRIP_DOC_FIELDS
) -> DataFrame:
    """``keep`` plus ``_t``: the trip keys in ``fields`` as text, NULL unless the document is one JSON object.

    Only the keys in ``fields`` are read; the JSON reader skips the rest.
    The parse sits inside a one-element explode. The optimizer neither copies
    a generator's output expression into later projections nor pushes filters
    on it below the generator, so each document is parsed once however many
    columns and filters read it.
    """
    keep = list(keep)
    parsed = docs.select(
        *keep,
        F.col(doc_col).alias("_doc"),
        F.explode(F.array(object_candidates(doc_col, fields))).alias("_c"),
    )
    return parsed.select(*keep, object_of("_doc", "_c").alias("_t"))


def _integer(text: Column) -> Column:
    return text.try_cast("bigint")


def _integer_ok(text: Column) -> Column:
    return text.isNotNull() & text.rlike(_INTEGER_TEXT) & _integer(text).isNotNull()


def check_documents(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``status`` ('ok' or 'quarantined') and ``reason`` to every line.

    Checks, in order: the text is exactly one JSON object ('not_json');
    STARTTIME is a 'yyyy-MM-dd HH:mm:ss[.SSS]' timestamp ('bad_starttime');
    START_STATION_ID and END_STATION_ID are integers, digit strings included
    ('bad_station'). Keys are case-sensitive. Nothing else is checked.
    """
    others = [c for c in lines.columns if c != "_t"]
    t = F.col("_t")
    start_text = t["STARTTIME"]
    start_ok = (
        start_text.isNotNull()
        & start_text.rlike(_STARTTIME_TEXT)
        & start_text.try_cast("timestamp_ntz").isNotNull()
    )
    stations_ok = _integer_ok(t["START_STATION_ID"]) & _integer_ok(t["END_STATION_ID"])
    reason = (
        F.when(t.isNull(), F.lit("not_json"))
        .when(~start_ok, F.lit("bad_starttime"))
        .when(~stations_ok, F.lit("bad_station"))
    )
    return (
        parse_documents(lines, doc_col, keep=others)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined"))
        .drop("_t")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its status and the first failed check."""
    from spokewise.sources.stage import distinct_lines

    return check_documents(distinct_lines(lines.select("source_file", "line_no", "doc"))).select(
        "source_file", "line_no", "status", "reason"
    )


def typed_columns(t: Column | str, columns: Iterable[str] | None = None) -> list[Column]:
    """The typed trip fields (all, or ``columns`` in their usual order) cast from the key texts ``t``."""
    t = F.col(t) if isinstance(t, str) else t

    def start() -> Column:
        return t["STARTTIME"].try_cast("timestamp_ntz")

    def end() -> Column:
        return t["ENDTIME"].try_cast("timestamp_ntz")

    def rider(key: str) -> Column:
        return t["RIDER"][key]

    def pay(key: str) -> Column:
        return t["RIDER"]["PAYMENT"][key]

    make = {
        "starttime": start,
        "endtime": end,
        "duration": lambda: minutes_between(start(), end()),
        "start_station_id": lambda: _integer(t["START_STATION_ID"]),
        "end_station_id": lambda: _integer(t["END_STATION_ID"]),
        "bikeid": lambda: t["BIKE"]["BIKEID"],
        "bike_type": lambda: t["BIKE"]["BIKE_TYPE"],
        "riderid": lambda: _integer(rider("RIDERID")),
        "rider_name": lambda: F.concat(rider("FIRST_NAME"), F.lit(" "), rider("LAST_NAME")),
        "dob": lambda: F.try_to_date(rider("DOB"), "yyyy/MM/dd"),
        "gender": lambda: rider("GENDER"),
        "member_type": lambda: rider("MEMBER_TYPE"),
        "payment": lambda: pay("TYPE"),
        "payment_type": lambda: F.coalesce(pay("CC_TYPE"), pay("PHONE_TYPE")),
        "payment_num": lambda: F.coalesce(pay("PHONE_NUM"), pay("CC_NUM")),
    }
    wanted = set(make) if columns is None else set(columns)
    return [fn().alias(name) for name, fn in make.items() if name in wanted]


def type_documents(
    docs: DataFrame, doc_col: str = "doc", keep: Iterable[str] = LINE_KEY, columns: Iterable[str] | None = None
) -> DataFrame:
    """Type every row whose document is one JSON object; other rows are dropped.

    With ``columns``, only those typed columns are made and only the keys
    they read are parsed.
    """
    keep = list(keep)
    fields = TRIP_DOC_FIELDS if columns is None else fields_for(columns)
    parsed = parse_documents(docs, doc_col, keep, fields).where(F.col("_t").isNotNull())
    return parsed.select(*keep, *typed_columns("_t", columns))


def trips_typed(
    lines: DataFrame,
    years: Iterable[int] | None = None,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One typed row per distinct trip line whose document is one JSON object.

    With ``columns``, the result holds the line key and only those typed
    columns, and only the document keys they need are parsed. ``where`` is a
    condition on typed columns (which must be among ``columns``) applied,
    like the year filter, before the de-duplication shuffle.

    With ``years``, only trips starting in those calendar years are kept; the
    filter runs before the de-duplication shuffle, which then carries only
    the kept rows. Rows of one line are copies, so any one of them stands for
    the line. With all columns, whole rows are compared, in a hash aggregate.
    With chosen ones, the line key alone is, so the optimizer can drop those a
    query does not read before the shuffle.
    """
    out = [c for c in TYPED_COLUMNS if c not in LINE_KEY and (columns is None or c in set(columns))]
    typed = type_documents(lines, columns=None if columns is None else out + ["starttime"])
    if years is not None:
        typed = typed.where(in_years("starttime", years))
    if where is not None:
        typed = typed.where(where)
    if columns is None or not out:
        return typed.select(*LINE_KEY, *out).distinct()
    # An explicit first-per-key aggregate rather than dropDuplicates(LINE_KEY):
    # the same plan, but frames built on dropDuplicates with a subset fail
    # later in exceptAll in this Spark version.
    return typed.groupBy(*LINE_KEY).agg(*[F.first(c).alias(c) for c in out]).select(*LINE_KEY, *out)


def trips_masked(
    lines: DataFrame,
    role: str | None = "developer",
    years: Iterable[int] | None = None,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The typed trips as ``role`` sees them (personal columns masked unless privileged)."""
    return apply_masks(trips_typed(lines, years, columns, where), role=role)


def typed_loaded_trips(trips: DataFrame, role: str | None = None) -> DataFrame:
    """Type a loaded trips table ``(tripid, source_file, line_no, v)``; already one row per line."""
    typed = type_documents(trips, doc_col="v", keep=["tripid", "source_file", "line_no"])
    return apply_masks(typed, role=role) if role is not None else typed
