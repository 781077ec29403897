"""Column expressions shared by every job.

Everything here returns a native ``Column`` so it stays inside whole-stage
code generation; nothing evaluates Python per row.

Timestamps are wall-clock ``timestamp_ntz`` values. Spark's ``date_trunc`` and
``date_format`` route such values through the session time zone, which shifts
times that fall in a daylight-saving gap, so truncation, formatting and minute
arithmetic here use zone-free date and interval arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("minute", "hour", "day", "week", "month", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(v: Column | str, path: str, dtype: str, lenient: bool = True) -> Column:
    """Read a nested path of a variant and cast it.

    Paths are case-sensitive. An absent key or a JSON null gives NULL; in
    lenient mode a value that does not convert gives NULL too, otherwise it
    raises. Digits in a JSON string convert to integers.
    """
    fn = F.try_variant_get if lenient else F.variant_get
    return fn(_col(v), path, dtype)


# Without these the reader also takes 'single quotes', NaN and Infinity, which JSON does not have.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START = r"^[ \t\n\r]*\{"


def object_candidates(doc: Column | str, fields: str) -> Column:
    """The text ``[doc,{}]`` read as an array of structs with ``fields`` (a DDL field list).

    A JSON reader stops after the first value and ignores what follows, so the
    text is read inside ``[doc,{}]``: the array has exactly two elements only
    when ``doc`` is one complete value with nothing after it. Keys match
    case-sensitively and only the named keys are read. A string field takes any
    JSON value as its text (an object or number included); a value that does
    not fit a struct field gives NULL for that field alone; a repeated key keeps
    its last value.
    """
    return F.from_json(F.concat(F.lit("["), _col(doc), F.lit(",{}]")), f"array<struct<{fields}>>", STRICT_JSON)


def object_of(doc: Column | str, candidates: Column | str) -> Column:
    """The parsed object when ``doc`` is exactly one JSON object, else NULL."""
    doc, c = _col(doc), _col(candidates)
    return F.when(doc.rlike(_OBJECT_START) & (F.size(c) == 2), c[0])


def is_one_object(doc: Column | str) -> Column:
    """True when ``doc`` holds exactly one JSON object and nothing else."""
    c = object_candidates(doc, "_ string")
    return F.coalesce(_col(doc).rlike(_OBJECT_START) & (F.size(c) == 2), F.lit(False))


def _from_fields(ts: Column, with_hour: bool, with_minute: bool) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts) if with_hour else zero,
        F.minute(ts) if with_minute else zero,
        zero,
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end: 00:00:59 to 00:01:01 is 1."""
    return F.timestamp_diff("MINUTE", bucket(start, "minute"), bucket(end, "minute"))


def add(unit: str, n: Column | int, ts: Column | str) -> Column:
    """Add n (possibly negative) units of DAY, HOUR, MINUTE, ... to a timestamp."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add(unit.upper(), n, _col(ts))


def bucket(ts: Column | str, grain: str) -> Column:
    """Truncate a wall-clock timestamp to a grain, keeping ``timestamp_ntz``.

    Weeks start on Monday. The result does not depend on the session zone.
    """
    ts = _col(ts)
    grain = grain.lower()
    day = ts.cast("date")
    if grain == "minute":
        return _from_fields(ts, True, True)
    if grain == "hour":
        return _from_fields(ts, True, False)
    if grain == "day":
        return day.cast("timestamp_ntz")
    if grain in ("week", "month", "year"):
        return F.trunc(day, grain).cast("timestamp_ntz")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def week_day(ts: Column | str) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def days_after_monday(ts: Column | str) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.pmod(F.dayofweek(_col(ts)) + 5, F.lit(7))


def format_timestamp(ts: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss.SSS`` of a wall-clock timestamp, zone-free."""
    text = _col(ts).cast("string")  # without trailing zeros of the fraction
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def format_date(d: Column | str, sep: str = "/") -> Column:
    """Text ``yyyy/MM/dd`` (or another separator) of a date; NULL for a NULL date."""
    d = _col(d)
    return F.concat(
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lit(sep),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lit(sep),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    )


def truncate(x: Column | str, n: int) -> Column:
    """Cut a number to n decimals toward zero, negatives included.

    The value is first fixed to 9 decimals so that binary noise such as
    0.29 * 100 = 28.999999999999996 does not drop a digit.
    """
    x = _col(x)
    dec = x.cast("decimal(38,9)")
    return F.when(dec >= 0, F.floor(dec, F.lit(n))).otherwise(F.ceil(dec, F.lit(n))).cast("double")


def to_integer(x: Column | str) -> Column:
    """Round half away from zero to a whole number (what a cast to integer means here)."""
    return F.round(_col(x), 0).cast("long")


def round_to(x: Column | str, n: int) -> Column:
    """Round half away from zero to n decimals, as a double."""
    return F.round(_col(x).cast("decimal(38,9)"), n).cast("double")


def in_years(ts: Column | str, years) -> Column:
    """True when the timestamp's calendar year is one of ``years``."""
    return F.year(_col(ts)).isin([int(y) for y in years])
