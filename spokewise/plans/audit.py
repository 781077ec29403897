"""Audit masked trips against the clear trips, trip by trip.

``audit_view`` checks the masked view of a trips frame: the masks are a
per-row transform, so clear and masked values sit in the same row and no
join is needed. ``require_masked`` checks a stored copy on its own: every
masked column may hold only mask values, which one scan of those columns
proves without joining back to the clear trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.masking import MASKED_INTEGER, MASKED_STRING, apply_masks

AUDITED = ["riderid", "rider_name", "dob", "gender", "payment_type", "payment_num"]


def _leaks(name: str, clear: Column, masked: Column) -> Column:
    same = masked.eqNullSafe(clear) & masked.isNotNull()
    if name == "riderid":
        not_mask = masked != F.lit(MASKED_INTEGER)
    elif name == "dob":
        not_mask = F.dayofmonth(masked) != 1
    else:
        not_mask = masked != F.lit(MASKED_STRING)
    return same & not_mask


def _report(pairs: DataFrame, clear: str, masked: str) -> DataFrame:
    counts = pairs.agg(
        F.count(F.lit(1)).alias("checked"),
        *[
            F.count(F.when(_leaks(c, F.col(clear.format(c)), F.col(masked.format(c))), F.lit(1))).alias(c)
            for c in AUDITED
        ],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in AUDITED)
    return counts.select(
        F.expr(f"stack({len(AUDITED)}, {stack}) as (column_name, clear_values)"), "checked"
    ).select("column_name", "checked", F.col("clear_values").cast("long").alias("clear_values"))


def audit_view(trips: DataFrame, role: str = "developer") -> DataFrame:
    """The same report for the view ``role`` gets of ``trips``, computed row by row without a join."""
    pairs = trips.select(*[F.col(c).alias(f"_clear_{c}") for c in AUDITED], *AUDITED)
    return _report(apply_masks(pairs, role=role), "_clear_{}", "{}")


def require_clean(audit: DataFrame) -> None:
    """Fail when any masked column shows a clear value."""
    bad = audit.where(F.col("clear_values") > 0).collect()
    if bad:
        raise AssertionError("clear personal values in masked copy: " + ", ".join(r["column_name"] for r in bad))


def _not_mask(name: str) -> Column:
    c = F.col(name)
    if name == "riderid":
        return c != F.lit(MASKED_INTEGER)
    if name == "dob":
        return c.isNotNull() & (F.dayofmonth(c) != 1)
    return c != F.lit(MASKED_STRING)


def require_masked(copy: DataFrame) -> None:
    """Fail unless every masked column of a stored copy holds only mask values (a dob: a first of month or NULL)."""
    counts = copy.agg(*[F.count(F.when(_not_mask(c), F.lit(1))).alias(c) for c in AUDITED]).first()
    bad = [c for c in AUDITED if counts[c] > 0]
    if bad:
        raise AssertionError("clear personal values in masked copy: " + ", ".join(bad))
