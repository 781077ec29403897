"""Masking of personal columns.

Only privileged roles see clear values. The role is an argument, so masks
resolve to plain projections when the plan is built and are applied straight
after typing, before any filter or join: every view built on the masked rows
carries the mask, and a filter on a masked column sees the masked value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import _col

# Mask literals: strings and integers are replaced outright, NULL included.
MASKED_STRING = "**masked**"
MASKED_INTEGER = -999999

# Roles that see clear values (compared case-insensitively).
PRIVILEGED_ROLES = ("admin", "analyst")


def mask_string(c: Column | str) -> Column:
    return F.lit(MASKED_STRING).cast("string")


def mask_integer(c: Column | str) -> Column:
    return F.lit(MASKED_INTEGER).cast("long")


def mask_date(c: Column | str) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(_col(c), "month")


# Column policies of the typed trips.
TRIP_POLICIES: Mapping[str, Callable[[Column | str], Column]] = {
    "riderid": mask_integer,
    "rider_name": mask_string,
    "dob": mask_date,
    "gender": mask_string,
    "payment_type": mask_string,
    "payment_num": mask_string,
}


def is_privileged(role: str | None, privileged: Iterable[str] = PRIVILEGED_ROLES) -> bool:
    return role is not None and role.lower() in {r.lower() for r in privileged}


def apply_masks(
    df: DataFrame,
    policies: Mapping[str, Callable[[Column | str], Column]] = TRIP_POLICIES,
    role: str | None = "developer",
    privileged: Iterable[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """The frame as ``role`` sees it: policy columns masked unless privileged."""
    if is_privileged(role, privileged):
        return df
    present = {c: fn(c) for c, fn in policies.items() if c in df.columns}
    return df.withColumns(present)
