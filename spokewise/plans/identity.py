"""Find people who registered under several rider ids.

Two registrations belong together if their names differ by at most two letters
and they share a birth date, an email, a phone or a card number. Riders are
compared only if they share such a value and, beside it, a third of the name: of
two names that differ by two letters, at least one third is the same up to a
small shift. So a value that very many riders share, such as a placeholder, does
not lead to a comparison of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.linking import linked_groups

SHARED = ("dob", "email", "phone_num", "cc_num")
TYPOS = 2
PARTS = TYPOS + 1  # so many typos leave one part as it is


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def _part(size: Column, k: int) -> tuple[Column, Column]:
    """Where the k-th part of a name of ``size`` characters begins, from 1, and its length."""
    begin, end = (F.floor(size * n / PARTS).cast("int") for n in (k, k + 1))
    return begin + 1, end - begin


def _own_parts(name: Column) -> Column:
    size = F.length(name)
    return F.array(*[F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring(name, *_part(size, k)).alias("text")) for k in range(PARTS)])


def _possible_parts(name: Column) -> Column:
    """Each part that a name at most as long, and similar, may have in common with this one."""
    out = []
    for shorter in range(TYPOS + 1):
        size = F.length(name) - shorter
        for k in range(PARTS):
            begin, length = _part(size, k)
            for shift in range(-TYPOS, TYPOS + 1):
                at = begin + shift
                fits = (size >= 0) & (at >= 1) & (at + length <= F.length(name) + 1)
                out.append(F.when(fits, F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring(name, at, length).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*out)))


def similar_registrations(riders: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` between rider ids that join everyone who matches, if only through others."""
    name = _plain(F.concat("first_name", F.lit(" "), "last_name"))
    values = F.array(*[F.struct(F.lit(c).alias("field"), _plain(F.col(c).cast("string")).alias("value")) for c in SHARED])
    held = riders.select("riderid", name.alias("name"), F.inline(values)).where("name IS NOT NULL AND value != ''")
    # Riders with the same name and value are linked to the first of them, who stands for all.
    named = held.groupBy("field", "value", "name").agg(F.min("riderid").alias("id")).checkpoint()
    same = held.join(named, ["field", "value", "name"]).select(F.col("riderid").alias("a"), F.col("id").alias("b")).where("a != b")
    shared = named.join(named.groupBy("field", "value").count().where("count > 1").drop("count"), ["field", "value"])
    left = shared.select("field", "value", F.col("name").alias("left_name"), F.col("id").alias("a"), F.inline(_own_parts(F.col("name"))))
    right = shared.select("field", "value", F.col("name").alias("right_name"), F.col("id").alias("b"), F.inline(_possible_parts(F.col("name"))))
    near = left.join(right, ["field", "value", "size", "part", "text"]).where(F.levenshtein("left_name", "right_name", TYPOS).between(0, TYPOS))
    return same.union(near.select("a", "b").where("a != b")).distinct()


def rider_persons(riders: DataFrame) -> DataFrame:
    """``person_id`` for every rider id: the lowest id of all that belong to the same person.

    Case and blanks at either end do not matter. NULL and empty values are not
    shared, and rows without a first or last name match nothing.
    """
    groups = linked_groups(similar_registrations(riders))
    return riders.select("riderid").distinct().join(groups, F.col("riderid") == F.col("id"), "left").select(
        "riderid", F.coalesce("group_id", "riderid").alias("person_id")
    )
