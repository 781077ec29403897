"""Erase the personal data of riders who ask to be forgotten, and keep their trips countable."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokewise.plans.trips import doc_fields, parse_documents

KEPT_FIELDS = doc_fields(["RIDER.RIDERID", "RIDER.MEMBER_TYPE", "RIDER.PAYMENT.TYPE"])


_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],]', re.S)


def without_member(doc: str, name: str) -> str:
    """The text of a JSON object up to its closing brace, ready for one more member, without those called ``name``.

    All other text stays as it is: repeated keys, long numbers and blanks too.
    """
    members, depth, key, start = [], 0, None, 0
    for token in _TOKEN.finditer(doc):
        mark = token[0]
        if depth == 1 and mark in ",}":
            if key is not None and json.loads(key, strict=False) != name:
                members.append(doc[start : token.start()])
            key, start = None, token.end()
        if mark in "{[":
            depth, start = depth + 1, start if depth else token.end()
        elif mark in "}]":
            depth -= 1
        elif depth == 1 and key is None and mark[0] == '"':
            key = mark
    return "{" + "".join(member + "," for member in members)


@F.pandas_udf(StringType())
def _others(docs: pd.Series) -> pd.Series:
    return docs.map(lambda doc: without_member(doc, "RIDER"), na_action="ignore")


def _without_rider(doc: Column, rider: Column, theirs: Column) -> Column:
    """The document with nothing but the member type and the kind of payment left of its rider."""
    payment = rider["PAYMENT"]["TYPE"]
    kept = F.to_json(
        F.struct(
            rider["MEMBER_TYPE"].alias("MEMBER_TYPE"),
            F.when(payment.isNotNull(), F.struct(payment.alias("TYPE"))).alias("PAYMENT"),
        )
    )
    # Only the documents to rewrite leave the JVM.
    return F.concat(_others(F.when(theirs, doc)), F.lit('"RIDER":'), kept, F.lit("}"))


def erase_from_documents(lines: DataFrame, rider_ids: Iterable[int]) -> DataFrame:
    """``lines`` with the trip documents of the given riders rewritten; all other text is unchanged.

    Running it again with the same ids changes nothing, since the ids are gone.
    """
    rider = F.col("_t.RIDER")
    theirs = rider["RIDERID"].try_cast("bigint").isin([int(x) for x in rider_ids])
    parsed = parse_documents(lines, keep=lines.columns, fields=KEPT_FIELDS)
    return parsed.withColumn("doc", F.when(theirs, _without_rider(F.col("doc"), rider, theirs)).otherwise(F.col("doc"))).drop("_t")
