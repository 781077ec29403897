"""Declared-schema readers for the small input tables.

Delimited inputs are read by position with a declared schema (their header
names are not trusted); tables that already exist are re-typed by position
the same way, so a renamed column cannot shift a value into the wrong field.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RIDERS_SCHEMA = (
    "riderid bigint, first_name string, last_name string, email string, gender string, "
    "phone_type string, phone_num string, cc_type string, cc_num string, member_type string, "
    "dob string"
)

WEIGHT_SCHEMAS: Mapping[str, str] = {
    "week": "wk timestamp_ntz, weight double, cum_weight double",
    "weekday": "dow bigint, weight double, cum_weight double",
    "hour": "dow bigint, hod bigint, weight double, cum_weight double",
    "route": "start_station_id bigint, end_station_id bigint, duration double, weight double, cum_weight double",
    "payment": "payment_type string, weight double, cum_weight double",
}

WEATHER_COLUMNS = [
    ("country", "string"),
    ("postal_code", "string"),
    ("date_valid_std", "date"),
    ("doy_std", "int"),
    ("min_temperature_air_2m_f", "double"),
    ("max_temperature_air_2m_f", "double"),
    ("avg_temperature_air_2m_f", "double"),
    ("tot_precipitation_in", "double"),
    ("tot_snowfall_in", "double"),
    ("tot_snowdepth_in", "double"),
    ("avg_wind_direction_100m_deg", "double"),
    ("avg_wind_speed_100m_mph", "double"),
]


def _schema(ddl: str | StructType) -> StructType:
    return ddl if isinstance(ddl, StructType) else StructType.fromDDL(ddl)


def by_position(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Rename and cast the first len(schema) columns to the declared schema, by position."""
    st = _schema(schema)
    if len(df.columns) < len(st.fields):
        raise ValueError(f"expected at least {len(st.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, st.fields)]
    )


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = "\t") -> DataFrame:
    """Read (gzipped) delimited files by position with a declared schema, skipping the header."""
    return (
        spark.read.schema(_schema(schema))
        .option("sep", sep)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


_DOB_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-](0[0-9]|1[0-8])[0-5][0-9]$"


def riders(raw: DataFrame) -> DataFrame:
    """The rider file with its declared schema; ``dob`` becomes the date its text names.

    Rows are kept as they are (repeated rows and ids included); text is not
    trimmed. A NULL or unparsable birth date gives NULL.
    """
    typed = by_position(raw, RIDERS_SCHEMA)
    dob = F.when(
        F.col("dob").rlike(_DOB_TEXT), F.try_to_date(F.substring("dob", 1, 10), "yyyy-MM-dd")
    )
    return typed.withColumn("dob", dob)


def weights(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each weight table re-typed with its declared schema."""
    return {name: by_position(df, WEIGHT_SCHEMAS[name]) for name, df in tables.items()}


def read_external(df: DataFrame, required: Iterable[tuple[str, str]] = WEATHER_COLUMNS) -> DataFrame:
    """A provider's table read in place, after checking the columns a job needs.

    Raises before any data is read when a required column is missing; extra
    columns are ignored. Column names are matched exactly.
    """
    required = list(required)
    missing = [name for name, _ in required if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in required])
