"""Daily city weather from a provider's history by postal code.

The rollup filters the postal codes first (pushed into the scan), so the
shuffle carries only city rows, and the result has one row per day: small
and bounded by the calendar, whatever the size of the history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import truncate
from spokewise.functions.temperature import f_to_c, k_to_c, k_to_f

# Postal codes averaged into the city's daily weather, and the state label they carry.
CITY_POSTAL_CODES = ("10016", "10031", "10452", "07310", "11215")
CITY_STATE = "New York"

# Unit factors: miles to kilometres and inches to millimetres.
KPH_PER_MPH = 1.61
MM_PER_INCH = 25.4


def coverage(history: DataFrame) -> DataFrame:
    """First and last observation date per country (NULL country is its own group)."""
    return history.groupBy("country").agg(
        F.min("date_valid_std").alias("from_date"), F.max("date_valid_std").alias("to_date")
    )


def daily_weather(
    history: DataFrame, postal_codes: Iterable[str] = CITY_POSTAL_CODES, label: str = CITY_STATE
) -> DataFrame:
    """One row per day of means over the chosen postal codes, in both unit systems.

    Repeated and corrected rows each count; NULL measures are skipped.
    Celsius is cut to 2 decimals per row before averaging; km/h and mm are
    averaged first and then cut to 1 decimal.
    """
    rows = history.where(F.col("postal_code").isin(list(postal_codes)))
    f = {
        "min": "min_temperature_air_2m_f",
        "max": "max_temperature_air_2m_f",
        "avg": "avg_temperature_air_2m_f",
    }
    inches = {"precip": "tot_precipitation_in", "snowfall": "tot_snowfall_in", "snowdepth": "tot_snowdepth_in"}
    aggs = (
        [F.avg(c).alias(f"temp_{k}_f") for k, c in f.items()]
        + [F.avg(f_to_c(c)).alias(f"temp_{k}_c") for k, c in f.items()]
        + [F.avg(c).alias(f"tot_{k}_in") for k, c in inches.items()]
        + [
            F.avg("avg_wind_direction_100m_deg").alias("wind_dir"),
            F.avg("avg_wind_speed_100m_mph").alias("wind_speed_mph"),
            truncate(F.avg(F.col("avg_wind_speed_100m_mph") * KPH_PER_MPH), 1).alias("wind_speed_kph"),
        ]
        + [truncate(F.avg(F.col(c) * MM_PER_INCH), 1).alias(f"tot_{k}_mm") for k, c in inches.items()]
    )
    daily = rows.groupBy(
        F.col("date_valid_std").alias("observation_date"), F.col("doy_std").alias("day_of_year")
    ).agg(*aggs)
    return daily.select(F.lit(label).alias("state"), "*")


def temperature_conversions(history: DataFrame) -> DataFrame:
    """Each history row with its mean temperature converted F->C and, read as Kelvin, K->C and K->F."""
    avg_f = F.col("avg_temperature_air_2m_f")
    return history.select(
        "postal_code",
        "date_valid_std",
        avg_f.alias("avg_f"),
        f_to_c(avg_f).alias("avg_c"),
        k_to_c(avg_f).alias("k_to_c"),
        k_to_f(avg_f).alias("k_to_f"),
    )
