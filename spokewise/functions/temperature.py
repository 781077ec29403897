"""Temperature conversions, as Column helpers and as SQL functions.

The Celsius and Fahrenheit results that are stored are cut (not rounded) to
two decimals; Kelvin to Celsius is left as computed.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from spokewise.functions.columns import _col, truncate

KELVIN_OFFSET = 273.15


def f_to_c(f: Column | str) -> Column:
    """(F - 32) * 5 / 9, truncated toward zero to 2 decimals."""
    return truncate((_col(f) - 32) * 5 / 9, 2)


def k_to_c(k: Column | str) -> Column:
    """K - 273.15, not truncated."""
    return _col(k) - KELVIN_OFFSET


def k_to_f(k: Column | str) -> Column:
    """(K - 273.15) * 9 / 5 + 32, truncated toward zero to 2 decimals."""
    return truncate(k_to_c(k) * 9 / 5 + 32, 2)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``degFtoC``, ``degKtoC`` and ``degKtoF`` callable from SQL (usable inside aggregates)."""
    trunc2 = (
        "CAST(CASE WHEN CAST({x} AS DECIMAL(38,9)) >= 0 "
        "THEN floor(CAST({x} AS DECIMAL(38,9)), 2) "
        "ELSE ceil(CAST({x} AS DECIMAL(38,9)), 2) END AS DOUBLE)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION degFtoC(f DOUBLE) RETURNS DOUBLE RETURN "
        + trunc2.format(x="(f - 32) * 5 / 9")
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION degKtoC(k DOUBLE) RETURNS DOUBLE RETURN "
        f"k - {KELVIN_OFFSET}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION degKtoF(k DOUBLE) RETURNS DOUBLE RETURN "
        + trunc2.format(x=f"(k - {KELVIN_OFFSET}) * 9 / 5 + 32")
    )
