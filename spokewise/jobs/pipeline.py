"""Load, weight, generator and refresh jobs: each takes (spark, tables folder).

``generate_draws_job`` makes ``DEFAULT_DRAWS`` rows unless told otherwise. The
jobs that build trips from draws make 500 per distinct rider by default, the
same ratio for 100,000 riders, so their work grows with the rider table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.columns import bucket, days_after_monday, round_to
from spokewise.jobs import tables as T
from spokewise.operators.fitting import fit_weights
from spokewise.plans import reports
from spokewise.plans import synth as S
from spokewise.plans.trips import trips_typed, typed_loaded_trips
from spokewise.sources.loading import load_new_files, load_year, quarantined_lines
from spokewise.sources.sinks import export_summary, materialize_by_day, save_table, write_documents
from spokewise.sources.stage import read_stage_lines
from spokewise.workspace import run_folder

DRAWS_PER_RIDER = 500
DEFAULT_DRAWS = 50_000_000
DEFAULT_SEED = 20240601
FIRST_YEAR = 2021


# --- loading ----------------------------------------------------------------------


def load_trips_year_job(spark: SparkSession, root: str, year: int = FIRST_YEAR) -> DataFrame:
    """Bulk-load one year into a new trips table; a second run of the same year adds nothing."""
    store = run_folder(spark, "trips")
    lines = T.trip_lines(spark, root)
    load_year(spark, lines, store, year)
    return load_year(spark, lines, store, year)


def load_trips_incremental_job(spark: SparkSession, root: str, year: int = FIRST_YEAR) -> DataFrame:
    """Load one year, then everything under the root: files already loaded are skipped."""
    store = run_folder(spark, "trips")
    lines = T.trip_lines(spark, root)
    load_year(spark, lines, store, year)
    load_new_files(spark, lines, store)
    return load_new_files(spark, lines, store)


def quarantine_of_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every file and return the quarantined lines with their reason."""
    store = run_folder(spark, "trips")
    load_new_files(spark, T.trip_lines(spark, root), store)
    return quarantined_lines(spark, store)


def load_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return save_table(T.rider_table(spark, root), run_folder(spark, "riders"))


def weight_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return S.interval_report(T.weight_tables(spark, root))


# --- weight fitting ---------------------------------------------------------------


def _typed(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return trips_typed(T.trip_lines(spark, root), columns=columns)


def fit_week_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = _typed(spark, root, ["starttime"]).select(bucket("starttime", "week").alias("wk"))
    return fit_weights(t, ["wk"])


def fit_weekday_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = _typed(spark, root, ["starttime"]).select(days_after_monday("starttime").cast("long").alias("dow"))
    return fit_weights(t, ["dow"])


def fit_hour_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = _typed(spark, root, ["starttime"]).select(
        days_after_monday("starttime").cast("long").alias("dow"), F.hour("starttime").cast("long").alias("hod")
    )
    return fit_weights(t, ["hod"], by=["dow"])


def fit_route_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = _typed(spark, root, ["start_station_id", "end_station_id", "duration"]).select(
        "start_station_id", "end_station_id", "duration"
    )
    fitted = fit_weights(
        t, ["start_station_id", "end_station_id"], extra={"duration": round_to(F.avg("duration"), 1)}
    )
    return fitted.select("start_station_id", "end_station_id", "duration", "weight", "cum_weight")


def fit_payment_weights_job(spark: SparkSession, root: str) -> DataFrame:
    t = _typed(spark, root, ["payment"]).select(F.col("payment").alias("payment_type"))
    return fit_weights(t, ["payment_type"])


# --- generator --------------------------------------------------------------------


def generate_draws_job(spark: SparkSession, root: str, n: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    return S.draws(spark, n, seed, S.distinct_rider_count(T.rider_table(spark, root)))


def _synthesized(spark: SparkSession, root: str, n: int | None, seed: int, riders: DataFrame | None = None) -> DataFrame:
    riders = T.rider_table(spark, root) if riders is None else riders
    count = S.distinct_rider_count(riders)
    draws = S.draws_by_rider(spark, n if n is not None else DRAWS_PER_RIDER * count, seed, count)
    return S.synthesize(draws, T.weight_tables(spark, root), riders)


def synthesize_trips_job(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate trips and write the generated trips table."""
    return save_table(_synthesized(spark, root, n, seed), run_folder(spark, "trips_full"))


def trip_documents_job(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    return S.to_documents(_synthesized(spark, root, n, seed))


def export_trip_documents_job(
    spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of: str | None = None
) -> DataFrame:
    """Trim future trips, nest them and write gzip JSON lines per start month."""
    trips = S.trim_future(_synthesized(spark, root, n, seed), as_of)
    path = run_folder(spark, "export")
    write_documents(S.to_documents(save_table(trips, run_folder(spark, "trips_full")), keep=["starttime"]), path)
    return export_summary(spark, path)


def reset_full_job(
    spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of: str | None = None
) -> DataFrame:
    """Rebuild the demo data: generate, trim, export monthly files, reload them once and type them.

    Returns one row per step with its row count.
    """
    riders = save_table(T.rider_table(spark, root), run_folder(spark, "riders"))
    generated = save_table(_synthesized(spark, root, n, seed, riders), run_folder(spark, "trips_full"))
    trimmed = S.trim_future(generated, as_of)
    export = run_folder(spark, "export")
    write_documents(S.to_documents(trimmed, keep=["starttime"]), export)
    store = run_folder(spark, "trips")
    loaded = load_new_files(spark, read_stage_lines(spark, export), store, prefix="", may_repeat=False)
    typed = typed_loaded_trips(loaded)
    steps = [
        ("generated", generated.count()),
        ("trimmed", trimmed.count()),
        ("loaded", loaded.count()),
        ("typed", typed.where(F.col("starttime").isNotNull()).count()),
    ]
    return spark.createDataFrame(steps, "step string, num_rows bigint")


# --- dashboard refresh ------------------------------------------------------------


def dashboard_refresh_job(spark: SparkSession, root: str, years: Sequence[int] = (2023,)) -> DataFrame:
    """Store the enriched trips by year, then rebuild every dashboard report from that table.

    Reports read only the chosen year's folder of the stored table. Returns
    one row per report with its row count.
    """
    folder = run_folder(spark, "dashboard")
    table = materialize_by_day(T.enriched(spark, root), f"{folder}/enriched")
    chosen = table.where(F.col("year").isin([int(y) for y in years]))
    built = {
        "years": reports.years(table),
        "total_trips": reports.total_trips(chosen, years),
        "start_borough_counts": reports.station_borough_counts(chosen, "start", years),
        "end_borough_counts": reports.station_borough_counts(chosen, "end", years),
        "weekday_borough_counts": reports.weekday_counts(chosen, years, by_borough=True),
        "hour_borough_counts": reports.hour_counts(chosen, years, by_borough=True),
        "trips_vs_temperature": reports.trips_vs_temperature(chosen, years, "week"),
        "popular_routes": reports.popular_routes(chosen, years),
    }
    counts = []
    for name, df in built.items():
        counts.append((name, save_table(df, f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "report string, num_rows bigint")
