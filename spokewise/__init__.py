"""Bike-share trip analytics on Spark.

Load trip documents once per file, type and mask them, build station and
weather dimensions, enrich trips, answer route, station, time and weather
reports, clean up orphan trips, and generate repeatable synthetic trips from
weight tables. Everything is plain DataFrame code that Catalyst plans.
"""

__version__ = "0.1.0"
