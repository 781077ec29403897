"""Logical plans of the trip model: typing, stations, weather, enrichment, reports,
synthetic trips and audits."""
