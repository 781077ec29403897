"""Operators Spark lacks, composed from DataFrame calls: sized broadcasts, gridded
spatial joins, binned range joins, seeded samples, orphan cleanup, weight fitting
and distributed numbering."""
