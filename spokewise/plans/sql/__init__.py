"""DuckDB reference SQL for the trip model, used by tests as an independent statement of results.

``trip_model.sql`` holds the shared common table expressions (typed trips,
stations with ray-cast containment, daily weather, enriched trips); each
other file is the final SELECT of one query over them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "trip_model"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != f"{PRELUDE}.sql"
    )


def statement(name: str) -> str:
    """One self-contained DuckDB statement for query ``name`` over the input tables as views."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines() if not line.startswith("--"))
    return f"WITH {prelude.strip()}\n{_read(name).strip()}\n"
