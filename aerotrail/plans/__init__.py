"""The travel analyses.

Each module holds lazy DataFrame functions; :mod:`aerotrail.plans.jobs` binds
them to the tables of a data folder. Reference SQL for an analysis, where one
states its result exactly, lives in ``plans/sql/<name>.sql`` and is written
for DuckDB over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for analysis ``name``."""
    return resources.files("aerotrail.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("aerotrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
