"""Reference SQL that states what a job returns, for checking the job.

Each ``sql/<job>.sql`` file is written in the DuckDB dialect over views named
after the tables, and computes the job's result by a different route than
the Spark operators (plain joins and aggregates, no triangle listing or
sketches). Jobs whose result cannot be stated in SQL have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("amity.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("amity.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
