"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it describes and reads the input tables
as views under their table names. Tests run it next to the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
