"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the result it computes and reads the raw tables as
views under their own names.  The test suite runs them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
