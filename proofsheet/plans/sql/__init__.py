"""DuckDB SQL stating what some jobs return, over the same input tables
registered as views by name. Tests compare each job with its statement."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
