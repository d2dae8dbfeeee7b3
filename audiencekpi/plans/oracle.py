"""Plain-SQL statements of what some jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` file states, in SQL over the input tables (registered as views
under their table names), the result of the job of the same name in ``shipped``.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files("audiencekpi.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    folder = resources.files("audiencekpi.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
