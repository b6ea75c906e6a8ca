"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file computes the result of the job of that name from the
tables registered as views under their own names (``campaign_rows``, ...).
Files may include ``_kept_features.sql``, the shared definition of the
standardized feature matrix, by the line ``-- include: _kept_features``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL of job ``name``, with shared definitions included."""
    lines = []
    for line in _read(name).splitlines():
        if line.startswith("-- include: "):
            lines.append(_read(line.removeprefix("-- include: ").strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def oracle_queries() -> dict[str, str]:
    """Every job that has a SQL statement of its result, by job name."""
    names = sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: load(n) for n in names}
