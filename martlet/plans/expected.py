"""SQL statements of what the queries return, for checking them on another engine.

Each ``sql/<query>.sql`` states one query's result in portable SQL over the source
tables, registered as views under their table names. Tests run the statements on
DuckDB and compare with the Spark jobs. Run parameters appear as ``${name}``.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files("martlet.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str, **params: object) -> str:
    """The SQL of query ``name`` with its ``${param}`` placeholders filled in."""
    text = (resources.files("martlet.plans") / "sql" / f"{name}.sql").read_text()
    return Template(text).substitute({k: str(v) for k, v in params.items()})
