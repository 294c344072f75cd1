"""DuckDB statements that state what each ready-made job returns.

Each ``<job>.sql`` is one statement over the raw tables registered as views under their
table names (``shop_orders``, ``ad_insights``, ``load_packages``), with the default run
parameters. The tests run a job in Spark and its statement in DuckDB and compare results.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def duckdb_statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
