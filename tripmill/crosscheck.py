"""Reference implementations of the queries in DuckDB SQL, used to validate results independently.

Each statement is stored in the ``sql`` directory of the package that defines its query.
"""

from __future__ import annotations

from importlib.resources import files


def _read(package: str, name: str) -> str:
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statement(package: str, name: str) -> str:
    """Return the named SQL statement with the shared views prepended, so it depends only on the base tables."""
    return f"{_read('tripmill.sources', 'shared_views')}SELECT * FROM (\n{_read(package, name)})"
