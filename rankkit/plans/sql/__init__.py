"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is a standalone query over the stored tables registered as views
under their own names. Tests run the file and the Spark job on the same
tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
