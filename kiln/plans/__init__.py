"""Jobs and reports that compose the operators, each a function of (spark, folder)."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL that states what report ``name`` returns (DuckDB dialect).

    Tables are referred to by their names, so the text runs over views of
    the Parquet tables of one folder.
    """
    return resources.files("kiln.plans").joinpath("sql", f"{name}.sql").read_text()
