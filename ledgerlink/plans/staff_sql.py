"""SQL statements of the staff queries (DuckDB dialect), used to test the Spark plans.

``sql/staff_prefix.sql`` states preparation and linking as a chain of common
table expressions over the input tables; each ``sql/<query>.sql`` is the
final SELECT of one query.  The statements expect the input tables to be
registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("ledgerlink.plans") / "sql"
PREFIX = "staff_prefix.sql"


def staff_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and p.name != PREFIX)


def staff_sql(name: str) -> str:
    """The full statement of one query: the shared prefix, then its SELECT."""
    prefix = (_FOLDER / PREFIX).read_text()
    body = (_FOLDER / f"{name}.sql").read_text()
    return prefix + body


def all_staff_sql() -> dict[str, str]:
    return {n: staff_sql(n) for n in staff_sql_names()}
