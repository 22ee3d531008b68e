"""Reference SQL kept beside the queries it checks.

Some queries have a plain-SQL statement of what they return, written for an
embedded SQL engine over the same tables registered as views under their own
names.  The statements live in ``sql/<query>.sql`` next to each module and are
used by the test suite to cross-check the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("starlens.operators", "starlens.plans", "starlens.sources", "starlens.streaming")


def reference_sql(name: str) -> str | None:
    """The reference statement for query ``name``, or None if it has none."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
