"""Load the reference SQL that defines the expected result of a built-in query."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def shared_views(package: str) -> str:
    """Read the common table expressions from a package's ``views.sql``."""
    return files(package).joinpath("views.sql").read_text().strip()


def expected_sql(query: Callable, *extra_views: str) -> str | None:
    """Return a self-contained SQL statement for ``query``, or None if it has no ``.sql`` file.

    The statement in the file may reference ``extra_views`` and the views of its own package.
    """
    sql_file = files(query.__module__).joinpath(f"{query.__name__}.sql")
    if not sql_file.is_file():
        return None
    package_views = (
        [shared_views(query.__module__)]
        if files(query.__module__).joinpath("views.sql").is_file()
        else []
    )
    ctes = ",\n".join([*extra_views, *package_views])
    return (
        f"WITH\n{ctes}\nSELECT * FROM (\n{sql_file.read_text()})"
        if ctes
        else sql_file.read_text()
    )
