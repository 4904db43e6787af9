"""DuckDB reference SQL for the jobs, one file per query, used to test them.

Every file is the body of a query over the raw tables; the shared definitions
of the consolidated snapshot (``consolidated.sql``) and the enriched snapshot
(``enriched.sql``) are prepended as common table expressions.  A body that
starts with a comma adds common table expressions of its own.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("consolidated.sql", "enriched.sql")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def with_shared_tables(body: str) -> str:
    """``body`` preceded by the shared consolidated and enriched definitions."""
    prefix = "WITH " + _text(_SHARED[0]).strip() + ",\n" + _text(_SHARED[1]).strip()
    body = body.strip()
    return prefix + ("\n" if not body.startswith(",") else "") + body


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    return with_shared_tables(_text(f"{name}.sql"))


def reference_queries() -> dict[str, str]:
    """Query name to complete DuckDB SQL, for every query with a reference file."""
    names = sorted(
        e.name[:-4] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql") and e.name not in _SHARED
    )
    return {n: reference_sql(n) for n in names}
