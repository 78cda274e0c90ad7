"""Reference queries in DuckDB SQL that define job results. Tests validate each job against its query."""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Shared views in dependency order.
_VIEWS = (
    "decoded_messages",
    "streamed_traffic",
    "streamed_five_minute",
    "streamed_hourly",
    "hourly_frontiers",
    "archived_traffic",
    "archived_five_minute",
    "archived_hourly",
    "measured_traffic",
    "current_five_minute",
    "current_hourly",
    "hourly_means",
    "dashboard_clock",
    "recent_five_minute",
    "headline_figures",
)


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has a SQL definition. Estimates, fitted models and timings cannot have one."""
    return _get_sql_file(job).is_file()


def build_sql_definition(job: Callable) -> str:
    """Build a self-contained query equivalent to the job, including the shared views it needs as CTEs."""
    query = _get_sql_file(job).read_text(encoding="utf-8")
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b{name}\b", query + "".join(ctes)):
            view_sql = (
                files(__package__)
                .joinpath("views", f"{name}.sql")
                .read_text(encoding="utf-8")
            )
            ctes.insert(0, f"{name} AS (\n{view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
