"""Look up jobs by name and load their equivalent SQL queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_GROUPS = (
    "reports",
    "requests",
    "loading",
    "refresh",
    "dashboard",
    "workload",
    "audit",
    "relations",
    "live",
    "learning",
)


def get_group_jobs(group: str) -> dict[str, Job]:
    """Return the public functions defined in a group's `jobs` module, keyed by name."""
    module = import_module(f"hourloom.plans.{group}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all groups, keyed by name."""
    return {
        name: job for group in JOB_GROUPS for name, job in get_group_jobs(group).items()
    }


def with_shared_views(statement: str) -> str:
    """Prepend the view definitions in `shared_views.sql` to a DuckDB statement."""
    views = (
        files("hourloom.plans").joinpath("shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{views}\nSELECT * FROM (\n{statement}\n)"


def get_job_sql(job: Job) -> str | None:
    """Return DuckDB SQL that computes a job's default result from the stored tables, or None if it has no SQL form."""
    sql_file = files(job.__module__.rpartition(".")[0]).joinpath(f"{job.__name__}.sql")
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
