"""End-to-end jobs over a database snapshot. Each takes `(spark, folder)` and returns its result or report.

Jobs that write also take `root`, the path of their store or output. Without it they write to a temporary
directory under `spark.checkpoint.dir`, making it a dry run with no persistent output.

Jobs that can be expressed in plain SQL have a reference query next to them in `<job>.sql`. It documents the
expected result without any scaling optimisations, and the tests compare the job's output against it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is any public function defined in a module of one of the subpackages."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        if module_info.name.rpartition(".")[0] != __name__:
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs


def get_job_sql(job: Job) -> str | None:
    """Return the reference SQL for `job`, written against views of the snapshot's tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
