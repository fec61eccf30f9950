"""Job registry and loader for the equivalent SQL that many jobs provide."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGE_DIR = Path(__file__).parent
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for subpackage in ("plans", "streaming"):
        package = importlib.import_module(f"{__package__}.{subpackage}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def load_equivalent_sql(name: str) -> str:
    """Build a DuckDB query over the input tables that returns the same rows as job ``name``.

    Each SQL file declares its dependencies in a ``-- uses:`` line. They are included before it
    as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
