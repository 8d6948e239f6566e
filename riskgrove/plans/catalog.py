"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _query_packages() -> list[Traversable]:
    """List the query subpackages using ``importlib.resources``, which also works in a zipped package."""
    folders = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    return sorted(
        (folder for folder in folders if (folder / "queries.py").is_file()),
        key=lambda folder: folder.name,
    )


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for package in _query_packages():
        module = import_module(f"{__package__}.{package.name}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def _sql_files() -> dict[str, Traversable]:
    files = (file for package in _query_packages() for file in package.iterdir())
    return {
        file.name.removesuffix(".sql"): file
        for file in files
        if file.name.endswith(".sql")
    }


def list_sql_queries() -> list[str]:
    """Return the names of queries that have a reference SQL file."""
    files = _sql_files()
    return [name for name in all_queries() if name in files]


def build_sql_statement(name: str) -> str:
    """Build a query's reference SQL as a single DuckDB statement.

    Dependencies listed in a file's ``-- uses:`` line are prepended as common table expressions. A
    name like ``profiles_of_feed`` resolves to the template ``profiles_of.sql`` with ``feed`` as its ``$input``.
    """
    files, ctes = _sql_files(), {}

    def add_cte(cte_name: str) -> None:
        template, _, source = cte_name.partition("_of_")
        text = (
            files[f"{template}_of" if source else cte_name]
            .read_text(encoding="utf-8")
            .replace("$input", source)
        )
        for dependency in re.findall(
            r"\w+", " ".join([source, *_USES_PATTERN.findall(text)])
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{text})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
