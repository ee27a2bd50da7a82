"""Reference SQL definitions of the job outputs, written for DuckDB.

They are stored in each job package's ``sql`` directory, one file per result. A query reads the input tables by name,
plus the dependencies listed on its ``-- uses:`` line. The tests compare the query results with the Spark jobs' output.
"""

from importlib.resources import files

_JOB_PACKAGES = ("labourtide.jobs", "labourtide.streaming")
_DEPENDENCY_PREFIX = "-- uses:"


def _load_sql_statements() -> dict[str, str]:
    paths = (
        path for package in _JOB_PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def list_sql_definitions() -> list[str]:
    """Return the names that ``build_sql_query`` accepts, including intermediate results."""
    return sorted(_load_sql_statements())


def build_sql_query(name: str) -> str:
    """Build a self-contained query for a result, with all its dependencies as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in statements[cte_name].splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{statements[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
