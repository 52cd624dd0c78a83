"""Reference SQL definitions of the job outputs.

Each job has a `sql/<name>.sql` file next to it that defines its result in DuckDB SQL, written for
brevity rather than performance. The tests compare the Spark jobs against these queries. A query
can select from others by declaring them as dependencies in a `-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files(*more_folders: Path) -> dict[str, Path]:
    folders = (PACKAGE_FOLDER, *more_folders)
    return {file.stem: file for folder in folders for file in folder.rglob("*.sql")}


def list_definition_names(*more_folders: Path) -> set[str]:
    return set(_find_sql_files(*more_folders))


def load_sql_definition(name: str, *more_folders: Path) -> str:
    """Return the query `name` as self-contained SQL, with its dependencies prepended as CTEs."""
    files = _find_sql_files(*more_folders)
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        if query_name in statements:
            return
        sql = files[query_name].read_text(encoding="utf-8")
        for dependencies in USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in dependencies.split(","):
                add_with_dependencies(dependency.strip())
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
