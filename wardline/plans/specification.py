"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity rather than scale and are independent of the Spark code, so
tests can compare the two. A file may begin with `-- uses: a, b` to include other files as CTEs.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PREFIX = "-- uses:"


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load each SQL file's statement, keyed by file stem, with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sorted(sql_dir.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        header = sql_by_name[name].partition("\n")[0]
        dependencies = (
            header.removeprefix(_USES_PREFIX).split(",")
            if header.startswith(_USES_PREFIX)
            else []
        )
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in resolve_dependencies(dependency.strip())
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
