"""Reference definitions of the queries in plain DuckDB SQL, written for clarity rather than speed.

Each ``sql/<name>.sql`` file holds one query. A first line of the form ``-- uses: a, b`` declares
its dependencies: the other definitions that it reads as tables.
"""

from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"
USES_DIRECTIVE = "-- uses:"


def load_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(USES_DIRECTIVE):
            for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_definition(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()
