"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

``sql/NAME.sql`` implements the query NAME and reads views named after the dataset's tables. The
definitions in ``sql/_shared.sql`` are prepended to each statement. Timestamps are returned as
timezone-naive UTC.
"""

from importlib.resources import files


def with_shared_definitions(statement: str) -> str:
    shared_sql = (files(__package__) / "sql" / "_shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def plain_sql() -> dict[str, str]:
    """Return a complete SQL statement for each query that has an exact SQL equivalent."""
    return {
        file.name.removesuffix(".sql"): with_shared_definitions(file.read_text("utf-8"))
        for file in sorted(
            (files(__package__) / "sql").iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
