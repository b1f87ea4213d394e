"""Register stored tables in the Spark catalog so that dashboards can query them with SQL.

They are registered as external tables over the active folders, so updates are metadata-only.
"""

from postpulse.sources.table import NULL_DAY, WRITE_COLUMN, Table


def quote_identifier(*parts: str) -> str:
    """Quote a single-part or multipart SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ensure_catalog_table(
    table: Table, namespace: str, name: str, location: str
) -> str:
    """Create the namespace and external table if missing, and return the quoted table name."""
    spark = table.spark
    full_name = quote_identifier(namespace, name)
    db_path = table.path.rpartition("/")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_quote_literal(db_path)}"
    )

    columns = {column.name: column.dataType.simpleString() for column in table.schema}
    partition_clause = ""
    if table.day_column:
        columns[WRITE_COLUMN] = "string"
        partition_clause = (
            f"PARTITIONED BY ({WRITE_COLUMN}, {quote_identifier(table.day_column)})"
        )

    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} exists and holds data of its own; use another namespace"
            )
        if dict(spark.table(full_name).dtypes) == columns:
            return full_name
        spark.sql(f"DROP TABLE {full_name}")
    column_ddl = ", ".join(
        f"{quote_identifier(col)} {dtype}" for col, dtype in columns.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({column_ddl}) USING {table.file_format} "
        f"{partition_clause} LOCATION {_quote_literal(location)}"
    )
    return full_name


def register_unpartitioned_table(table: Table, namespace: str, name: str) -> None:
    """Register a full-refresh table, setting its location to its single active folder."""
    (folder,) = table.folders()
    location = table.folder_path(folder)
    full_name = _ensure_catalog_table(table, namespace, name, location)
    table.spark.sql(f"ALTER TABLE {full_name} SET LOCATION {_quote_literal(location)}")


def register_partitioned_table(table: Table, namespace: str, name: str) -> None:
    """Register a date-partitioned table and sync its catalog partitions with its active folders."""
    spark = table.spark
    full_name = _ensure_catalog_table(table, namespace, name, table.path)

    def format_partition_spec(write_id: str, day: str | None) -> str:
        value = "NULL" if day in (None, "null", NULL_DAY) else _quote_literal(day)
        return f"PARTITION ({WRITE_COLUMN} = {_quote_literal(write_id)}, {table.day_column} = {value})"

    registered = {
        format_partition_spec(
            *(segment.partition("=")[2] for segment in partition.split("/"))
        )
        for (partition,) in spark.sql(f"SHOW PARTITIONS {full_name}").collect()
    }
    active = {
        format_partition_spec(f.write_id, f.day): table.folder_path(f)
        for f in table.folders()
    }
    if to_add := active.keys() - registered:
        add_clauses = " ".join(
            f"{spec} LOCATION {_quote_literal(active[spec])}" for spec in to_add
        )
        spark.sql(f"ALTER TABLE {full_name} ADD IF NOT EXISTS {add_clauses}")
    # Drop stale partitions last so that readers never miss a day while it is being replaced.
    if to_drop := registered - active.keys():
        spark.sql(f"ALTER TABLE {full_name} DROP IF EXISTS {', '.join(to_drop)}")
