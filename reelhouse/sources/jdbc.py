"""Exporting stored tables to a relational database for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per JDBC batch insert and connections per table; each partition writes over its own connection.
BATCH_SIZE = 10_000
MAX_CONNECTIONS = 16


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite",
              properties: dict[str, str] | None = None, connections: int = MAX_CONNECTIONS) -> None:
    """Write ``df`` into ``table`` of the database at ``url``.

    The rows are dealt out to ``connections`` partitions, so a large table does not
    open thousands of database connections at once.  The work before the write keeps all its tasks.
    """
    props = {"batchsize": str(BATCH_SIZE)}
    props.update(properties or {})
    df.repartition(connections).write.jdbc(url=url, table=table, mode=mode, properties=props)


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                  mode: str = "overwrite") -> list[str]:
    """Write every table of a warehouse to the database; returns the table names written."""
    for name, df in tables.items():
        jdbc_sink(df, url, name, mode=mode, properties=properties)
    return list(tables)
