"""Replacing the rows of a relational database table from a DataFrame.

Spark's JDBC writer inserts from every partition in parallel, but an overwrite
with ``truncate`` empties the target before inserting, so a failed insert
leaves it empty. Here the rows go first to a staging table (parallel, batched,
over the connection options given, e.g. ``ssl=true``); only when that write has
fully succeeded is the target's content replaced by the staging rows inside one
database transaction, so readers see either the old rows or all new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_bulk_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    staging_table: str | None = None,
    batch_size: int = 10000,
    partitions: int = 8,
) -> int:
    """Atomically replace the rows of existing table ``table`` with ``df``; returns rows loaded."""
    staging = staging_table or f"{table}__staging"
    rows = df.count()
    (
        df.coalesce(partitions)
        .write.option("batchsize", batch_size)
        .option("numPartitions", partitions)
        .jdbc(url, staging, mode="overwrite", properties=properties)
    )
    _swap(df.sparkSession, url, table, staging, df.columns, properties)
    return rows


def _swap(spark, url: str, table: str, staging: str, columns: list[str], properties: dict[str, str]) -> None:
    """Replace the target's rows with the staging rows in one transaction, then drop staging."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table}")
            names = ", ".join(columns)
            # Columns by name, so the target's column order does not matter.
            stmt.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        conn.setAutoCommit(True)
        drop = conn.createStatement()
        try:
            drop.executeUpdate(f"DROP TABLE {staging}")
        finally:
            drop.close()
    finally:
        conn.close()
