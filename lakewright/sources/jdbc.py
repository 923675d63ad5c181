"""Database tables over JDBC: batched appends and partitioned scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _string_columns(df: DataFrame, length: int) -> str:
    return ", ".join(f"{f.name} VARCHAR({length})" for f in df.schema.fields if isinstance(f.dataType, T.StringType))


def jdbc_append(df: DataFrame, url: str, table: str, *, driver: str | None = None, batch_size: int = 10_000,
                string_length: int | None = None, properties: dict | None = None) -> None:
    """Append ``df`` to a database table, inserting in batches from every partition.

    Each partition commits on its own, so a failed job can leave some
    partitions' rows behind; load into a staging table when that matters.
    ``string_length`` declares string columns as ``VARCHAR(n)`` when the table
    is created (some databases otherwise use large-object columns).
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if driver:
        props["driver"] = driver
    writer = df.write.mode("append")
    if string_length:
        cols = _string_columns(df, string_length)
        if cols:
            writer = writer.option("createTableColumnTypes", cols)
    writer.jdbc(url, table, properties=props)


def jdbc_scan(spark: SparkSession, url: str, table: str, *, driver: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a database table, split into ``num_partitions`` range reads on a numeric column when given."""
    props = dict(properties or {})
    if driver:
        props["driver"] = driver
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
