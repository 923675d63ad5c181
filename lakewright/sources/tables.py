"""Parquet tables: scans, appends, full refreshes and time-partitioned lakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def parquet_append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet folder at ``path``; a second call adds the rows again."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace catalog table ``name`` in full with ``df``, stored at ``location``.

    Each refresh should get its own ``location``: the new files are written
    first, and the catalog then points to them, so a refresh that fails leaves
    the previous table as it was.  Returns the table as the catalog now serves it.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(location)
    new = spark.read.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == new.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def time_partitioned_write(df: DataFrame, path: str, day_col: str, mode: str = "errorifexists",
                           spread_by: list[str] | None = None) -> None:
    """Write ``df`` split into one folder per value of ``day_col``.

    Readers that filter on ``day_col`` then touch only those folders.  Rows
    are range-partitioned by day and then by ``spread_by`` (default: all other
    columns), so each task writes few day folders and a busy day is split over
    several tasks instead of landing in one.
    """
    spread = spread_by if spread_by is not None else [c for c in df.columns if c != day_col]
    (
        df.repartitionByRange(day_col, *spread)
        .write.mode(mode)
        .partitionBy(day_col)
        .parquet(path)
    )


def read_day_range(spark: SparkSession, path: str, day_col: str, start=None, end=None) -> DataFrame:
    """Read a day-partitioned lake, restricted to ``start <= day <= end`` when given."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.filter(F.col(day_col) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(day_col) <= F.lit(end))
    return df


def append_table(df: DataFrame, name: str, location: str) -> None:
    """Append ``df`` to catalog table ``name``, creating it at ``location`` on first use.

    Rows are matched to the table's columns by name.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.select(*spark.table(name).columns).write.insertInto(name)
    else:
        df.write.mode("append").format("parquet").option("path", location).saveAsTable(name)
