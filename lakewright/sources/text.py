"""Delimited text and JSON-array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every line as a row of text columns ``_c0..``; a header line is just another row.

    Quoted fields are unquoted (doubled quotes inside become one), spaces
    inside fields are kept and empty unquoted fields read as NULL.
    """
    return (
        spark.read.option("header", False)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header line and types inferred from the values.

    Inference reads the data once more; production jobs should pass a schema.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def external_text_table(spark: SparkSession, name: str, schema: str, path: str) -> DataFrame:
    """Declare, if not yet declared, a typed catalog table over existing CSV files with a header.

    The files stay where they are; declaring again changes nothing.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv "
        f"OPTIONS (header 'true', quote '\"', escape '\"', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false') LOCATION '{path}'"
    )
    return spark.table(name)


# With these, every text comes back as it was: white space, quotes, line ends, and empty text apart from NULL.
_EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_partitioned_write(df: DataFrame, path: str, by: str, spread_by: list[str] | None = None) -> None:
    """Write a CSV dataset split into one folder per value of the text column ``by``, each file with a header.

    ``path`` must be new: a refresh writes a new folder and readers switch to
    it, so the previous export is never half-replaced.  Rows are
    range-partitioned by ``by`` and then ``spread_by`` (default: the other
    columns), so a large group is written by several tasks.  Folders can't be
    named by an empty text, so that one, and texts that begin with a quote,
    are put in quotes there; ``csv_partitioned_read`` takes them off.
    """
    spread = spread_by if spread_by is not None else [c for c in df.columns if c != by]
    quoted = (F.col(by) == "") | F.col(by).startswith('"')
    named = df.withColumn(by, F.when(quoted, F.concat(F.lit('"'), by, F.lit('"'))).otherwise(F.col(by)))
    named.repartitionByRange(by, *spread).write.partitionBy(by).options(**_EXACT_CSV).csv(path)


def csv_partitioned_read(spark: SparkSession, path: str, schema: str, by: str) -> DataFrame:
    """Read what ``csv_partitioned_write`` wrote; ``schema`` names all columns, ``by`` included."""
    # An empty field is NULL and "" an empty text, as long as no text equals the mark that stands for NULL meanwhile.
    rows = spark.read.schema(schema).options(multiLine=True, nullValue="\0", **_EXACT_CSV).csv(path)
    return rows.withColumn(by, F.when(F.col(by).startswith('"'), F.expr(f"substring(`{by}`, 2, length(`{by}`) - 2)")).otherwise(F.col(by)))


def json_array_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read files that each hold one JSON array of records, one row per element.

    Each file is parsed whole by one task, so files are read in parallel with
    each other; keep files to a size one task can hold.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .json(path)
    )
