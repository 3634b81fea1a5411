"""File round trips: Parquet tables, CSV exports with a declared schema, JSON documents.

Writes go to folders (one file per task), never through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet folder, replacing an earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with a header row; NULLs become empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder with a header; with ``schema`` the types are declared, otherwise
    inferred (inference scans the data, so declare the schema for large inputs)."""
    reader = spark.read.option("header", True).option("nullValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def schema_ddl(df: DataFrame) -> str:
    """The DataFrame's schema as a DDL string, for reading its files back."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines (one document per row)."""
    df.write.mode("overwrite").json(path)
    return path
