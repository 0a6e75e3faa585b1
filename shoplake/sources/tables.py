"""Named Parquet tables in a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.session import fresh_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema, no inference."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def written(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it as read from there.

    This computes an expensive step once, cuts its lineage, and survives lost
    executors, since all of them share the folder. Without a ``path`` the
    table gets a new folder.
    """
    path = path or fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
