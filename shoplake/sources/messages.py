"""Message logs: a broker topic, or Parquet files in the broker's record layout.

Production jobs read a Kafka topic. Where no broker is reachable, the same
record layout (key, value, topic, partition, offset, timestamp,
timestampType) landed as Parquet files stands in; a file stream over it reads
every existing file on the first run, like ``startingOffsets=earliest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.sources import fs


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a glob.

    The file source wants a folder or a glob; a glob that matches exactly one
    file turns a single file into a valid source.
    """
    stripped = path.rstrip("/")
    if fs.exists(spark, stripped) and not fs.is_dir(spark, stripped):
        return stripped[:-1] + "[" + stripped[-1] + "]"
    return stripped


def read_message_stream(spark: SparkSession, path: str | None = None, *,
                        kafka_options: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of messages, from Kafka options or from Parquet files."""
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    if path is None:
        raise ValueError("either a path or kafka_options is needed")
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(spark, path))
