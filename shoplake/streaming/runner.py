"""Starting streaming queries and writing micro-batches exactly once.

``start`` runs a query either until stopped (a processing-time trigger) or as
a bounded run that drains all available input (``availableNow``). Progress
lives in the checkpoint folder, so a restart resumes where the last committed
micro-batch ended.

Spark's file sink is exactly-once by itself. Jobs that write several tables
from one stream use ``foreachBatch`` with ``write_batch_once``: each batch
goes to its own ``batch_id=N`` folder, and a batch that is already committed
(Spark's ``_SUCCESS`` marker) is skipped when it is replayed after a failure,
so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources import fs


def start(df: DataFrame, *, checkpoint: str, path: str | None = None, fmt: str = "parquet",
          output_mode: str = "append", partition_by: list[str] | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, processing_time: str = "10 seconds",
          query_name: str | None = None) -> StreamingQuery:
    """Start a streaming query into a sink folder, a named sink or ``foreach_batch``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path) if path is not None else writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish; re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all batches of a table so far, those without rows included."""
    names = fs.child_names(spark, path)
    return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]


def _attempts(spark: SparkSession, folder: str) -> tuple[int, list[str]]:
    """How many attempts at a batch there are, and the folder of the committed one, if any."""
    names = [n for n in fs.child_names(spark, folder) if n.startswith("attempt=")]
    done = [f"{folder}/{n}" for n in names if fs.exists(spark, f"{folder}/{n}/_SUCCESS")]
    return len(names), done[:1]


def write_batch_once(df: DataFrame, path: str, batch_id: int, *, fmt: str = "parquet",
                     partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch's rows unless that batch was committed before.

    Returns False when the batch was already committed (a replay). What a
    failed attempt has left is neither read nor removed: each attempt has a
    folder of its own.
    """
    spark: SparkSession = df.sparkSession
    target = batch_folder(path, batch_id)
    number, done = _attempts(spark, target)
    if done:
        return False
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # a few files for each date, more for a large one
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{target}/attempt={number}")
    return True


def read_batches(spark: SparkSession, path: str, schema=None, *, fmt: str = "parquet") -> DataFrame:
    """All rows of the batches committed by ``write_batch_once`` below ``path``.

    Adds the batch_id. A ``schema`` is needed where no batch may have rows.
    """
    path = path.rstrip("/")
    folders = [folder for name in fs.child_names(spark, path) if name.startswith("batch_id=")
               for folder in _attempts(spark, f"{path}/{name}")[1]]
    if schema is not None and not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folders).drop("attempt")
