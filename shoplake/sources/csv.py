"""CSV files: reading with declared or inferred schemas, and headed export.

Quotes inside quoted fields are escaped by doubling them (RFC 4180) on read
and on write, so titles such as ``"Bag 20"", black"`` stay one field. Spark's
default escape (a backslash) would shift such rows; ``escape`` overrides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shoplake.operators.joins import broadcast_if_small

CSV_DEFAULTS = {"header": "true", "quote": '"', "escape": '"'}


def read_csv_infer(spark: SparkSession, path: str, escape: str = '"',
                   multi_line: bool = False) -> DataFrame:
    """Headed CSV with types inferred by an extra pass over the file."""
    reader = spark.read.options(**{**CSV_DEFAULTS, "escape": escape}).option("inferSchema", "true")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


# Read-side stand-in for a quoted empty field, mapped back to "" after reading
# (Spark would otherwise read both an empty field and "" as null).
_EMPTY_MARK = "\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, *,
                   escape: str = '"', na_tokens: bool = False,
                   multi_line: bool = False) -> DataFrame:
    """Headed CSV read with ``schema``.

    An unquoted empty field is null and a quoted one (``""``) an empty
    string, as ``write_csv`` writes them. ``na_tokens`` turns the token
    ``NA`` into null too. ``multi_line`` lets quoted fields span lines; it
    makes each file a single split, so it is opt-in. A missing file fails.
    """
    reader = (spark.read.schema(schema).options(**{**CSV_DEFAULTS, "escape": escape})
              .option("emptyValue", _EMPTY_MARK))
    if na_tokens:
        reader = reader.option("nullValue", "NA")
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.csv(path)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            empty = F.lit("")
            if na_tokens:
                empty = F.lit(None).cast("string")
            c = F.when(c == _EMPTY_MARK, empty).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, line_no, line) for every line of text files, numbered from 0 in each file.

    Large files are read in splits by many tasks: lines are counted for each
    split, and a line's number is its place there after the lines of earlier
    splits. Lines end at line feeds only. A missing file fails.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(broadcast_if_small(splits), ["file", "split"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first")).alias("line_no"), "line")


def write_csv(df: DataFrame, path: str, *, escape: str = '"', mode: str = "errorifexists") -> None:
    """Write headed CSV parts into folder ``path``, keeping blanks and line breaks."""
    (df.write.mode(mode)
       .options(**{**CSV_DEFAULTS, "escape": escape})
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
