"""Reading the raw inputs.

The jobs' raw inputs are line-oriented files.  As tables they carry a line
number: ``(line_no bigint, line string)`` for the headline and page dumps,
17 string columns for the hourly rental CSV, and small probe tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Column names of the hourly rental file, in file order.
RENTAL_COLUMNS = (
    "instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday",
    "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
    "casual", "registered", "cnt",
)

RENTAL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RENTAL_COLUMNS])

PROBE_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of headerless text files: ``(line_no, line)``.

    ``line_no`` counts from 0 through the files in the order of their paths, so
    it doesn't depend on how Spark splits them: the lines of each file block
    are counted first, which takes a scan of its own, and a line's number is
    the count of all blocks before its own plus its place there.  Only a
    line feed ends a line.  Lines are never split on tabs here; parsing is left
    to the operators.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file", "block", (before - F.col("first_id")).alias("shift"))  # one row for each block
    return lines.join(starts, ["file", "block"]).select((F.col("id") + F.col("shift")).alias("line_no"), "line")


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text file, one line per row."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` that appear in ``folder``.

    The table is a file or a folder ``<name>.parquet``, files or folders
    ``<name>-<part>.parquet``, or any of these together.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
