"""Line streams: text files watched in a folder, or a recorded line table.

A line source delivers ``value string``.  A TCP socket is a single-machine,
non-replayable source, so lines are read from files (or a message log):
they are split across executors and can be read again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.sources.tables import read_table


def read_lines(spark: SparkSession, path: str, arrival_time: bool = False,
               stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as ``value``.

    With ``arrival_time`` each line is stamped with ``timestamp``, the time
    its file arrived (the file's modification time).
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(path)
    if arrival_time:
        df = df.select("value", F.col("_metadata.file_modification_time").alias("timestamp"))
    return df


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the Parquet line files in ``folder``, in order of their
    modification times; each file is one micro-batch."""
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def read_recorded_lines(spark: SparkSession, root: str, name: str,
                        stream: bool = False) -> DataFrame:
    """A recorded line table ``(line_id, value, arrival_ts)``."""
    return read_table(spark, root, name, stream=stream)


def stamp_arrival(df: DataFrame, arrival_col: str = "arrival_ts",
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns, the line and its arrival time as ``timestamp``."""
    return df.select(*keep, "value", F.col(arrival_col).alias("timestamp"))
