"""Recorded input tables stored as Parquet, read as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def static_table(spark: SparkSession, rows_or_path, schema=None) -> DataFrame:
    """The bounded side of an enrichment join: rows in memory or a Parquet path."""
    if isinstance(rows_or_path, str):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(rows_or_path)
    return spark.createDataFrame(rows_or_path, schema)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` (``<root>/<name>.parquet``, file or folder).

    As a stream the table is a replayable file source: a single Parquet file is
    watched through its folder with a file-name filter, a folder directly.
    Column pruning and filters reach the Parquet scan either way.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    if not stream:
        return batch
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
