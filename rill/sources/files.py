"""Person files: headerless CSV and JSON lines watched in a folder.

Files are read as lines and typed by position under the declared schema
(``rill.operators.records``), so no schema is inferred and a malformed file
never fails the stream.  ``key=value`` folders below the root (such as
``year=2019/month=9``) become columns through Spark's partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from rill.operators.records import (
    parse_csv_people,
    parse_csv_records,
    parse_json_people,
    parse_json_records,
)


def _lines(spark: SparkSession, path: str, stream: bool,
           max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def read_csv_stream(spark: SparkSession, path: str, schema: StructType | str,
                    stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV files under ``path`` typed by the declared ``schema``.

    Partition columns found in ``key=value`` folders follow the declared ones.
    """
    lines = _lines(spark, path, stream, max_files_per_trigger)
    extra = tuple(c for c in lines.columns if c != "value")
    parsed = parse_csv_records(lines, schema, keep=extra)
    return parsed.select(*[c for c in parsed.columns if c not in extra], *extra)


def read_json_stream(spark: SparkSession, path: str, schema: StructType | str,
                     stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines files under ``path`` typed by the declared ``schema``."""
    lines = _lines(spark, path, stream, max_files_per_trigger)
    extra = tuple(c for c in lines.columns if c != "value")
    parsed = parse_json_records(lines, schema, keep=extra)
    return parsed.select(*[c for c in parsed.columns if c not in extra], *extra)


def read_csv_people(spark: SparkSession, path: str, stream: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows ``name string, age int, sex string`` (plus any partition columns)."""
    lines = _lines(spark, path, stream, max_files_per_trigger)
    extra = tuple(c for c in lines.columns if c != "value")
    return parse_csv_people(lines, keep=extra).select("name", "age", "sex", *extra)


def read_json_people(spark: SparkSession, path: str, stream: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows ``name string, age bigint, sex string`` from JSON-lines files."""
    lines = _lines(spark, path, stream, max_files_per_trigger)
    return parse_json_people(lines)


def with_source_file(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Add the path of the file each row came from."""
    return df.withColumn(name, F.col("_metadata.file_path"))
