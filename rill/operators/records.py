"""Typed records from delimited, CSV and JSON lines.

Fields are addressed by position.  By default parsing never fails the job: a
missing or invalid field becomes null, and ``rill.operators.quarantine``
lists the lines that do not fit so they can be set aside visibly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rill.functions.parse import csv_fields, field, to_event_time, to_int32, typed_field

PERSON_CSV_SCHEMA = "name string, age int, sex string"
PERSON_JSON_SCHEMA = "name string, age bigint, sex string"
BLANK = r"^\s*$"


def is_blank(col: str = "value") -> Column:
    return F.col(col).rlike(BLANK)


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def parse_delimited(df: DataFrame, fields: list[tuple[str, str]], col: str = "value",
                    sep: str = ",", min_fields: int | None = None,
                    keep: tuple[str, ...] = (), on_error: str = "null") -> DataFrame:
    """Typed columns by position from ``sep``-delimited lines.

    ``fields`` lists ``(name, kind)`` with kind ``text`` (kept as written),
    ``int`` (unsigned 32-bit decimal), ``signed_int`` (optional sign, no
    spaces, as the JVM integer parser reads it), ``padded_int`` (as
    ``signed_int`` after trimming spaces) or ``time`` (``yyyy-MM-dd
    HH:mm:ss`` UTC).  Missing fields are
    null and extra fields are ignored.  With ``min_fields`` shorter lines are
    dropped.

    ``on_error`` decides what a line with a missing or invalid field does:
    ``"null"`` keeps it with nulls, ``"drop"`` skips it and ``"fail"`` stops
    the job with an error naming the line.
    """
    parts = F.split(F.col(col), sep)
    cols = []
    bad = F.size(parts) < len(fields)
    for i, (name, kind) in enumerate(fields):
        raw = field(parts, i)
        if kind == "int":
            value = to_int32(raw)
        elif kind == "signed_int":
            value = to_int32(raw, signed=True)
        elif kind == "padded_int":
            value = to_int32(raw, signed=True, trim=True)
        elif kind == "time":
            value = to_event_time(raw)
        else:
            value = raw
        if kind != "text":
            bad = bad | (raw.isNotNull() & value.isNull())
        cols.append(value.alias(name))
    out = df.select(*keep, *cols, F.size(parts).alias("_n"), bad.alias("_bad"), F.col(col).alias("_line"))
    if min_fields:
        out = out.where(F.col("_n") >= min_fields)
    if on_error == "drop":
        out = out.where(~F.col("_bad"))
    elif on_error == "fail":
        out = out.where(F.when(F.col("_bad"), F.raise_error(
            F.concat(F.lit("malformed line: "), F.col("_line")))).otherwise(F.lit(True)))
    elif on_error != "null":
        raise ValueError(f"on_error must be null, drop or fail, not {on_error!r}")
    return out.drop("_n", "_bad", "_line")


def parse_id_lines(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``id,time,name`` lines into ``id`` (text), ``ts`` and ``name``."""
    return parse_delimited(df, [("id", "text"), ("ts", "time"), ("name", "text")], keep=keep)


def parse_person_lines(df: DataFrame, second: tuple[str, str], keep: tuple[str, ...] = (),
                       time_col: str = "ts") -> DataFrame:
    """``name,<second>,time`` lines with three fields and a valid time.

    ``second`` is ``("sex", "text")`` for sightings or ``("age", "signed_int")``
    for ages.  Shorter lines and lines with a bad time are skipped.
    """
    parsed = parse_delimited(df, [("name", "text"), second, (time_col, "time")],
                             min_fields=3, keep=keep)
    return parsed.where(F.col(time_col).isNotNull())


def parse_csv_records(df: DataFrame, schema: StructType | str, col: str = "value",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Headerless CSV lines typed by position under a declared schema.

    Fields split at commas outside double quotes and lose their quotes;
    blank lines give no row; missing fields are null, extra fields are
    ignored, and a field that does not fit its type is null (see
    ``typed_field``).  Nothing is inferred.
    """
    fields = csv_fields(F.col(col))
    cols = [typed_field(field(fields, i), f.dataType).alias(f.name)
            for i, f in enumerate(_schema(schema).fields)]
    return df.where(~is_blank(col)).select(*keep, *cols)


def parse_csv_people(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Headerless CSV person lines in the declared order ``name, age, sex``.

    ``age`` is a 32-bit integer or null, so a file written as
    ``name, sex, age`` reads with a null age and the age text in ``sex``.
    """
    return parse_csv_records(df, PERSON_CSV_SCHEMA, col, keep)


def json_object_ok(col: str = "value") -> Column:
    """True when the line is exactly one JSON object, white space around it aside."""
    line = F.btrim(F.col(col), F.lit(" \t\r\n"))
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<_: string>>",
                        {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(items) == 1) & items[0].isNotNull() & line.startswith("{") & line.endswith("}"), F.lit(False))


def parse_json_records(df: DataFrame, schema: StructType | str, col: str = "value",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON lines typed under a declared schema, one row per non-blank line.

    Keys match exactly and others are ignored; a value that does not fit its
    field's type is null; a line that is not one JSON object (trailing text
    included) gives a row of nulls.
    """
    struct = _schema(schema)
    parsed = F.from_json(F.col(col), struct)
    return (df.where(~is_blank(col))
              .select(*keep, F.when(json_object_ok(col), parsed).alias("_r"))
              .select(*keep, *[F.col(f"_r.{f.name}").alias(f.name) for f in struct.fields]))


def parse_json_people(df: DataFrame, col: str = "value", keep: tuple[str, ...] = (),
                      schema: str = PERSON_JSON_SCHEMA) -> DataFrame:
    """JSON-lines person records: ``age`` is null unless a JSON integer in 64-bit range."""
    return parse_json_records(df, schema, col, keep)


def filter_records(df: DataFrame, predicate: Column | str, field_name: str,
                   out: str = "value") -> DataFrame:
    """Keep the records that satisfy ``predicate`` and return one field as ``out``.

    Null comparisons are false, so a record with a null field never passes
    and never fails the job.
    """
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(pred).select(F.col(field_name).alias(out))


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Run SQL over ``df`` registered as the temporary view ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


def map_records(df: DataFrame, fn: Callable[[dict], list[dict]],
                schema: StructType | str) -> DataFrame:
    """Apply user logic that returns zero, one or many records per input record.

    ``fn`` takes a record as a dict and returns a list of dicts matching
    ``schema``.  The records travel to Python in Arrow batches, so integers
    and nulls arrive as they are and only the user's own logic runs per row.
    """
    out = _schema(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [made for record in batch.to_pylist() for made in fn(record)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, out)
