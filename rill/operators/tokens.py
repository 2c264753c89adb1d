"""Turning lines into token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.parse import field, to_event_time, to_int32
from rill.functions.text import NON_WORD, SPACE, split_tokens


def tokenize(df: DataFrame, col: str = "value", sep: str = SPACE, out: str = "word",
             pos: str | None = None, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``col``, split at ``sep`` (see ``split_tokens``).

    ``pos`` names an optional 0-based position column; ``keep`` lists input
    columns carried to every token row (for example an event time).  Runs as
    a generator inside whole-stage code generation, so it streams.
    """
    tokens = split_tokens(F.col(col), sep)
    cols = [F.col(c) for c in keep]
    if pos:
        return df.select(*cols, F.posexplode(tokens).alias(pos, out)) \
                 .select(*keep, F.col(pos).cast("int").alias(pos), out)
    return df.select(*cols, F.explode(tokens).alias(out))


def space_tokens(df: DataFrame, col: str = "value", out: str = "token") -> DataFrame:
    """``line_id, pos, token`` for tokens split at single spaces."""
    return tokenize(df, col, SPACE, out=out, pos="pos", keep=["line_id"])


def nonword_tokens(df: DataFrame, col: str = "value", out: str = "token") -> DataFrame:
    """``line_id, pos, token`` for tokens split at runs of non-word characters."""
    return tokenize(df, col, NON_WORD, out=out, pos="pos", keep=["line_id"])


def parse_timed_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Split ``time,words`` lines: adds ``ts`` (event time) and ``words``.

    ``ts`` is null when the text before the first comma is not an exact
    ``yyyy-MM-dd HH:mm:ss`` time or the line has no comma; ``words`` is the
    text between the first and an optional second comma.
    """
    parts = F.split(F.col(col), ",", 3)
    return (df.withColumn("ts", F.when(F.size(parts) >= 2, to_event_time(field(parts, 0))))
              .withColumn("words", field(parts, 1)))


def timed_tokens(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ("line_id",),
                 pos: str | None = "pos", out: str = "word") -> DataFrame:
    """One row per word of valid ``time,words`` lines, carrying the event time ``ts``.

    Lines whose time does not parse are skipped (see ``bad_timed_lines``).
    """
    lines = parse_timed_lines(df, col).where(F.col("ts").isNotNull())
    return tokenize(lines, "words", SPACE, out=out, pos=pos, keep=[*keep, "ts"])


def int_tokens(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ("line_id",),
               pos: str | None = "pos") -> DataFrame:
    """Tokens split at non-word characters, each with ``value`` as a 32-bit int.

    ``value`` is null for a token that is not an unsigned decimal integer in
    range; ``-5`` gives the tokens ``''`` and ``5`` and ``1.5`` gives 1 and 5.
    """
    tokens = tokenize(df, col, NON_WORD, out="token", pos=pos, keep=list(keep))
    return tokens.withColumn("value", to_int32(F.col("token")))
