"""Text expressions: splitting lines into tokens, decoding and encoding payloads.

Splitting follows the JVM ``String.split`` convention that line-oriented
stream jobs have always relied on: leading and interior empty tokens are
kept, a trailing run of delimiters is dropped, an empty line gives one empty
token and a non-empty line made only of delimiters gives no token at all.
Spark's own ``split`` keeps trailing empty strings, so the trailing run is
stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns (Java regular expressions).
SPACE = " "                     # one space: runs of spaces give empty tokens
NON_WORD = "[^A-Za-z0-9_]+"     # a run of characters other than ASCII word characters


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str, sep: str = SPACE) -> Column:
    """Array of tokens of ``text`` split at the regular expression ``sep``: a character
    or class, with ``+`` if runs of it count as one delimiter.

    A null text gives null (and so no tokens once exploded).
    """
    text = _col(text)
    # The trailing run is tried only from its first delimiter, so long runs stay cheap.
    one = sep.removesuffix("+")
    stripped = F.regexp_replace(text, F.lit(f"(?<!{one})(?:{one})++\\z"), F.lit(""))
    return (F.when(text.isNull(), F.lit(None))
             .when((stripped == "") & (text != ""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, sep)))


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def reverse_token(token: Column | str) -> Column:
    """The token with its characters in reverse order."""
    return F.reverse(_col(token))


def encode_value(*cols: Column | str, sep: str = ",") -> Column:
    """A message text joining the columns with ``sep``, such as ``word,count``."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])
