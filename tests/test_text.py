from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rill.functions.text import NON_WORD, SPACE, decode_utf8, encode_value, reverse_token, split_tokens
from tests.jvm_split import nonword_split, space_split

CASES = [
    ("a b ", ["a", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    ("a,b.", ["a,b."], ["a", "b"]),
    ("café x", ["café", "x"], ["caf", "x"]),
    ("", [""], [""]),
    (" ", [], []),
    ("\ttab x", ["\ttab", "x"], ["", "tab", "x"]),
    ("emoji 😀 end", ["emoji", "😀", "end"], ["emoji", "end"]),
    ("-5 1.5", ["-5", "1.5"], ["", "5", "1", "5"]),
    ("...", ["..."], []),
]


def split_both(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", split_tokens("v", SPACE).alias("s"),
                     split_tokens("v", NON_WORD).alias("n")).collect()
    return {r.v: (r.s, r.n) for r in rows}


def test_split_table(spark):
    got = split_both(spark, [c[0] for c in CASES])
    for text, space, nonword in CASES:
        assert got[text] == (space, nonword), text


def test_split_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(split_tokens("v").alias("s")).first().s is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab,._\tçé中😀-1", max_size=12), min_size=1, max_size=30))
def test_split_matches_jvm_rule(spark, texts):
    got = split_both(spark, texts)
    for text in texts:
        assert got[text] == (space_split(text), nonword_split(text)), repr(text)


def test_decode_replaces_invalid_bytes(spark):
    payloads = [b"plain", b"a\xffb", b"\xe2\x82", b"\xf0\x9f\x98\x80\xed\xa0\x80", b"", None]
    df = spark.createDataFrame([(p,) for p in payloads], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    want = [None if p is None else p.decode("utf-8", "replace") for p in payloads]
    assert got == want


def test_encode_and_reverse(spark):
    df = spark.createDataFrame([("ab1", 3)], "w string, c bigint")
    r = df.select(encode_value("w", "c").alias("m"), reverse_token("w").alias("r")).first()
    assert (r.m, r.r) == ("ab1,3", "1ba")


def test_long_delimiter_runs_and_many_csv_fields_stay_cheap(spark):
    from rill.functions.parse import csv_fields
    rows = spark.createDataFrame([("a b" + "\u6f22" * 200_000, "x" + " " * 200_000, ",".join(['"q,""r"""'] * 50_000))], "w string, s string, c string")
    found = rows.select(split_tokens("w", NON_WORD).alias("w"), split_tokens("s").alias("s"), F.size(csv_fields("c")).alias("n"),
                        csv_fields("c")[49_999].alias("last")).first()
    assert (found.w, found.s, found.n, found.last) == (["a", "b"], ["x"], 50_000, 'q,"r"')


def test_a_quote_inside_a_field_does_not_join_fields(spark):
    from rill.functions.parse import csv_fields
    assert spark.range(1).select(csv_fields(F.lit('a,b"c,30')).alias("f")).first().f == ["a", 'b"c', "30"]
