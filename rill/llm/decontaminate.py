"""Find benchmark passages in documents with a positional inverted index.

A benchmark item is searched by its windows of consecutive words.  The index counts how often
each benchmark term occurs in the documents, and every window is looked up by its rarest
terms: the postings (document, position) of the rarest term, shifted by the term's place in
the window, say where the window would begin, and they are intersected with the next rarest
term at its own place.  What remains is compared word by word for an exact phrase match; a
window whose two rarest terms only stand near their places is a proximity match.

Windows are looked up in blocks of bounded size, each of which goes to all tasks, so documents
are never shuffled by their words.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
SLACK = 3
BLOCK_ROWS = 500_000
_SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"


def _raw_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _SEPARATORS), "")


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return _raw_words(F.translate(text.cast("string"), ascii_uppercase, ascii_lowercase))


def _blocks(df: DataFrame) -> list[DataFrame]:
    """A written table in blocks of about BLOCK_ROWS rows at most, each marked for broadcast."""
    df = df.checkpoint()
    number = -(-df.count() // BLOCK_ROWS)
    if number <= 1:
        return [F.broadcast(df)]
    place = F.pmod(F.xxhash64(*df.columns), F.lit(number))
    return [F.broadcast(df.where(place == i)) for i in range(number)]


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items' words (``phrase``) with the ``items`` that hold them."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    split = split.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window)))
    starts = split.select("item_id", "words", "n", F.explode(F.expr("sequence(0, size(words) - n)")).alias("at"))
    return (starts.select("item_id", F.expr("slice(words, at + 1, n)").alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def benchmark_matches(documents: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Benchmark words in each document.

    Returns ``doc_id, n_words, n_hit`` (words inside exact matches), ``items`` (item ids as
    strings, with an exact match) and ``near_items`` (with a proximity match at least), both
    sorted and without repeats, and ``row_key``, a hash of id and text.  Items of fewer words
    than ``window`` are one window; items without words match nothing, and null item ids are
    not listed.  One row comes back per input row, repeated ids and rows included; null texts
    have no words.  Other columns are ignored.
    """
    key = F.xxhash64("doc_id", "text")
    phrases = item_windows(items, window).checkpoint()
    terms = phrases.select(F.posexplode("phrase").alias("place", "term"), "phrase")
    tokens = documents.select(F.explode(words(F.col("text"))).alias("term"))
    known = [tokens.join(block, "term", "left_semi") for block in _blocks(terms.select("term").distinct())]
    frequency = reduce(DataFrame.union, known).groupBy("term").count()
    rarest = F.array_sort(F.collect_list(F.struct("count", "place", "term")))
    queries = (
        terms.join(frequency, "term").groupBy("phrase").agg(rarest.alias("by_count"), F.count("*").alias("found"))
        .where(F.col("found") >= F.least(F.size("phrase"), F.lit(2)))
        .join(phrases, "phrase")
        .select("phrase", "items", F.col("by_count")[0].alias("first"), F.element_at("by_count", -1).alias("last"),
                F.when(F.size("by_count") > 1, F.col("by_count")[1]).otherwise(F.col("by_count")[0]).alias("second"))
        .select("phrase", "items", F.col("first.term").alias("term"), F.col("first.place").alias("place"),
                F.col("second.term").alias("next_term"), F.col("second.place").alias("next_place"))
    )

    indexed = documents.select(key.alias("row_key"), words(F.col("text")).alias("words"))
    indexed = indexed.select("row_key", "words", F.posexplode("words").alias("position", "term"))
    postings = reduce(DataFrame.union, [indexed.join(block, "term") for block in _blocks(queries)])
    start = F.col("position") - F.col("place")
    expected = start + F.col("next_place")
    first = F.greatest(expected - slack, F.lit(0))
    near = F.array_contains(F.slice("words", first + 1, F.greatest(expected + slack + 1 - first, F.lit(0))), F.col("next_term"))
    exact = (start >= 0) & (F.get("words", expected) == F.col("next_term")) & (
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    matches = postings.where(near).select(
        "row_key", "items", F.when(exact, F.struct(start.alias("start"), (start + F.size("phrase")).alias("end"))).alias("span"))
    found = matches.groupBy("row_key").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items")))))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("near_items"),
    )
    covered = F.expr("""aggregate(spans, named_struct('upto', 0, 'n', 0L), (a, s) -> named_struct(
        'upto', greatest(a.upto, s.end), 'n', a.n + greatest(0, s.end - greatest(s.start, a.upto))), a -> a.n)""")
    none = F.array().cast("array<string>")
    counted = documents.select("doc_id", key.alias("row_key"), F.size(_raw_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found.withColumn("n_hit", covered), "row_key", "left").select(
        "doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def without_benchmark(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no exact benchmark window, with all their columns."""
    hit = benchmark_matches(documents, items).where("n_hit > 0").select(F.col("row_key").alias("_hit_key")).distinct()
    hit = hit.checkpoint()
    few = hit.count() <= BLOCK_ROWS  # otherwise documents are shuffled by their key, once
    return (documents.withColumn("_row_key", F.xxhash64("doc_id", "text"))
            .join(F.broadcast(hit) if few else hit, F.col("_row_key") == F.col("_hit_key"), "left_anti").drop("_row_key"))


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    found = benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
