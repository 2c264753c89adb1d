"""Quality rules whose cutoffs are chosen under a bound on false rejections.

Every document is measured: symbols per word, share of repeated lines, share of words in
repeated three-word passages, and mean word length.  A rule rejects a document whose measure
exceeds a cutoff.  The cutoffs come from labelled good documents, per stratum (language):

* the holdout's count of good documents above a cutoff is binomial, so an exact bound says
  whether the true share of good documents that the cutoff rejects stays within the risk;
* cutoffs are tested from the most lenient to the strictest and the first failure ends the
  search, so testing many cutoffs needs no correction; testing every rule in every stratum
  does, and the allowed error is divided by their number.

A rule without a proven cutoff in a stratum rejects nothing there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.llm.arrow import in_small_batches, text_blocks, utf8
from rill.llm.words import SPACED_CASED, blocks, shingles, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEWEST_WORDS = 50

RULES = ("symbols", "lines", "repeats", "length")
# Measures are taken in whole steps; a document at or below step c passes cutoff c.
STEPS = 200
RISK = 0.01
ERROR = 0.05
BROADCAST_STRATA = 100_000


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """The MEASURES of each text, one row per text."""
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    for a, b in blocks(texts):
        words = split_words(texts[a:b], SPACED_CASED)
        counts, size = words.counts(), len(words.starts)
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts[a:b]])))
        offsets[-1] = len(words.data)

        def per_text(mask: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

        hashes, windows = shingles(words.hashes(), words.first, 3, whole=False)
        rows = np.repeat(np.arange(b - a, dtype=np.uint64), windows)
        hashes += rows * np.uint64(0x9E3779B97F4A7C15)
        ordered = np.sort(hashes)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        first_window = np.concatenate(([0], np.cumsum(windows)))[:-1]
        starts = np.arange(len(hashes)) + np.repeat(words.first[:-1] - first_window, windows)
        repeated = starts[np.isin(hashes, twice)] if len(twice) else starts[:0]
        covered = np.zeros(size, bool)
        for j in range(3):
            covered[repeated + j] = True
        out[a:b, 0] = counts
        out[a:b, 1] = per_text((words.data != 32) & ((words.data & 0xC0) != 0x80))
        out[a:b, 2] = per_text(SYMBOLS[words.data])
        out[a:b, 4] = np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first])
        for i in range(a, b):
            lines = [line for line in texts[i].split(b"\n") if line and not line.isspace()]
            out[i, 3], out[i, 5] = len(lines) - len(set(lines)), len(lines)
    return out


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    measured = [measure_texts(texts) for _, _, texts in text_blocks(text)]
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(measured).T], MEASURES)


def binomial_below(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of chance p, summed from k downwards."""
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return min(total, 1.0)


def strictest_cutoff(above: list[int], n: int, risk: float, error: float) -> int | None:
    """The strictest of the cutoffs that are proven to reject at most ``risk`` of good documents.

    ``above[c]`` of n good documents exceed cutoff c; higher cutoffs are more lenient.
    """
    best = None
    for cutoff in range(len(above) - 1, -1, -1):
        if above[cutoff] > risk * n or binomial_below(above[cutoff], n, risk) > error:
            break
        best = cutoff
    return best


def rule_steps(measured: str) -> dict[str, Column]:
    """Each rule's measure in steps, from a struct column of MEASURES; 0 for texts without words."""
    m = {name: F.col(f"{measured}.{name}") for name in MEASURES}
    values = {
        "symbols": F.try_divide(m["n_symbols"] * 50, m["n_words"]),
        "lines": F.try_divide(m["n_dup_lines"] * 100, m["n_lines"]),
        "repeats": F.try_divide(m["n_repeat_words"] * 100, m["n_words"]),
        "length": F.try_divide(m["word_chars"] * 4, m["n_words"]),
    }
    return {rule: F.least(F.ceil(F.coalesce(v, F.lit(0.0))), F.lit(STEPS)).cast("int") for rule, v in values.items()}


def learn_cutoffs(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK,
                  error: float = ERROR) -> tuple[DataFrame, int]:
    """Cutoffs per stratum (null where none is proven) and the number of strata."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    measured = in_small_batches(documents).select("doc_id", F.col(stratum).alias("stratum"), measures(utf8("text")).alias("m"))
    steps = F.array(*(F.struct(F.lit(rule).alias("rule"), step.alias("step")) for rule, step in rule_steps("m").items()))
    counts = (measured.select("doc_id", "stratum", steps.alias("steps")).join(good, "doc_id")
              .select("stratum", F.explode("steps").alias("s"))
              .groupBy("stratum", "s.rule", "s.step").count().checkpoint())
    strata = max(counts.select("stratum").distinct().count(), 1)
    each_error, each_risk = error / (strata * len(RULES)), risk / len(RULES)

    def choose(rows: pa.Table) -> pa.Table:
        rules, steps, numbers = (np.asarray(rows[c]) for c in ("rule", "step", "count"))
        out = {"stratum": rows["stratum"].slice(0, 1)}
        for rule in RULES:
            held = np.zeros(STEPS + 1, np.int64)
            held[steps[rules == rule]] = numbers[rules == rule]
            above = held.sum() - np.cumsum(held)
            out[f"max_{rule}"] = pa.array([strictest_cutoff(above.tolist(), int(held.sum()), each_risk, each_error)], pa.int32())
        return pa.table(out)

    schema = "stratum string, " + ", ".join(f"max_{rule} int" for rule in RULES)
    return counts.withColumn("stratum", F.col("stratum").cast("string")).groupBy("stratum").applyInArrow(choose, schema), strata


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK) -> DataFrame:
    """All columns of ``documents``, and ``quality``: a struct of MEASURES, base_failed and kept.

    The base rule rejects texts of fewer than 50 words and texts of which more than half of
    the words stand in repeated three-word passages.  The other rules reject by the cutoffs
    learnt from ``labels`` (``doc_id``, ``quality`` 1 for good).  One row comes back per input
    row; a null or empty text has no words, so it fails.  A null stratum is a stratum of its
    own.  An input column named ``quality`` is replaced; all others pass through.
    """
    cutoffs, strata = learn_cutoffs(documents, labels, stratum, risk)
    cutoffs = cutoffs.select(F.struct(*(f"max_{r}" for r in RULES)).alias("_cutoffs"), F.col("stratum").alias("_stratum"))
    measured = documents.withColumn("quality", measures(utf8("text")))
    judged = measured.join(F.broadcast(cutoffs) if strata <= BROADCAST_STRATA else cutoffs,
                           F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left")
    m = {name: F.col(f"quality.{name}") for name in MEASURES}
    failed = (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    rejected = F.lit(False)
    for rule, step in rule_steps("quality").items():
        rejected |= F.coalesce(step > F.col(f"_cutoffs.max_{rule}"), F.lit(False))
    verdict = F.struct(*(m[name].alias(name) for name in MEASURES), failed.alias("base_failed"),
                       (~failed & ~rejected).alias("kept"))
    return judged.withColumn("quality", verdict).drop("_cutoffs", "_stratum")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_verdicts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text"),
                              spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", *(f"quality.{c}" for c in MEASURES[:5]), "quality.base_failed", "quality.kept")
