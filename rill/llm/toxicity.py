"""Toxicity scores from class-conditional Kneser-Ney word models.

Two models, one of toxic and one of ordinary texts, are estimated from labelled documents.
As in Kneser-Ney smoothing, an expression counts by the number of different contexts
(documents) that it occurs in, a fixed discount is taken off, and the mass so freed goes to a
backoff distribution that both classes share.  A word that neither class knows well backs off
to its stem (its first bytes), a rare stem to the shared counts, where both classes agree.

A text's score compares the two log-likelihoods, normalised by length: over its most telling
word, its three most telling words, and the whole text.  A logistic curve, fitted to labelled
documents that the models did not count, turns these into a score from 0 to 1.

Every expression has its own counts, in a distributed table by 64-bit hash.  Tasks receive the
most frequent expressions, up to a fixed number; if the table has more, the words of each
document that these do not settle are joined to the rest of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.arrow import map_batches, utf8
from rill.llm.words import ALNUM, blocks, split_words

STEM_BYTES = 6
DISCOUNT = 3.0
CALIBRATION_ROWS = 20_000
# Expressions that every task receives; the rest of the model stays distributed.
HELD_EXPRESSIONS = 1 << 20


@dataclass
class WordModel:
    """Log-likelihood ratios by hash: sorted keys and ratios of words and of stems, and the rest."""

    held: Broadcast
    rest: DataFrame | None


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of their stems, and the bounds of each text's words."""
    words = split_words(texts, ALNUM)
    return words.hashes().view(np.int64), words.hashes(STEM_BYTES).view(np.int64), words.first


def _distinct_in_rows(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct keys: the rows in order, a place of the key in ``keys``, how often it occurs."""
    distinct, place, number = np.unique(keys, return_index=True, return_inverse=True)
    once, times = np.unique(rows * len(distinct) + number, return_counts=True)
    row, number = np.divmod(once, max(len(distinct), 1))
    return row, place[number], times


def _count_batch(batch: pa.RecordBatch) -> dict[str, object]:
    """Documents per expression and class in one batch."""
    texts, toxic = batch["text"].to_pylist(), np.asarray(batch["toxic"])
    parts = []
    for a, b in blocks(texts):
        words, stems, first = _hashes(texts[a:b])
        rows = np.repeat(np.arange(a, b), np.diff(first))
        for is_stem, hashes in enumerate((words, stems)):
            row, place, _ = _distinct_in_rows(rows, hashes)
            keys, number = np.unique(hashes[place], return_inverse=True)
            ordinary, is_toxic = (np.bincount(number[toxic[row] == c], minlength=len(keys)) for c in (0, 1))
            parts.append((np.full(len(keys), is_stem, bool), keys, ordinary, is_toxic))
    return dict(zip(("is_stem", "key", "ordinary", "toxic"), map(np.concatenate, zip(*parts, strict=True)), strict=True))


def log_ratios(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """log P(toxic) - log P(ordinary) of each expression, without those where both back off.

    ``counts`` has ``is_stem, key, ordinary, toxic`` and is read twice.  Returns ``is_stem, key,
    ratio`` and ``magnitude``, the whole binary logarithm of the expression's documents.
    """
    classes = ("ordinary", "toxic")
    totals = counts.groupBy("is_stem").agg(
        *(F.sum(c).alias(f"{c}_total") for c in classes),
        *(F.sum(F.least(F.col(c).cast("double"), F.lit(discount))).alias(f"{c}_freed") for c in classes))
    shared = (F.col("ordinary") + F.col("toxic")) / (F.col("ordinary_total") + F.col("toxic_total"))

    def above_backoff(c: str) -> Column:
        total = F.greatest(F.col(f"{c}_total"), F.lit(1))
        backoff = F.greatest(F.col(f"{c}_freed") / total, F.lit(1e-9))
        return F.log1p(F.greatest(F.col(c) - discount, F.lit(0.0)) / total / (backoff * shared))

    return counts.join(F.broadcast(totals), "is_stem").select(
        "is_stem", "key", (above_backoff("toxic") - above_backoff("ordinary")).cast("float").alias("ratio"),
        F.floor(F.log2(F.col("ordinary") + F.col("toxic"))).cast("int").alias("magnitude")).where("ratio != 0")


def word_model(labelled: DataFrame) -> WordModel:
    """Learn from ``text`` (bytes) and ``toxic`` (0 or 1) of labelled documents."""
    counts = (
        map_batches(labelled.select("text", "toxic"), _count_batch, "is_stem boolean, key long, ordinary long, toxic long")
        .groupBy("is_stem", "key")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    ratios = log_ratios(counts.checkpoint())
    sizes = sorted(map(tuple, ratios.groupBy("magnitude").count().collect()), reverse=True)
    fit = int((np.cumsum([n for _, n in sizes]) <= HELD_EXPRESSIONS).sum())
    is_held = F.col("magnitude") >= (sizes[fit - 1][0] if fit else 64)
    table = ratios.where(is_held).orderBy("key").select("is_stem", "key", "ratio").toArrow()
    is_stem, keys, values = (np.asarray(table[c]) for c in table.column_names)
    held = [(keys[is_stem == level], values[is_stem == level]) for level in (False, True)]
    rest = ratios.where(~is_held).select("is_stem", "key", "ratio") if fit < len(sizes) else None
    return WordModel(labelled.sparkSession.sparkContext.broadcast(held), rest)


def _look_up(hashes: np.ndarray, keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of each hash, 0 if it has none, and whether it has one."""
    if not len(keys):
        return np.zeros(len(hashes), np.float32), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    found = keys[at] == hashes
    return np.where(found, ratios[at], np.float32(0)), found


def _evidence(texts: list[bytes], held: list[tuple[np.ndarray, np.ndarray]], complete: bool) -> dict[str, object]:
    """Each text's number of words, the sum and the three highest of their ratios, and the open words.

    Open are, unless the held model is ``complete``, words that it lacks or whose stem it lacks.
    """
    top, total, words, open_words = [], [], [], []
    for a, b in blocks(texts):
        own_key, stem_key, first = _hashes(texts[a:b])
        (own, own_found), (backed, stem_found) = (_look_up(k, *t) for k, t in zip((own_key, stem_key), held, strict=True))
        settled = own_found & stem_found | complete
        ratio = np.where(np.abs(own) > np.abs(backed), own, backed)[settled]
        bounds = np.concatenate(([0], np.cumsum(settled)))[first]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            part = ratio[i:j]
            top.append(np.partition(part, -3)[-3:] if j - i > 3 else part)
            total.append(part.sum(dtype=float))
        words.append(np.diff(first))
        left = np.flatnonzero(~settled)
        row, place, times = _distinct_in_rows(np.repeat(np.arange(b - a), np.diff(first))[left], own_key[left])
        left = left[place]
        open_words.append(pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(c) for c in (own_key[left], stem_key[left], own[left], backed[left], times)],
                                       ["word", "stem", "own", "backed", "times"])))
    return {"top": pa.array(top, pa.list_(pa.float32())), "total": total, "words": np.concatenate(words),
            "open": pa.concat_arrays(open_words)}


def _settled(evidence: DataFrame, name: str, rest: DataFrame) -> DataFrame:
    """Add what the distributed rest of the model says of the open words."""
    parts = (evidence.withColumn("_row", F.monotonically_increasing_id()).withColumn("_open", F.explode_outer("open"))
             .select(name, "top", "total", "words", "_row", "_open.*").fillna(0, ["own", "backed", "times"]))
    for is_stem, key, ratio in ((False, "word", "own"), (True, "stem", "backed")):
        known = rest.where(F.col("is_stem") == is_stem).select(F.col("key").alias(key), F.col("ratio").alias("_more"))
        # Texts without open words are spread by their row number instead of meeting at null.
        parts = (parts.withColumn(key, F.coalesce(key, "_row")).join(known, key, "left")
                 .withColumn(ratio, F.col(ratio) + F.coalesce("_more", F.lit(0).cast("float"))).drop("_more"))
    parts = parts.withColumn("ratio", F.when(F.abs("own") > F.abs("backed"), F.col("own")).otherwise(F.col("backed")))
    repeated = F.flatten(F.collect_list(F.array_repeat("ratio", F.least("times", F.lit(3)).cast("int"))))
    return parts.groupBy("_row").agg(
        F.first(name).alias(name), F.first("words").alias("words"),
        F.slice(F.sort_array(F.concat(F.first("top"), repeated), asc=False), 1, 3).alias("top"),
        (F.first("total") + F.coalesce(F.sum(F.col("ratio") * F.col("times")), F.lit(0.0))).alias("total"))


def with_features(texts: DataFrame, name: str, model: WordModel) -> DataFrame:
    """Length-normalised log-likelihood ratios of each text: ``best`` word, ``top`` three and ``mean``.

    ``texts`` has ``text`` (bytes) and the column ``name``, which is kept.
    """
    held, complete = model.held, model.rest is None
    kind = texts.schema[name].dataType.simpleString()
    found = map_batches(
        texts.select(name, "text"),
        lambda batch: {name: batch[name], **_evidence(batch["text"].to_pylist(), held.value, complete)},
        f"{name} {kind}, top array<float>, total double, words long, "
        "open array<struct<word: long, stem: long, own: float, backed: float, times: long>>",
    )
    found = found if complete else _settled(found, name, model.rest)
    best_three = F.aggregate("top", F.lit(0.0).cast("double"), lambda a, b: a + b)
    return found.select(name, F.coalesce(F.array_max("top").cast("double"), F.lit(0.0)).alias("best"),
                        (best_three / 3).alias("top"), (F.col("total") / F.greatest("words", F.lit(1))).alias("mean"))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and intercept of a ridge-penalised logistic regression (Newton steps)."""
    scale = x.std(axis=0) + 1e-9
    z = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, z.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w / np.append(scale, 1)


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1, higher is likelier toxic).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other labels and null ids are ignored.
    ``learn`` is a condition on ``doc_id`` that labelled rows must meet to be learnt from.
    All labelled rows that meet it feed the word models, but for those that fit the logistic
    curve: a quarter by hash, or about ``CALIBRATION_ROWS`` if that is less.  One row comes back
    per input row, repeated ids included.  Null, empty and wordless texts get the score of a text without
    evidence.  Without labels of both classes every score is the share of toxic labels, or
    0.  Other columns of either table are ignored.
    """
    texts = documents.select("doc_id", utf8("text").alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.where(learn) if learn is not None else known
    one_in = max(4, -(-known.count() // CALIBRATION_ROWS))
    held = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(one_in)) == 0
    # Labels grow with the documents, so they are joined by a shuffle at every size.
    counted = (texts if learn is None else texts.where(learn)).where(~held).join(known.where(~held).hint("shuffle_hash"), "doc_id")
    model = word_model(counted)

    measured = with_features(texts.join(F.broadcast(known.where(held)), "doc_id"), "toxic", model).toArrow()
    y = np.asarray(measured["toxic"], dtype=float)
    if 0 < y.sum() < len(y):
        weights = fit_logistic(np.column_stack([np.asarray(measured[c]) for c in ("best", "top", "mean")]), y)
    else:
        share = y.mean() if len(y) else 0.0
        weights = np.array([0, 0, 0, 30.0 * np.sign(share - 0.5)])

    *slopes, level = map(float, weights)
    x = sum((F.col(c) * w for c, w in zip(("best", "top", "mean"), slopes, strict=True)), F.lit(level))
    score = 1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))
    return with_features(texts, "doc_id", model).select("doc_id", score.alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table; a third of the labels, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity_scores(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
