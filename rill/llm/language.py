"""Identify the language of texts by their character n-grams.

A text is the set of its letter n-grams (two or three characters, runs of anything but letters
taken as one space), each weighted by how often it occurs per hundred n-grams and by the inverse
of its document frequency (TF-IDF).  Document frequencies count every labelled text.

A multinomial logistic regression learns from a bounded sample with an equal share of each
language.  It is trained with follow-the-regularised-leader steps: each weight has a learning
rate of its own, and the elastic-net penalty leaves the weights of most n-grams at zero.  Other
sampled texts then give the temperature that makes its probabilities match its hit rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.arrow import map_batches, text_blocks

UNKNOWN = "und"
# About so many labelled texts are sampled, all languages together; a quarter of them sets the temperature.
SAMPLED_TEXTS = 4_000
# The model can weigh so many n-grams: those that most documents have.
FEATURES = 1 << 16
# Training ends after the pass over the sample that reaches so many steps.
STEPS = 10_000
RATE, SMOOTHING = 0.5, 1.0
L1, L2 = 0.1, 0.1

_SPACE = 32
# Lower-case letters by code point, and a space for what is no letter; higher planes are kept as they are.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _SPACE for i in range(1 << 16)], np.int64)


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts in turn, as their code points in one number, and where each text's begin and end."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    low = codes < len(_LETTERS)
    codes = np.where(low, _LETTERS[np.where(low, codes, 0)], codes)
    space, border = codes == _SPACE, np.zeros(len(codes), bool)
    border[starts] = True  # the space between two texts belongs to both
    kept = ~space | border
    kept[1:] |= ~space[:-1]
    codes, space, border = codes[kept], space[kept], border[kept]
    first = np.flatnonzero(border)
    blank = space[:-1] & space[1:]
    pairs = codes[:-1] << 21 | codes[1:]
    grams = np.empty((len(pairs), 2), np.int64)
    grams[:, 0] = pairs
    grams[:-1, 1] = pairs[:-1] << 21 | codes[2:]
    valid = np.zeros(grams.shape, bool)
    valid[:, 0] = ~blank
    valid[:-1, 1] = ~(blank[:-1] | blank[1:] | border[1:-1])
    return grams[valid], np.concatenate(([0], np.cumsum(valid.sum(axis=1))))[first]


def _count_documents(batch: pa.RecordBatch) -> dict[str, object]:
    """How many texts of the batch have each n-gram."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _, _, texts in text_blocks(batch["text"]):
        grams, bounds = letter_ngrams(texts)
        found = [np.unique(grams[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        more, times = np.unique(np.concatenate(found), return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype(np.int64)
    return {"gram": keys, "documents": counts}


@dataclass
class LanguageModel:
    """Weights (n-gram by language) on occurrences per hundred n-grams, for n-grams in ascending order."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language."""
        grams, bounds = letter_ngrams(texts)
        at = np.minimum(np.searchsorted(self.grams, grams), max(len(self.grams) - 1, 0))
        known = np.flatnonzero(self.grams[at] == grams) if len(self.grams) else at[:0]
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
        at = at[known]
        sums = np.column_stack([np.bincount(row, w[at], len(texts)) for w in self.weights.T])
        return _softmax(sums * (100 / np.maximum(np.diff(bounds), 1))[:, None])


def _softmax(x: np.ndarray) -> np.ndarray:
    p = np.exp(x - x.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, features: int, classes: int) -> np.ndarray:
    """Sparse weights (feature by class) of a multinomial logistic regression.

    Each row has the numbers and values of its features.  Weights follow from the sums of
    gradients ``z`` and of their squares ``n``; those whose sum stays below L1 are zero.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))
    rng = np.random.default_rng(3)
    for _ in range(-(-STEPS // max(len(rows), 1))):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = _ftrl_weights(z[at], n[at])
            wrong = _softmax(x @ w)
            wrong[labels[i]] -= 1
            gradient = x[:, None] * wrong
            square = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(square) - np.sqrt(n[at])) / RATE * w
            n[at] = square
    return _ftrl_weights(z, n)


def _ftrl_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor on the scores that makes the labels likeliest."""

    def loss(factor: float) -> float:
        p = _softmax(scores * factor)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-300)).sum()

    if not len(labels):
        return 1.0
    factors = np.geomspace(0.05, 20, 121)
    return float(factors[np.argmin([loss(f) for f in factors])])


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows without a language teach nothing."""
    labelled = documents.where("lang is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages or [UNKNOWN], np.zeros(0, np.int64), np.zeros((0, 1)))

    common = (map_batches(labelled.select("text"), _count_documents, "gram long, documents long")
              .groupBy("gram").agg(F.sum("documents").alias("documents"))
              .orderBy(F.desc("documents"), "gram").limit(FEATURES).toArrow().sort_by("gram"))
    grams = np.asarray(common["gram"])
    rarity = np.log((1 + sum(sizes.values())) / (1 + np.asarray(common["documents"]))) + 1

    def describe(batch: pa.RecordBatch) -> dict[str, object]:
        at, values = [], []
        for _, _, texts in text_blocks(batch["text"]):
            found, bounds = letter_ngrams(texts)
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                keys, times = np.unique(found[i:j], return_counts=True)
                place = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
                known = grams[place] == keys if len(grams) else np.zeros(len(keys), bool)
                at.append(place[known].astype(np.int32))
                values.append((times[known] * rarity[place[known]] * 100 / max(j - i, 1)).astype(np.float32))
        return {"lang": batch["lang"], "tunes": batch["tunes"],
                "at": pa.array(at, pa.list_(pa.int32())), "x": pa.array(values, pa.list_(pa.float32()))}

    place = F.xxhash64(F.col("doc_id"), F.lit("language")).cast("double") / float(1 << 64) + 0.5
    share = F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, SAMPLED_TEXTS / len(languages) / sizes[lang]))))
    sample = (labelled.withColumn("_share", share[F.col("lang")]).where(place < F.col("_share"))
              .select("text", "lang", (place < F.col("_share") / 4).alias("tunes")).limit(2 * SAMPLED_TEXTS))
    seen = map_batches(sample, describe, "lang string, tunes boolean, at array<int>, x array<float>").toArrow()
    labels, tunes = np.searchsorted(languages, seen["lang"].to_pylist()), np.asarray(seen["tunes"], dtype=bool)
    rows = [(np.asarray(a.values), np.asarray(x.values, dtype=float)) for a, x in zip(seen["at"], seen["x"], strict=True)]
    taught = np.flatnonzero(~tunes)
    weights = train_ftrl([rows[i] for i in taught], labels[taught], len(grams), len(languages))
    scores = np.array([x @ weights[at] for at, x in (rows[i] for i in np.flatnonzero(tunes))]).reshape(-1, len(languages))
    weights = weights * rarity[:, None] * fit_temperature(scores, labels[tunes])
    used = weights.any(axis=1)
    return LanguageModel(languages, grams[used], weights[used])


def predicted_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the chance that it is right, of every row.

    Texts that are null or have no letter are ``und`` with a score of 0, and so are all texts if the
    model knows no language.  A text in none of the known languages gets the likeliest of them.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = np.array(model.languages, dtype=object)

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        best, score = [], []
        for _, _, texts in text_blocks(batch["text"], 1 << 18):
            p = model.probabilities(texts)
            best.append(p.argmax(axis=1))
            score.append(p.max(axis=1))
        readable = np.asarray(batch["readable"], dtype=bool) & (model.languages != [UNKNOWN])
        return {"doc_id": batch["doc_id"], "lang_pred": pa.array(np.where(readable, names[np.concatenate(best)], UNKNOWN), pa.string()),
                "score": np.where(readable, np.concatenate(score), 0.0)}

    text = F.coalesce("text", F.lit(""))
    return map_batches(documents.select("doc_id", text.alias("text"), text.rlike(r"\p{L}").alias("readable")), predict,
                       f"doc_id {kind}, lang_pred string, score double")


def identify_languages(documents: DataFrame, learn: Column | None = None) -> DataFrame:
    """Predict the language of every document from the languages that some of them state.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.  ``learn`` is a
    condition on ``doc_id`` that rows must meet to be learnt from.  One row comes back per input row.
    """
    return predicted_languages(documents, learn_languages(documents if learn is None else documents.where(learn)))


def label_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth, by checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
