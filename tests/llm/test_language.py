import numpy as np
import pytest
from pyspark.sql import functions as F

from rill.llm import language
from rill.llm.language import identify_languages, label_documents, letter_ngrams


def plain_ngrams(text):
    """N-grams of two and three characters of the text's letters, runs of anything else being one space."""
    clean = " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split())
    padded = f" {clean} "
    return {padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)} if clean else set()


def spelled(gram):
    return "".join(chr(int(gram) >> shift & 0x1FFFFF) for shift in (42, 21, 0) if int(gram) >> shift)


def test_ngrams():
    texts = ["Ab, C", "", "...", "x", "1é2 Über-größe", "日本 語", "a\x00b\n\nc  ", "I"]
    grams, bounds = letter_ngrams(texts)
    found = [{spelled(g) for g in grams[i:j]} for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == [plain_ngrams(t) for t in texts]


def test_training_is_sparse_and_right():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, 300)
    # Feature k tells class k; features 3 to 9 tell nothing.
    rows = [(np.array([k, 3 + i % 7]), np.array([1.0, 0.01])) for i, k in enumerate(labels)]
    weights = language.train_ftrl(rows, labels, 10, 3)
    assert (weights[:3].argmax(axis=1) == [0, 1, 2]).all()
    assert not weights[3:].any()


def test_temperature_matches_the_hit_rate():
    rng = np.random.default_rng(2)
    labels = (rng.random(5000) < 0.8).astype(int)
    scores = np.tile([0.0, 9.0], (5000, 1))  # far too sure that every label is 1
    factor = language.fit_temperature(scores, labels)
    assert 1 / (1 + np.exp(-9 * factor)) == pytest.approx(0.8, abs=0.03)


def test_held_out_documents(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = label_documents(spark, f"{data_dir}/sf0.01").join(known, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_held_out_languages_are_not_read(spark, data_dir, work_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = documents.withColumn("lang", F.when(held_out, "xx").otherwise(F.col("lang"))).withColumn("source", F.lit("y"))
    changed.write.parquet(f"{work_dir}/documents.parquet")
    assert sorted(label_documents(spark, work_dir).collect()) == sorted(label_documents(spark, f"{data_dir}/sf0.001").collect())


def test_odd_documents(spark, odd_documents):
    found = identify_languages(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r for r in found}
    # Null, empty, blank and symbol-only texts have no letter.
    assert {i for i, r in by_id.items() if r.lang_pred == "und"} == {4, 5, 6, 10}
    assert by_id[8].lang_pred == "de" and {r.lang_pred for r in found} == {"de", "en", "und"}
    assert by_id[1].lang_pred == by_id[2].lang_pred and by_id[1].score == by_id[2].score
    assert identify_languages(odd_documents.limit(0)).count() == 0


def test_without_languages_nothing_is_known(spark):
    texts = spark.createDataFrame([(1, "some words", None), (2, "others", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_languages(texts).collect()} == {("und", 0.0)}
    one = texts.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert {r.lang_pred for r in identify_languages(one).collect()} == {"en"}
