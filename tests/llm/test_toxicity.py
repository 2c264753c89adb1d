import numpy as np
import pytest

from rill.llm import toxicity
from rill.llm.words import ALNUM, split_words

# Made up for the tests: "grimble" stands for a toxic word.
PLAIN = "the river runs past the old stone bridge"


def scores_of(spark, texts, labelled):
    rows = [(i, text) for i, (text, _) in enumerate(labelled)] + [(-1 - i, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(labelled)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents, labels).collect()}
    return [found[-1 - i] for i in range(len(texts))]


def test_words_do_not_share_evidence(spark):
    words = [f"zq{i}x" for i in range(8_000_000)]
    low = split_words([" ".join(["grimble", *words]).encode()], ALNUM).hashes() % np.uint64(1 << 20)
    twins = [words[i] for i in np.flatnonzero(low[1:] == low[0])]
    labelled = [(PLAIN + " grimble" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    toxic, unknown, *others = scores_of(spark, ["grimble", "unseen", *twins], labelled)
    assert twins and toxic > 0.7 and others == [unknown] * len(twins)


def test_scores_do_not_depend_on_what_tasks_hold(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    expected = dict(toxicity.score_documents(spark, root).select("doc_id", "score").collect())
    for held in (0, 300):
        monkeypatch.setattr(toxicity, "HELD_EXPRESSIONS", held)
        assert dict(toxicity.score_documents(spark, root).select("doc_id", "score").collect()) == pytest.approx(expected, abs=1e-5)


def test_labels_not_needed_for_calibration_are_counted(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CALIBRATION_ROWS", 100)
    hashes = spark.range(2000).selectExpr("pmod(xxhash64(id, 'calibration'), 4) = 0 AS quarter").collect()
    # The toxic word "vexil" (made up) is only in one quarter of the labelled texts.
    labelled = [(PLAIN + (" vexil" if r.quarter else " grimble") * (i % 4 == 0), int(i % 4 == 0)) for i, r in enumerate(hashes)]
    found, plain = scores_of(spark, ["a vexil", "a bridge"], labelled)
    assert found > 0.7 > plain
