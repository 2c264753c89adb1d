import pytest

# Made up for the tests: ordinary and odd texts, repeated rows and null columns.
PROSE = " ".join(f"{a} {b} river" for a in ("green", "old", "wide", "calm", "deep") for b in ("stone", "bridge", "harbour", "valley", "market"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, PROSE + " end", None, "a"), (4, None, "en", None), (5, "", "de", "b"),
            (6, " \n\t ", "de", "b"), (7, "word", None, None), (8, "Wörter " * 9_000, "de", "b"), (9, "x" * 200_000, "en", "a"),
            (10, "7" * 50_000 + "@" * 50_000, "en", "a"), (11, "same row", "en", "a"), (11, "same row", "en", "a"), (None, "no id", "en", "a")]
    # Columns of the names that the operators add must not disturb them.
    return spark.createDataFrame([(*r, len(r[1] or ""), "s", "k", "q", 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score string, row_key string, quality string, shard int").repartition(3)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 1), (7, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def items(spark):
    rows = [(1, PROSE[:120]), (2, "Same row"), (3, None), (4, "?!"), (None, "no id")]
    return spark.createDataFrame(rows, "item_id long, text string")
