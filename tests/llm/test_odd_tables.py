"""Every operator keeps its rows on nulls, empty and very long texts, repeats and empty tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from rill.llm.decontaminate import benchmark_matches, without_benchmark
from rill.llm.html_text import with_main_text
from rill.llm.licences import licence_scan
from rill.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from rill.llm.packing import pack_table
from rill.llm.private_data import private_spans, without_private_data
from rill.llm.quality import quality_verdicts
from rill.llm.sharding import interleaved_shards
from rill.llm.toxicity import toxicity_scores
from rill.llm.urls import judge_urls

OPERATORS = {
    "toxicity": lambda d, labels, items: toxicity_scores(d, labels),
    "licences": lambda d, labels, items: licence_scan(d),
    "private": lambda d, labels, items: private_spans(d),
    "masked": lambda d, labels, items: without_private_data(d),
    "pages": lambda d, labels, items: with_main_text(d.withColumn("html", F.col("text"))),
    "duplicates": lambda d, labels, items: near_duplicate_classes(d),
    "urls": lambda d, labels, items: judge_urls(d.withColumn("url", F.concat(F.lit("http://a.net/"), "text"))),
    "quality": lambda d, labels, items: quality_verdicts(d, labels),
    "shards": lambda d, labels, items: interleaved_shards(d, 4),
    "benchmark": lambda d, labels, items: benchmark_matches(d, items),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(name, odd_documents, labels, items):
    out = OPERATORS[name](odd_documents, labels, items)
    assert out.count() == odd_documents.count()
    none = OPERATORS[name](odd_documents.limit(0), labels.limit(0), items.limit(0))
    assert none.count() == 0 and none.columns == out.columns


def test_filters_keep_columns(odd_documents, items):
    left = without_benchmark(odd_documents, items)
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id) == [4, 5, 6, 7, 8, 9, 10]
    left = without_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 11]


def test_packing_covers_every_token(odd_documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = pack_table(odd_documents, tokenizer).collect()
    assert {r.doc_id for r in placed} == {r.doc_id for r in odd_documents.collect()}
    assert pack_table(odd_documents.limit(0), tokenizer).count() == 0


def test_packed_pieces_hold_the_texts(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test: a long text, and different texts with the same or no id.
    texts = [(1, "one river " * 3000), (2, "calm harbour"), (2, "wide valley"), (None, "old bridge"), (None, "old market")]
    placed = pack_table(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer).collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in placed)
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
    long = b"".join(r.ids for r in sorted(placed, key=lambda r: r.piece) if r.doc_id == 1)
    decode = Tokenizer.from_file(tokenizer).decode
    found = [decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in [long, *(r.ids for r in placed if r.doc_id != 1)]]
    assert sorted(found) == sorted(text for _, text in texts)


def test_stages_pass_documents_on(spark, odd_documents, labels, items, work_dir):
    for name, table in (("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{work_dir}/{name}.parquet")
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, work_dir)
        assert after.columns == docs.columns
        docs = after.checkpoint()
    assert STAGES[-1][1](spark, docs, work_dir).count() >= docs.count()
