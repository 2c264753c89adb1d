"""Texts reach Python in batches whose size does not grow with the texts."""

import pyarrow as pa
from pyspark.sql import functions as F

from rill.llm.arrow import in_small_batches


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 6_000, 1, 1).select(F.repeat(F.lit("word "), 1_000).alias("text"))
    found = in_small_batches(texts).mapInArrow(sizes, "n long, bytes long").collect()
    assert sum(r.n for r in found) == 6_000
    assert max(r.bytes for r in found) < 5 << 20
