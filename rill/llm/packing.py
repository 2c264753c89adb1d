"""Pack tokenised documents into fixed-length sequences from a histogram of lengths.

Documents are cut into pieces of at most the sequence length.  Only the number of pieces of
each length matters to the plan: best fit runs over these counts, filling a sequence with the
longest length that still fits, and repeats each filling as often as the counts allow.  The
plan therefore has a few fillings per length however many documents there are.  Each piece
then takes a planned slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rill.llm.arrow import WHEN_IDLE, in_small_batches, text_blocks
from rill.llm.ranks import buckets_for, hash_bucket, with_rank
from rill.session import scratch_dir

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 0
REMEMBERED = 200_000

# How byte-level BPE splits a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_BESIDE_SPACE = re.compile(r"\s | \s")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenIds(dict):
    """Token ids of a text as little-endian 32-bit values, remembering those of its words.

    A byte-level BPE never merges across a single space between two other characters, so a
    text's ids are those of its space-led words in turn.  ``vocabulary`` is a tokenizers file.
    """

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._merge = tiktoken.Encoding("bpe", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self._vocabulary = vocabulary

    @cached_property
    def _full(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary)

    def _encode(self, text: str) -> bytes:
        ids = (self._full.encode(text, add_special_tokens=False).ids if self._special.search(text)
               else self._merge.encode_ordinary(text))
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if _SPACE_BESIDE_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return b"".join([self._encode(first), *map(self.__getitem__, rest)])


_loaded: dict[int, TokenIds] = {}
WHEN_IDLE.append(_loaded.clear)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise whole texts and cut them: ``doc_id, piece, start, length, ids_crc32, ids``.

    A document is its tokens and an end token.  If it is longer than ``length`` all its pieces
    but the first are of exactly that length.  A null text is empty: one piece, the end token.
    ``ids`` holds little-endian unsigned 32-bit values.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    number = zlib.crc32(vocabulary.value.encode())
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded.get(number) or _loaded.setdefault(number, TokenIds(vocabulary.value))
        for batch in batches:
            rows, columns = [], ([], [], [], [], [])
            held = 0
            for row, text in ((a + i, text) for a, _, texts in text_blocks(batch["text"]) for i, text in enumerate(texts)):
                ids = encode.of(text) + end
                size = len(ids) // 4
                cuts = [0, *range(size % length or length, size + 1, length)] if size > length else [0, size]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    part = ids[4 * a : 4 * b]
                    rows.append(row)
                    for column, value in zip(columns, (piece, a, b - a, zlib.crc32(part), part), strict=True):
                        column.append(value)
                held += len(ids)
                if held > 1 << 24 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(rows)), pa.array(columns[0], pa.int32()),
                         *(pa.array(c, pa.int64()) for c in columns[1:4]), pa.array(columns[4], pa.binary())],
                        ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                    rows, columns, held = [], ([], [], [], [], []), 0

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return in_small_batches(documents).select("doc_id", text).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit over counts of lengths.

    Returns rows (length, first rank, first sequence, pieces per sequence, offset), sorted by
    length and rank: the slots of the pieces of that length from that rank on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = []
    for n in left:
        insort(lengths, n)
    given = dict.fromkeys(left, 0)
    slots, sequence = [], 0
    while lengths:
        filling, room = [], capacity
        while room and (i := bisect_right(lengths, room)):
            while i and filling and lengths[i - 1] >= filling[-1][0]:
                i -= 1
            if not i:
                break
            n = lengths[i - 1]
            many = min(left[n], room // n)
            filling.append((n, many, capacity - room))
            room -= many * n
        times = min(left[n] // many for n, many, _ in filling)
        for n, many, offset in filling:
            slots.append((n, given[n], sequence, many, offset))
            given[n] += times * many
            left[n] -= times * many
            if not left[n]:
                lengths.remove(n)
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of ``length`` 1 to ``capacity``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` and is read several times, so pass a
    written or checkpointed table.  Offsets in a sequence have no gaps.  Repeated rows are
    packed each on its own, an empty table stays empty, and other columns pass through, but
    those named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have a length of 1 to {capacity}")
    slots = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r, table = np.asarray(length), np.asarray(rank), slots.value
        at = np.searchsorted((table[:, 0] << 48) | table[:, 1], (n << 48) | r, side="right") - 1
        _, first, sequence, many, offset = table[at].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (r - first) // many), pa.array(offset + (r - first) % many * n)],
            ["sequence_id", "offset"])

    hashed = F.xxhash64("doc_id", "piece")
    ranked = with_rank(pieces, ["length"], hash_bucket(hashed, buckets_for(sum(counts.values()))),
                       [hashed, F.col("doc_id"), F.col("piece")], "_rank")
    return ranked.withColumn("_slot", place("length", "_rank")).select(*pieces.columns, "_slot.*")


def pack_table(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack documents: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    The pieces are written once.  Only their lengths and keys are ranked and placed; the ids
    join their places by the row's number, as documents may repeat or lack an id.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "pieces")
    token_pieces(documents, tokenizer).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    places = pack(pieces.select("_row", "doc_id", "piece", "length")).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a checksum stands for each piece's ids."""
    return pack_table(spark.read.parquet(f"{root}/documents.parquet")).drop("ids")
