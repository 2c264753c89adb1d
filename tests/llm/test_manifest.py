import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rill.llm.manifest import document_manifest, folded_root, merkle_manifest, row_digest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i // 8 * 8
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows):
    """Rows of (doc_id, leaf, subroot, root, proof), by building the trees in memory."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], digest(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        trees[name] = plain_tree([leaf for _, leaf in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    return [(doc_id, leaf, trees[name][0], root, proof + top)
            for name, top in zip(names, above, strict=True)
            for (doc_id, leaf), proof in zip(groups[name], trees[name][1], strict=True)]


def by_text(rows):
    return sorted(rows, key=str)


def rows_of(size, lang, first=0):
    return [(first + i, "s", lang, i, f"Text {i}") for i in range(size)]


# Made up for the test: one group beyond a window's block of nodes, runs of one, nulls and repeats.
TABLES = {
    "large": rows_of(4100, "en") + rows_of(9, "é", 5000) + rows_of(1, "z", 6000),
    "odd": [*rows_of(65, None), *rows_of(8, "", 100), (7, None, "b", None, None), (7, None, "b", None, None), (7, "", "b", 0, ""),
            (None, "s", "b", 1, "no id"), (None, "s", "b", 1, "no id"), (1, "s", "-", 1, "x" * 300_000)],
    "one": rows_of(1, "en"),
    "many groups": [(i, "s", f"g{i}", 1, "t") for i in range(70)],
}


@pytest.mark.parametrize("name", TABLES)
def test_equals_trees_built_in_memory(spark, name):
    leaves = spark.createDataFrame(TABLES[name], SCHEMA).repartition(5).select(
        "doc_id", "lang", row_digest(*map(F.col, FIELDS)).alias("leaf"))
    proven = merkle_manifest(leaves, "lang", "doc_id").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in proven)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(run) for run in r.proof]) for r in proven]
    assert by_text(found) == by_text(plain_manifest(TABLES[name]))


def test_changed_copies_are_told(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select(*FIELDS).collect()
    expected = {doc_id: (leaf, subroot, root, sha("".join(a + b for a, b in proof)))
                for doc_id, leaf, subroot, root, proof in plain_manifest([tuple(r) for r in documents])}
    found = document_manifest(spark, f"{data_dir}/sf0.001").collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    changed = {r.doc_id for r in documents if zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in r.text or "")}
    assert changed and {r.doc_id for r in found if not r.verified} == changed


def test_empty_table(spark, work_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{work_dir}/documents.parquet")
    assert document_manifest(spark, work_dir).count() == 0
