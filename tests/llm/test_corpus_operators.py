import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rill.llm import decontaminate
from rill.llm.components import components
from rill.llm.decontaminate import match_documents
from rill.llm.near_duplicates import link_documents, tree_links
from rill.llm.packing import TokenIds, pack_documents, plan
from rill.llm.sharding import shard_documents
from rill.llm.toxicity import score_documents
from rill.llm.urls import judge_urls


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(3, 2), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {2: 2, 3: 2, 5: 5}


def test_tree_links_equal_plain_comparison():
    rng = np.random.default_rng(5)
    for _ in range(200):
        base = rng.integers(0, 60, 25)
        sets = [np.unique(np.where(rng.random(25) < rng.random() / 2, rng.integers(0, 60, 25), base)).astype(np.uint64) for _ in range(30)]
        probe = np.unique(base).astype(np.uint64)
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, probe)) >= 75 * len(np.union1d(s, probe))]
        assert sorted(tree_links(probe, sets)) == expected


def test_near_duplicates_equal_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sets, holders, common = {}, defaultdict(list), Counter()
    for row in table(spark, root, "documents").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(row.text))
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    for doc, members in sorted(sets.items()):
        for shingle in members:
            common.update((other, doc) for other in holders[shingle])
            holders[shingle].append(doc)
    label = {doc: doc for doc in sets}
    for (a, b), n in common.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {doc: low if at == high else at for doc, at in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(spark, root).collect()}
    assert found == {doc: (len(members), label[doc]) for doc, members in sets.items()}


def test_benchmark_matches_equal_plain_search(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item in table(spark, root, "benchmark").collect():
        words = split(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item.item_id))
    expected = {}
    for row in table(spark, root, "documents").collect():
        words, hit, items = split(row.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[row.doc_id] = (len(words), len(hit), len(items), digest, bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in match_documents(spark, root).collect()} == expected
    monkeypatch.setattr(decontaminate, "BLOCK_ROWS", 2_000)  # several blocks of terms and windows
    assert {r.doc_id: tuple(r)[1:] for r in match_documents(spark, root).collect()} == expected


def test_toxicity_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    held = score_documents(spark, root).where("held_out").join(table(spark, root, "labels"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.75 * (counts[1, 1] + counts[1, 0]) and counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((0, 1), 0))


def test_shards_are_even_and_mixed(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    placed = shard_documents(spark, root).join(table(spark, root, "documents").select("doc_id", "source"), "doc_id")
    sizes = placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(sizes) == 24 and max(r.n for r in sizes) - min(r.n for r in sizes) <= 1
    assert all(r.n == r.slots == r["last"] + 1 for r in sizes)
    mixture = placed.groupBy("source", "shard").count().groupBy("source").agg((F.max("count") - F.min("count")).alias("gap"))
    assert mixture.agg(F.max("gap")).first()[0] <= 2


def test_token_ids_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        vocabulary = file.read()
    ids, full = TokenIds(vocabulary), Tokenizer.from_str(vocabulary)
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(["a", "It's", " ", " ", "\n", "\t", "\u00a0", "é", "12", "!?", "<|endoftext|>", "漢"], 30)) for _ in range(2000)]
    for text in [*texts, "", " ", "  x", "x  ", "a \n b"]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def first_fit_decreasing(counts, capacity):
    rooms = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), len(rooms))
        rooms[at : at + 1] = [(rooms[at] if at < len(rooms) else capacity) - n]
    return len(rooms)


def test_plan_places_each_piece_once_in_as_few_sequences_as_first_fit():
    rng = np.random.default_rng(6)
    counts = dict(Counter(rng.integers(1, 101, 5000).tolist()))
    taken = np.zeros((6000, 100), int)
    slots = plan(counts, 100).tolist()
    for n, first, sequence, many, offset in slots:
        later = [f for m, f, *_ in slots if m == n and f > first]
        for r in range((min(later) if later else counts[n]) - first):
            at = offset + r % many * n
            taken[sequence + r // many, at : at + n] += 1
    assert taken.max() == 1 and taken.sum() == sum(n * c for n, c in counts.items())
    assert taken.any(axis=1).sum() == first_fit_decreasing(counts, 100)


def test_packed_sequences_have_no_gaps(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    placed = pack_documents(spark, root).collect()
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= np.ceil(sum(r.length for r in placed) / 2048) + 1
    assert all(0 <= r.ids_crc32 <= 0xFFFFFFFF for r in placed)


def test_url_rules_and_templates(spark):
    urls = ["http://www.example.com/en/1", "http://a.EXAMPLE.com/en/1", "x://b.com/de", "x://b.net/es/?q", "x://notnet/es/", None, "no scheme"]
    rows = [(i, u) for i, u in enumerate(urls)]
    rules = [("block", "shop.org", "/buy/sale/")]
    found = {r.id: r for r in judge_urls(spark.createDataFrame(rows, "id int, url string")).collect()}
    assert [found[i].rule for i in range(7)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None]
    assert [found[i].verdict for i in range(7)] == ["allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("a.example.com", "/en/1", "", "")
    rows = [(i, f"http://shop.org/buy/sale/{i}") for i in range(40)] + [(100 + i, f"http://shop.org/read/post/{i}") for i in range(40)]
    judged = judge_urls(spark.createDataFrame([*rows, (999, "http://shop.org/buy/other/1")], "id int, url string"), rules)
    assert {r.id: r.verdict for r in judged.collect()} == {i: "block" if i < 100 or i == 999 else "allow" for i, _ in [*rows, (999, "")]}


def test_urls_that_differ_deep_in_the_path(spark):
    start = "http://docs.org/a/b/c/d/e"
    rows = [(i, f"{start}/{'old' if i < 30 else 'new'}/page/{i}") for i in range(60)] + [(60, start + "/x" * 200)]
    judged = judge_urls(spark.createDataFrame([*rows, (61, f"{start}/old/other")], "id int, url string"), [("block", "docs.org", "/a/b/c/d/e/old/page/")])
    assert {r.id: r.verdict for r in judged.collect()} == {i: "block" if i < 30 or i == 61 else "allow" for i in range(62)}
