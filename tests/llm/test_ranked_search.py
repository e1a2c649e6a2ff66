"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, items, k):
    held = [(doc_id, Counter(own), len(own)) for doc_id, own in ((i, plain_terms(text)) for i, text in docs) if own]
    documents, length = len(held), sum(n for *_, n in held)
    holders = Counter(term for _, own, _ in held for term in own)
    found = []
    for item_id, text in set(items):
        scored = []
        for doc_id, own, n in held:
            norm = 75 + 25 * n * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 12 * norm)) for term in plain_terms(text) if own[term])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over a vocabulary in which some words are very common."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "x1"]
    weights = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice((3, 30, 200))))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " .,! "), (None, docs[7][1]), (3, docs[3][1])]
    docs.append((3000, "w5, " * 50_000))
    items = [(f"q{i}", " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(40)]
    items += [("copy", docs[7][1]), ("none", "unknown words"), ("null", None), ("same", "W1 w1 w2"), ("same", "W1 w1 w2"), ("same", "日本; é É"), (None, "w9")]
    return docs, items


@pytest.mark.parametrize("shard_docs", [4096, 50])
def test_equals_scoring_every_document(spark, corpus, tmp_path, monkeypatch, shard_docs):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 8)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 4000)
    docs, items = corpus
    table = spark.createDataFrame([(*doc, 1, "t") for doc in docs], "doc_id long, text string, shard int, term string").repartition(3)
    ranked_search.build_index(table, f"{tmp_path}/index")
    found = ranked_search.search(spark.read.parquet(f"{tmp_path}/index"), spark.createDataFrame(items, "item_id string, text string"), k=20)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items, 20)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([("a", "one two"), ("b", "three")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        ranked_search.build_index(table, f"{tmp_path}/{name}")
    some, none = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("some", "none"))
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(some, items).collect()] == [(1, 1, "a")]
    assert ranked_search.search(none, items).count() == ranked_search.search(some, items.limit(0)).count() == 0


def test_blocks_of_hopeless_documents_stay_closed():
    # One text has the rare term; the common term is in all texts, and only one of its blocks is needed.
    texts = ["common filler"] * 1000
    texts[500] = "common rare"
    lengths, words, _, blocks, postings = ranked_search.index_shard(texts)
    norm = lambda lengths: 75 + 25 * lengths * 1000 // 2000
    lists = {word: ranked_search.PostingList(*found, norm(lengths), norm) for word, *found in zip(words, blocks, postings)}
    common, rare = lists[b"common"], lists[b"rare"]
    docs, scores = ranked_search.best_in_shard([(1, common), (5000, rare)], 2 * common.most, 20)
    assert docs.tolist() == [500] and scores[0] == common.most + 5000 * rare.most
    assert (~common.closed).sum() == 1


def test_packed_integers():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 40, 5])
    data, ends = ranked_search.pack(values)
    assert ranked_search.unpack(data).tolist() == values.tolist() and ends[-1] == len(data)
