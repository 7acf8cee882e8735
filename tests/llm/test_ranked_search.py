"""Ranked search against scoring every document, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm.ranked_search import search

DOCS, ITEMS = "doc_id long, text string, score string, item string, rank long", "item_id long, text string"


def plain_search(docs, items, top):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    found = [(doc_id, Counter(split(text))) for doc_id, text in docs if doc_id is not None and split(text)]
    documents, length = len(found), sum(sum(c.values()) for _, c in found)
    having = Counter(t for _, c in found for t in c)
    merged: dict = {}
    for item, text in items:
        merged.setdefault(item, set()).update(split(text))
    out = []
    for item, terms in merged.items():
        scores = []
        for doc_id, counts in found:
            m = 100 - 90 + 90 * sum(counts.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms if t in counts)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = ["the", "The", "é", "É", "x1", "don't", "a-b", " ", "日本"] + [f"w{i}" for i in range(300)]
    make = lambda n: " ".join(draw.choice(words[:draw.choice([9, 60, 309])]) for _ in range(n))
    docs = [(i * 7 % 1000, make(draw.choice([1, 5, 40, 400]))) for i in range(900)]
    docs += [(2000 + i, docs[3][1]) for i in range(40)] + [(3000, None), (3001, ""), (3002, "?! ,"), (None, "w1 w2"), (5, "w5 twice")]
    return docs, [(i, make(12)) for i in range(25)] + [(50, None), (51, "..."), (52, "nowhere"), (3, "w299 again"), (None, "w7 w8"), (53, docs[3][1])]


@pytest.mark.parametrize("partitions,buckets,block_chars", [(1, 4096, 4_000_000), (6, 8, 4_000_000), (3, 64, 200)])
def test_matches_scoring_every_document(spark, texts, partitions, buckets, block_chars):
    docs = spark.createDataFrame([(*d, "x", "y", 1) for d in texts[0]], DOCS).repartition(partitions)
    got = search(docs, spark.createDataFrame(texts[1], ITEMS), top=10, block_chars=block_chars, buckets=buckets)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search(*texts, 10)


def test_empty_tables_match_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "", 1)], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert search(docs.limit(0), items).count() == 0
    out = search(docs, items.limit(0))
    assert out.count() == 0 and out.columns == ["item_id", "rank", "doc_id", "score"]
    assert search(docs, items).count() == 1
