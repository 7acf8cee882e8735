"""Phrase mining against a plain count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.collocations import PHRASE_PARTS, Summary, collocations, packed_counts, total_counts

SCHEMA = "lang string, text string, rank string, a string, phrase string"


def plain_collocations(docs, least, longest, top):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        held = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in held.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= held[q := p[i:i + k]]}
        rows = []
        for p, a in held.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["a", "A", "the", "New", "york", "é", "É", "x\x1cy", "U.S", "state", "of", " "] + [f"w{i}" for i in range(40)]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "? "]
    docs = [(draw.choice(["en", "en", "de", None]), "".join(draw.choice(words[:draw.choice([4, 12, 52])]) + draw.choice(ends) for _ in range(draw.randrange(120)))) for _ in range(300)]
    return docs + [("en", None), ("en", ""), (None, None), ("fr", "one two"), ("en", "a a a a a a a a a"), *[("en", "in the long run we all win " * 3)] * 9]


@pytest.mark.parametrize("partitions,chunk_words", [(1, 1 << 21), (7, 50)])
def test_matches_a_plain_count(spark, texts, partitions, chunk_words):
    docs = spark.createDataFrame([(*d, "x", "y", "z") for d in texts], SCHEMA).repartition(partitions)
    for least, longest, top in ((12, 5, 2000), (5, 3, 40)):
        want = plain_collocations(texts, least, longest, top)
        assert len(want) > 30
        assert sorted(map(tuple, collocations(docs, least, longest, top, chunk_words=chunk_words).collect())) == want


def test_empty_table_has_no_phrases(spark):
    out = collocations(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("capacity", [1, 30, 400])
def test_a_summary_never_loses_a_frequent_key(capacity):
    random_keys = np.random.default_rng(capacity)
    keys = np.concatenate([random_keys.integers(0, 1 << 20, 300_000), np.repeat(np.arange(50) + (1 << 21), 100), np.full(90_000, 9)]).astype(np.uint32)
    random_keys.shuffle(keys)
    summary = Summary(capacity, 100)
    for part in np.array_split(keys, 60):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= 100]) <= set(summary.frequent())
    assert summary.lowered < 100


def test_scores_of_counts_beyond_64_bits_are_exact(spark):
    a, n, left, right = 999_999_999_999_999, 9_999_999_999_999_999, 1_234_567_890_123, 98_765_432_109_876
    exact = F.expr("(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(exact).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_counts_of_many_phrases_travel_in_few_rows_and_add_up():
    # phrases made up for the test
    held = Counter({(lang, b"w%d x" % i): i + 1 for lang in ("en", "de") for i in range(5000)})
    packed = packed_counts(held)
    assert packed.num_rows <= 2 * PHRASE_PARTS
    totals = [row for batch in total_counts(iter([packed, packed]), 200) for row in batch.to_pylist()]
    assert {(r["lang"], r["phrase"].encode()): r["count"] for r in totals} == {k: 2 * n for k, n in held.items() if n >= 100}
    assert {r["size"] for r in totals} == {2}
