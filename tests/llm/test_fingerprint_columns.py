"""Fingerprints as table columns, against exact shares of shingles on texts made up for the test."""

from __future__ import annotations

import random

from tidemark.llm.fingerprints import SHINGLE, add_fingerprints, contained, fingerprint, likeness, shingle_count


def shingles(text: str) -> set[str]:
    size = min(SHINGLE, len(text))
    return {text[i:i + size] for i in range(len(text) - size + 1)} if size else set()


def test_columns_agree_and_estimate_shares(spark):
    draw = random.Random(2)
    make = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    pairs = [(None, None), ("", None), ("", "text"), ("short", "short"), ("short", "other")]
    for n in (50, 900, 6000):
        text = make(n)
        pairs += [(text, text), (text, text[:n // 2] + make(n // 2)), (text, text[n // 2:]), (text, make(n))]
    df = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "id long, a string, b string, size string")
    rows = add_fingerprints(df, {"fa": "a", "fb": "b"}, {"near": ("a", "b")})
    assert rows.columns == ["id", "size", "fa", "fb", "near"]
    rows = rows.join(df.select("id", fingerprint("a").alias("fa2"), fingerprint("b").alias("fb2")), "id")
    rows = rows.select("*", likeness("fa2", "fb2").alias("near2"), contained("fb", "fa").alias("inside"), shingle_count("fa").alias("n"))
    got = {r["id"]: r for r in rows.collect()}
    for i, (a, b) in enumerate(pairs):
        row, of_a, of_b = got[i], shingles(a or ""), shingles(b or "")
        assert (row["fa"], row["fb"], row["near"]) == (row["fa2"], row["fb2"], row["near2"])
        assert (row["fa"] == row["fb"]) == ((a or "") == (b or ""))
        assert abs(row["near"] - (len(of_a & of_b) / len(of_a | of_b) if of_a | of_b else 1)) < 0.2
        assert abs(row["inside"] - (len(of_a & of_b) / len(of_b) if of_b else 1)) < 0.3
        assert abs(row["n"] - len(of_a)) <= 0.3 * len(of_a)
    assert add_fingerprints(df.limit(0), {"fa": "a"}, {}).count() == 0
