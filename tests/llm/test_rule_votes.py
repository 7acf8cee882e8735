"""Counts against plain Python, and votes on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tidemark.llm import queries
from tidemark.llm.rule_votes import STATISTICS, fit_votes, judge, repeated_words, text_counts

SCHEMA = "doc_id long, text string, n_words string"
TEXTS = ["", None, " \n\t ", "one", "a b c a b c", "é é é é x", "a\nb\na\n \na ", "x y z\x0b# $%|<>&*\r\nz z z", "n'o r" * 40,
         "the same line again\n" * 30, "  a\x1cb \x85"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_python():
    for text in TEXTS:
        assert text_counts((text or "").encode())[:5] == plain_counts(text), text


def test_repeated_words_with_a_vocabulary_beyond_21_bits():
    ids = np.concatenate([np.arange(1 << 21), [7, 8, 9, 10]])
    assert repeated_words(ids) == 8


def test_rules_learn_whom_to_trust():
    # The first two rules see what is wrong with a tenth of the texts, the third votes at random.
    random = np.random.default_rng(5)
    bad = random.random(5000) < 0.1
    votes = np.stack([np.where(bad, -1, 1), np.where(bad & (random.random(5000) < 0.7), -1, 1), random.choice([-1, 0, 1], 5000, p=[0.1, 0.1, 0.8])], axis=1)
    start, adds = fit_votes(votes, np.ones(5000))
    odds = start + sum(np.where(votes[:, i] < 0, adds[i, 0], np.where(votes[:, i] > 0, adds[i, 2], adds[i, 1])) for i in range(3))
    assert ((odds < 0) == bad).mean() > 0.99
    assert abs(adds[2]).max() < abs(adds[0]).max() / 4


def test_one_failed_rule_does_not_reject_a_good_text(spark):
    def text(i: int) -> str:
        return " ".join(f"the word{i}x{k} of" if k % 3 else f"thing{k * i}" for k in range(80))

    good = [(i, text(i), "x") for i in range(200)]
    junk = [(1000 + i, " ".join(f"w{i}x{k}%%% | #" for k in range(70)), "x") for i in range(20)]
    lists = [(2000, "\n".join([text(7)] * 1 + ["read more of the news"] * 2 + [text(9), text(11)]), "x")]
    odd = [(3000, None, None), (3001, "", None), (None, "word", None), (5, text(5), "again")]
    judged = {r["doc_id"]: r for r in judge(spark.createDataFrame(good + junk + lists + odd, SCHEMA)).collect()}
    assert all(judged[i]["good"] >= 0.5 for i, *_ in good + lists)
    assert all(judged[i]["good"] < 0.5 for i, *_ in junk)
    assert judged[3000]["n_words"] == judged[3001]["n_words"] == 0 and None in judged
    assert judge(spark.createDataFrame(odd, SCHEMA)).count() == 4
    empty = judge(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns == ["doc_id", *STATISTICS, "good"]


def test_query_keeps_no_text_that_fails_the_limits(spark, tables_dir):
    rows = queries.voted_quality(spark, tables_dir)
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, tables_dir, "documents").collect()}
    for r in rows.collect():
        n, *_, repeated = counts = plain_counts(texts.pop(r["doc_id"]))
        assert tuple(r)[1:6] == counts
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["base_failed"] and r["kept"])
    assert not texts
    labels = rows.join(queries.table(spark, tables_dir, "labels"), "doc_id").where("not base_failed")
    assert labels.where("kept = (quality = 1)").count() >= 0.97 * labels.count()
