"""Quality filtering by rules that vote, weighed by how often each proves right.

One failed rule says little about a text, so texts are not made to pass all of them. Each
rule votes for or against a text, or abstains. No labels are needed: expectation-maximisation
over the votes on all documents estimates how accurate each rule is, and with that the
probability that a text is good. Documents with the same votes are counted together, so
the estimate works on at most 3 ** len(RULES) rows, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import in_slices, read_texts
from tidemark.session import materialize

_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_NOT_COUNTED = _SPACES + bytes(range(0x80, 0xC0))  # UTF-8 continuation bytes belong to the character before them
#: Very common words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(w.encode() for w in (
    "the of and to in a is that for it with as was on be by "
    "der die das und in zu den von mit ist des im nicht ein "
    "le la les de et des en un une est que dans pour qui "
    "el los las y del se por con una su para al lo").split())
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_function", "n_top_word")


def repeated_words(ids: np.ndarray) -> int:
    """How many of the numbered words lie in a window of three that occurs more than once."""
    if len(ids) < 4:
        return 0
    span = int(ids.max()) + 1
    pairs = ids[:-1] * span + ids[1:]
    if span >= 1 << 21:  # three numbers would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, same, counts = np.unique(pairs[:-1] * span + ids[2:], return_inverse=True, return_counts=True)
    again, inside = counts[same] > 1, np.zeros(len(ids), bool)
    for i in range(3):
        inside[i:len(ids) - 2 + i] |= again
    return int(inside.sum())


def text_counts(data: bytes) -> tuple[int, ...]:
    """The ``STATISTICS`` of a UTF-8 text, all 0 for a text without words."""
    words = data.split()
    if not words:
        return (0,) * len(STATISTICS)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, _NOT_COUNTED)), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(ids), len(lines), len(numbers),
            sum(w in FUNCTION_WORDS for w in words), int(np.bincount(ids).max()))


class Rule(NamedTuple):
    """Votes for texts whose value lies in the range ``good``, against those outside ``fair``, and abstains between."""

    value: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """1, -1 or 0, from the value as an SQL expression over ``STATISTICS``."""
        value = F.coalesce(F.expr(self.value), F.lit(0.0))
        return F.when(~value.between(*self.fair), -1).when(value.between(*self.good), 1).otherwise(0)


RULES = {
    "length": Rule("n_words", (100, 50_000), (50, 1_000_000)),
    "word length": Rule("try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    "symbols a word": Rule("try_divide(n_symbols, n_words)", (0, 0.01), (0, 0.1)),
    "repeated lines": Rule("try_divide(n_dup_lines, n_lines)", (0, 0.05), (0, 0.4)),
    "repeated words": Rule("try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)),
    "most common word": Rule("try_divide(n_top_word, n_words)", (0, 0.1), (0, 0.25)),
    "function words": Rule("try_divide(n_function, n_words)", (0.12, 1), (0.05, 1)),
}


#: How often a rule votes -1, 0 and 1 on good and on bad texts, before anything is known about it.
FIRST_GUESS = np.array([[0.03, 0.12, 0.85], [0.4, 0.2, 0.4]])


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, prior: float = 20.0) -> tuple[float, np.ndarray]:
    """How good texts are on the whole and how each rule votes on good and on bad ones.

    ``votes`` holds distinct rows of votes, ``counts`` how many documents have them. The result is the
    log odds of a good text, and for each rule what its votes -1, 0 and 1 add to them.

    Every round takes the probability that each row is good under the present estimates, then
    counts how each rule votes on good and on bad texts. ``prior`` imagined documents, which vote as
    in ``FIRST_GUESS``, keep good and bad from changing places, and a vote for a text from counting against it.
    """
    chosen = np.stack([votes == v for v in (-1, 0, 1)], axis=2) * 1.0
    share, shares = 0.8, np.repeat(FIRST_GUESS[:, None], votes.shape[1], axis=1)
    for _ in range(rounds):
        adds = np.log(shares[0] / shares[1])
        good = 1 / (1 + np.exp(-np.log(share / (1 - share)) - np.einsum("nrv,rv->n", chosen, adds)))
        weights = np.stack([good * counts, (1 - good) * counts])
        seen = np.einsum("cn,nrv->crv", weights, chosen) + prior * FIRST_GUESS[:, None]
        shares = seen / seen.sum(2, keepdims=True)
        share = (weights[0].sum() + 0.8 * prior) / (counts.sum() + prior)
    adds = np.log(shares[0] / shares[1])
    return float(np.log(share / (1 - share))), np.stack([np.minimum(adds[:, 0], 0), adds[:, 1], np.maximum(adds[:, 2], 0)], axis=1)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text, kept in the shared folder."""
    names = ["doc_id", *STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = np.array([text_counts(t) for t in read_texts(batch, "text")], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in rows.T)], names)

    return materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                       .mapInArrow(run, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS)), "word-counts")


def judge(docs: DataFrame, rules: Mapping[str, Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``STATISTICS`` and ``good``, the probability that the text is good, of every document.

    The votes of all documents are counted. Null, empty and
    blank texts have statistics of 0 and are judged by the votes on these. Rows with
    repeated or null ids are each judged, other columns are ignored, and an empty table gives no rows.
    """
    known = count_words(docs, id_col, text_col)
    votes = [rule.vote() for rule in rules.values()]
    rows = known.groupBy(F.concat_ws(",", *(v.cast("string") for v in votes)).alias("votes")).count().collect()
    cast = np.array([r["votes"].split(",") for r in rows], int).reshape(-1, len(rules))
    start, adds = fit_votes(cast, np.array([r["count"] for r in rows], float))
    odds = F.lit(start)
    for vote, weights in zip(votes, adds.tolist(), strict=True):
        odds = odds + F.when(vote < 0, weights[0]).when(vote > 0, weights[2]).otherwise(weights[1])
    return known.withColumn("good", 1 / (1 + F.exp(-odds)))
