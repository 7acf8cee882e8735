"""Toxicity scores from a lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words that toxic documents use after many
different words and clean documents hardly ever use. Its trie is intersected with a
Levenshtein automaton, and the product is made deterministic as texts are read, so a word
is matched in one walk that mostly ends after a few letters. Each match is weighed by its
context: terms inside quotation marks, or after a word of reporting, count less than abuse.
A logistic regression turns the weights of a document into its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
_MARKS = re.compile("[\"«»“”„]")
#: Words that report someone else's words, in English, German, French and Spanish.
REPORTING = frozenset("said says called quote quoted word term sagte nannte wort zitat dit disait mot cita dijo palabra".split())
WINDOW, QUOTED = 60, 0.2
_DEAD, _STEM = -1, -2


class Lexicon:
    """A trie of terms that accepts words within one edit of a term of ``fuzzy_length`` letters or more.

    A term that ends in ``*`` is a stem and accepts every word that begins with it.

    A state is the set of (trie node, edits so far) that a prefix can reach; its transitions are
    worked out when first used. Words in ``ordinary`` are accepted only as exact terms.
    """

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = (), fuzzy_length: int = 5) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = term
        self.ordinary, self.fuzzy_length = frozenset(ordinary), fuzzy_length
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.results: list[int | None] = []
        self.start = self._number({(0, 0)})

    def _number(self, members: set[tuple[int, int]]) -> int:
        closed = members | {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}
        key = frozenset(m for m in closed if not (m[1] and (m[0], 0) in closed))
        if key not in self.numbers:
            self.numbers[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            found = [edits for node, edits in key if node in self.ends and (not edits or len(self.ends[node]) >= self.fuzzy_length)]
            self.results.append(min(found, default=None))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        if any(not edits and node in self.stems for node, edits in reached):
            number = _STEM
        else:
            number = self._number(reached) if reached else _DEAD
        self.moves[state][letter] = number
        return number

    def edits(self, word: str) -> int | None:
        """0 for a term, 1 for a word one edit away from a term, else None."""
        state, moves = self.start, self.moves
        for letter in word:
            following = moves[state].get(letter)
            if following is None:
                following = self._move(state, letter)
            if following < 0:
                return 0 if following == _STEM else None
            state = following
        found = self.results[state]
        return None if found and word in self.ordinary else found


def context_weight(text: str, start: int, end: int) -> float:
    """1 for a term used as abuse, ``QUOTED`` for one that is quoted or reported."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    quoted = len(_MARKS.findall(before)) % 2 == 1 and _MARKS.search(after)
    return QUOTED if quoted or not REPORTING.isdisjoint(_WORD.findall(before)[-3:]) else 1.0


def weigh(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """The summed context weights of exact and of misspelled terms in a text."""
    text, totals = text.lower(), [0.0, 0.0]
    words = _WORD.findall(text)
    hits = {w: edits for w in set(words) if (edits := lexicon.edits(w)) is not None}
    if hits:
        for m in _WORD.finditer(text):
            if m[0] in hits:
                totals[hits[m[0]]] += context_weight(text, m.start(), m.end())
    return totals[0], totals[1]


def learn_lexicon(samples: DataFrame, least_contexts: int = 6) -> Lexicon:
    """The lexicon of ``samples`` (``text``, ``label``).

    A term follows at least ``least_contexts`` different words in toxic documents, more if chance
    alone could make some word of the vocabulary do so, and at least twenty times as many as in
    clean ones. Counting contexts keeps copies of one toxic
    document from making terms of all its words. A beginning of four to six letters that at
    least three words share is judged the same way and becomes a stem.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = _WORD.findall((text or "").lower())
                rows.update(zip(words, ["", *words], [label] * len(words), strict=False))
            yield pd.DataFrame(list(rows), columns=["word", "before", "label"])

    seen = materialize(samples.select("text", "label").mapInPandas(contexts, "word string, before string, label int").distinct()
                       .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")), "words")
    stems = (seen.select("toxic", "clean", F.explode(F.expr("transform(sequence(4, 6), n -> left(word, n))")).alias("stem"), F.length("word").alias("n"))
             .where(F.length("stem") < F.col("n")).groupBy(F.concat("stem", F.lit("*")).alias("word"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words")).where("words >= 3").drop("words"))
    words, toxic, clean = seen.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    least = max(least_contexts, math.log(10 * words) / math.log(1 + clean / toxic))
    terms = [r["word"] for r in seen.unionByName(stems).where((F.col("toxic") >= least) & (F.col("toxic") >= 20 * F.col("clean")))
             .select("word").collect()]
    lexicon = Lexicon(terms)
    near = F.pandas_udf(lambda words: words.map(lambda w: lexicon.edits(w) == 1), "boolean")
    ordinary = [r["word"] for r in seen.where((F.col("clean") > 0) & near("word")).select("word").collect()]
    return Lexicon(terms, ordinary)


def choose_samples(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """The texts of up to about ``per_label`` documents of each label, chosen by a hash of the id.

    The chosen ids are few by that bound, so they are broadcast.
    """
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    share = F.lit(0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, int(min(1.0, per_label / n) * 1_000_000)).otherwise(share)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return materialize(docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label")), "toxicity-samples")


def learn_score(docs: DataFrame, labels: DataFrame, per_label: int = 5_000, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The toxicity of ``text_col`` as a column, from 0 to 1; see ``score_toxicity``."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    samples = choose_samples(docs, labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label").dropna(), per_label)
    if samples.where(F.col("text").rlike(r"\p{L}")).agg(F.count_distinct("label")).first()[0] < 2:
        return F.lit(0.0)
    lexicon = learn_lexicon(samples)

    def weights(texts: pd.Series) -> np.ndarray:
        return np.log1p(np.array([weigh(t or "", lexicon) for t in texts], dtype="float64").reshape(-1, 2))

    features = F.pandas_udf(lambda texts: pd.Series(list(weights(texts))), "array<double>")
    model = LogisticRegression(regParam=0.001, maxIter=60).fit(materialize(
        samples.select(array_to_vector(features("text")).alias("features"), "label"), "toxicity-features"))
    slopes, intercept = np.maximum(0.0, model.coefficients.toArray()), model.intercept
    return F.pandas_udf(lambda texts: pd.Series(1 / (1 + np.exp(-(intercept + weights(texts) @ slopes)))), "double")(F.col(text_col).cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 5_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); rows with nulls are ignored. Lexicon and
    weights are learned from at most about ``per_label`` documents of each label. Null and
    empty texts have no terms and get the lowest score. Without samples of both labels
    every score is 0. Other columns are ignored; an empty table gives no rows.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), learn_score(docs, labels, per_label, id_col, text_col).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns stay as they were.

    Each row is judged by its own text, with or without an id.
    """
    return docs.where(learn_score(docs, labels, id_col=id_col, text_col=text_col) < threshold)
