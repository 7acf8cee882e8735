"""Quality scores from a sparse ensemble of rules over text statistics.

A random forest is grown on labelled documents. Every path from a root to a node is a
rule, a conjunction of bounds on statistics. A logistic regression with a lasso penalty
weighs the rules and sets most weights to zero. The remaining rules are compiled into
one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import in_slices, read_texts, word_bounds, word_hashes
from tidemark.session import materialize

STATISTICS = ("bytes", "words", "word_bytes", "upper", "digit", "mark", "other_mark", "high", "line_words",
              "distinct_words", "top_word", "repeated_next", "single_bytes", "distinct_runs")
Rule = tuple[tuple[int, bool, float], ...]


def text_statistics(data: bytes) -> list[float]:
    """The ``STATISTICS`` of a UTF-8 text: sizes and shares, all 0 for an empty text."""
    starts, ends = word_bounds(data)
    n, size = len(starts), len(data)
    if not n:
        return [float(size)] + [0.0] * (len(STATISTICS) - 1)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = word_hashes(data, (starts, ends))
    counts = np.unique(words, return_counts=True)[1]
    common = seen[[ord(c) for c in ".,;:'\"?-"]].sum()
    marks = seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()
    pairs = np.unique(words[1:] ^ (words[:-1] << np.uint64(1)))
    return [float(x) for x in (
        size, n, (ends - starts).mean(), seen[65:91].sum() / size, seen[48:58].sum() / size, common / n, (marks - common) / n,
        seen[128:].sum() / size, n / (1 + seen[10]), len(counts) / n, counts.max() / n,
        (words[1:] == words[:-1]).mean() if n > 1 else 0.0, (ends - starts == 1).mean(), len(pairs) / max(1, n - 1))]


def add_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text, kept in the shared folder."""
    names = ["doc_id", *STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            rows = np.array([text_statistics(t) for t in read_texts(batch, "text")]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in rows.T)], names)

    return materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                       .mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)), "statistics")


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node in the printed form of a Spark tree ensemble.

    A condition (statistic, above, bound) stands for a value above the bound, or at most the bound.
    """
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(m[2]), m[3] == ">", float(m[4])))]
            rules[tuple(sorted({c for _, c in path}))] = None
        elif line.lstrip().startswith("Tree "):
            path = []
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    held = F.lit(True)
    for i, above, bound in rule:
        held = held & (F.col(STATISTICS[i]) > bound if above else F.col(STATISTICS[i]) <= bound)
    return held.cast("double")


def fit_rules(samples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and non-zero rule weights for ``samples``, the statistics with a ``label`` of 0 or 1.

    Without samples of both labels there are no rules, and the intercept is 0.
    """
    counts = {row["label"]: row["count"] for row in samples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return 0.0, {}
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(samples).select("features", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7).fit(features)
    rules = tree_rules(forest.toDebugString)
    held = samples.select(F.col("label").cast("double"), *(rule_column(r).alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("features", "label")
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(materialize(held, "rules"))
    return model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w}


def score_column(intercept: float, weights: dict[Rule, float]) -> Column:
    """The probability of label 1 as an expression over the statistics."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + weight * rule_column(rule)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, max_samples: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with nulls are ignored. The rules are
    fitted on about ``max_samples`` of them at most, chosen by a hash of the id. Null and
    empty texts are scored from their statistics, all 0. Other columns are ignored, and
    an empty table gives no rows.
    """
    known = add_statistics(docs, id_col, text_col)
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label").dropna()
    share = min(1.0, max_samples / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    samples = materialize(known.join(chosen, "doc_id"), "quality-samples")
    return known.select("doc_id", score_column(*fit_rules(samples)).alias("score"))
