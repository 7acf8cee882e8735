"""Ranked lexical search for many queries at once, with sketches that spare most exact scoring.

The impact of a term on a document grows with how often it occurs there and falls with the length of the
document. Each document's impacts are folded into a sketch: a term is hashed to one of its
places, which holds the largest impact that fell there. What the sketch has for the terms
of a query is at least what the document really has, so the weighted sum bounds its score. A task
looks up all queries in a block of sketches, then scores documents exactly by falling bound, and stops where
the bound is below the worst of the best scores found so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ranking import best_rows
from tidemark.llm.texts import in_slices, read_texts
from tidemark.session import materialize

BUCKETS = 4096
BLOCK_TERMS = 200_000
_APART = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(_APART, b" " * len(_APART))


def terms_of(data: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are lower-cased."""
    return data.translate(_PLAIN).lower().split()


def term_weight(documents: int, having: int) -> int:
    """The weight of a term that ``having`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def impact(tf, length_factor):
    """How much ``tf`` occurrences of a term count in a document with that length factor."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length_factor)


def length_factor(terms: int, documents: int, all_terms: int) -> int:
    """100 for a document of average length, and 10 at least."""
    return 10 + 90 * terms * documents // all_terms


class Query:
    """The weighted terms of one item, and the best documents that a task has found for it."""

    def __init__(self, weights: Mapping[bytes, int], top: int, buckets: int) -> None:
        self.weights, self.top = {t: w for t, w in weights.items() if w > 0}, top
        self.places = np.fromiter((hash(t) % buckets for t in self.weights), np.int64)
        self.factors = np.fromiter(self.weights.values(), np.float64)
        self.best: list[tuple[int, int]] = []

    def least(self) -> int:
        """What a document has to reach to be among the best."""
        return self.best[0][0] if len(self.best) == self.top else 1

    def search(self, sketches: np.ndarray, docs: list[tuple[int, int, Counter]]) -> None:
        """Score the documents of a block whose bound is high enough, the most promising first."""
        bounds = self.factors @ sketches[self.places]
        hopeful = np.flatnonzero(bounds >= self.least())
        for i in hopeful[np.argsort(-bounds[hopeful], kind="stable")]:
            if bounds[i] < self.least():
                return
            doc_id, factor, found = docs[i]
            score = sum(w * impact(found[t], factor) for t, w in self.weights.items() if t in found)
            if score > 0:
                (heapq.heappush if len(self.best) < self.top else heapq.heappushpop)(self.best, (score, -doc_id))


def sketch(found: Counter, factor: int, buckets: int = BUCKETS) -> np.ndarray:
    """The largest impact in each bucket."""
    places = np.fromiter((hash(t) % buckets for t in found), np.int64, len(found))
    impacts = impact(np.fromiter(found.values(), np.int64, len(found)), factor)
    folded = np.zeros(buckets)
    np.maximum.at(folded, places, impacts)
    return folded


def _statistics(docs: DataFrame, terms: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have terms, how many terms they have, and how many documents have each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, length = Counter(), 0, 0
        for batch in in_slices(batches):
            for text in read_texts(batch, "text"):
                words = terms_of(text)
                documents += bool(words)
                length += len(words)
                having.update(terms.intersection(words))
        # Terms are never empty or blank, so these names are free.
        rows = {b"": documents, b" ": length, **having}
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.binary()), pa.array(list(rows.values()), pa.int64())], names=["term", "n"])

    sums = {bytes(r["term"]): r["n"] for r in docs.select("text").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.pop(b"", 0), sums.pop(b" ", 0), sums


def _search_block(docs: DataFrame, items: dict[int, set[bytes]], top: int, buckets: int) -> DataFrame:
    documents, length, having = _statistics(docs, frozenset().union(*items.values()))
    weights = {item: {t: term_weight(documents, having[t]) for t in terms if t in having} for item, terms in items.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {item: Query(w, top, buckets) for item, w in weights.items()}
        block, size = [], 0

        def search() -> None:
            sketches = np.stack([sketch(found, factor, buckets) for _, factor, found in block], axis=1)
            for query in queries.values():
                query.search(sketches, block)

        for batch in in_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), read_texts(batch, "text"), strict=True):
                if words := terms_of(text):
                    block.append((doc_id, length_factor(len(words), documents, length), Counter(words)))
                    size += len(words)
                if size >= BLOCK_TERMS or len(block) >= 512:
                    search()
                    block, size = [], 0
        if block:
            search()
        rows = [(item, -negative, score) for item, query in queries.items() for score, negative in query.best]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc_id", "score"), r, strict=True)) for r in rows],
                                         schema=pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return materialize(docs.mapInArrow(run, "item long, doc_id long, score long"), "found")


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_chars: int = 4_000_000, buckets: int = BUCKETS,
           item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for the text of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score sums, over the item's distinct terms, the weight of the term times its
    ``impact``. Equal scores rank by ascending id, and documents without any of the terms are left out. Every document counts in
    the statistics and is searched. Items are taken in blocks of about ``block_chars``
    characters, so their number has no limit, and each block reads the documents twice. With more ``buckets``, the
    bounds are closer and the sketches larger; the result is the same.

    Rows of ``items`` with the same id are one item with the terms of all. Null, empty and termless texts match nothing. ``id_col``
    should be a unique integer; rows without an id are left out, each row of a repeated id is
    ranked on its own, other columns are ignored, and empty tables give no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    texts = items.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).orderBy("item_id")
    out, ids, block, size = [], [], {}, 0
    for row in texts.toLocalIterator():
        if not ids or ids[-1] != row["item_id"]:
            if size >= block_chars:
                out.append(_search_block(docs, block, top, buckets))
                block, size = {}, 0
            ids.append(row["item_id"])
        block.setdefault(len(ids) - 1, set()).update(terms_of(row["text"].encode()))
        size += len(row["text"])
    out.append(_search_block(docs, block, top, buckets))
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {texts.schema['item_id'].dataType.simpleString()}")
    ranked = best_rows(found, ["item"], [F.desc("score"), F.asc("doc_id")], top)
    return ranked.join(names, "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
