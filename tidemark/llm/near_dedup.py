"""Near-duplicate groups by an LSH forest with exact confirmation.

A document's set holds its distinct word shingles, and two documents are linked
when the Jaccard similarity of their sets reaches a threshold.

1. Every text is reduced to a min-hash signature. Documents with identical sets
   are represented by the one with the smallest id.
2. Each tree of the forest sorts the signatures in its own hash order. Neighbours
   that share a long enough prefix are candidates. The depth adapts to the
   region: dense regions are ordered by their deeper hashes, so neighbours are
   the most alike there. Each document has at most two neighbours in each tree,
   however large its region is.
3. Neighbours whose signatures are far apart are cut, and what stays connected
   forms a family.
4. Inside a family the complete sets are compared, so links that no tree put
   side by side count too. Large families are compared block against block in
   separate tasks, and each task returns at most one link per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.graphs import connected_components, with_previous
from tidemark.llm.rows import leave_out
from tidemark.llm.texts import in_slices, read_texts, shingles
from tidemark.session import materialize

TREES, DEPTH, MIN_PREFIX = 20, 6, 4
BLOCK = 1000


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(items: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One 32-bit min-hash per multiplier over the hashes in ``items``, which may not be empty."""
    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(items), 512):
        part = items[start:start + 512, None] * multipliers
        low = np.minimum(low, (part >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return low


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of shingles, a digest of the whole set, and its signature."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        for batch in in_slices(batches, 2000):
            sets = [shingles(t.lower(), words) for t in read_texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([signature(s, multipliers).byteswap().tobytes() if len(s) else None for s in sets], pa.binary())], schema=schema)

    return materialize(docs.mapInArrow(run, "doc_id long, n_shingles long, set_digest binary, signature binary"), "sketches")


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal min-hashes in two signatures."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint32).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _families(signatures: DataFrame, threshold: float) -> DataFrame:
    """Documents connected by neighbours in some tree, as (``node``, ``component``)."""
    labels = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), F.substring("signature", 1 + 4 * DEPTH * t, 4 * DEPTH).alias("label"))
                                 for t in range(TREES))))
    trees = signatures.select("doc_id", labels.alias("t")).select("doc_id", "t.tree", "t.label")
    prefix = lambda c: F.substring(c, 1, 4 * MIN_PREFIX)
    # A region of one document has no neighbours; most regions are such.
    shared = trees.groupBy("tree", prefix("label").alias("prefix")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    dense = trees.join(shared.select("tree", "prefix"), (trees.tree == shared.tree) & (prefix("label") == shared.prefix), "left_semi")
    near = (with_previous(dense, ["tree", "label", "doc_id"], ["tree", "label", "doc_id"])
            .where((F.col("tree") == F.col("previous.tree")) & (prefix("label") == prefix("previous.label")))
            .select(F.col("previous.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    side = lambda c: signatures.select(F.col("doc_id").alias(c), F.col("signature").alias(f"of_{c}"))
    alike = near.join(side("a"), "a").join(side("b"), "b").where(_agreement("of_a", "of_b") >= threshold - 0.25)
    return connected_components(alike)


def link_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Root index per set after joining all sets with 100 * |A and B| >= percent * |A or B|."""
    sizes = np.array([len(s) for s in sets])
    items, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders = owner[np.argsort(where, kind="stable")]
    starts = np.concatenate(([0], np.cumsum(np.bincount(where, minlength=len(items)))))
    root, first = np.arange(len(sets)), np.concatenate(([0], np.cumsum(sizes)))
    for i in range(len(sets)):
        own = where[first[i]:first[i + 1]]
        counts = np.zeros(len(sets), np.int64)
        for part in np.array_split(own, 1 + len(own) // 4096):
            length = starts[part + 1] - starts[part]
            ends = np.cumsum(length)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[part] - ends + length, length)
            counts += np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero(100 * counts >= percent * (sizes + sizes[i] - counts))
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def _links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) inside families, at most one per document and block pair."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = F.expr("""transform(sequence(0, blocks - 1), other -> struct(
        least(block, other) AS low, greatest(block, other) AS high))""")
    spread = (docs.join(materialize(families.join(sizes, "component"), "families").withColumnRenamed("node", "doc_id"), "doc_id")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("pair", F.explode(pairs)).select("component", "pair", "doc_id", "text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        root = link_within([shingles((t or "").encode().lower(), words) for t in group["text"]], percent)
        lead = pd.Series(ids).groupby(root).transform("min").to_numpy()
        return pd.DataFrame({"a": lead, "b": ids})[lead < ids]

    return spread.groupBy("component", "pair").applyInPandas(link, "a long, b long")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of near-duplicates.

    Texts are compared in lower case (A to Z only) by their distinct shingles of
    ``words`` words; a shorter text is one shingle. Documents are linked when the
    shared shingles are at least ``percent`` per cent of all their shingles.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (true for that smallest id). Null
    texts and texts without words have no shingles and no links. Rows without an id
    are left out. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    sketches = _sketch(docs, words)
    key = ["n_shingles", "set_digest"]
    distinct = materialize(sketches.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-sets")
    families = _families(distinct.select("doc_id", "signature"), percent / 100)
    groups = connected_components(materialize(_links(docs, families, words, percent), "near-links"))
    named = materialize(distinct.select("doc_id", *key).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                        .select(*key, F.coalesce("component", "doc_id").alias("component_id")), "near-groups")
    return (sketches.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Where ids repeat, each row is a document of its own. All columns are returned as they
    were. Rows without an id always stay.
    """
    return leave_out(docs, id_col, lambda rows, key: near_groups(rows, words, percent, key, text_col).where("not kept"))
