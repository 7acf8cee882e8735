"""Find long passages that documents share, by the hashes of all their windows.

1. A minimiser scheme selects word positions by content: of each ``run`` neighbouring
   runs of words, the one with the smallest hash. Every window of the wanted length
   is assigned the run selected in its beginning, the same one wherever the window occurs.
2. Only windows whose run occurs in several documents are retained, since no other
   window can be shared.
3. A window found in two or more documents is a match. Documents are never compared in
   pairs, so text that very many of them share costs no more than other text.
4. Overlapping matches of a document are merged, which gives passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import in_slices, read_texts, run_hashes, word_hashes
from tidemark.session import materialize


def window_runs(words: np.ndarray, run: int, least_words: int) -> np.ndarray:
    """For each window of ``least_words`` words, the smallest hash among its first ``run`` runs of ``run`` words."""
    windows = len(words) - least_words + 1
    if windows <= 0:
        return np.empty(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(run_hashes(words, run), run)[:windows].min(axis=1).view(np.int64)


def _windows(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """The retained windows: ``window`` and ``run`` (hashes), ``doc_id`` and ``at``, the window's first word."""
    seeds = pa.schema([("doc_id", pa.int64()), ("key", pa.int64())])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1000):
            keys = [np.unique(window_runs(word_hashes(t), run, least_words)) for t in read_texts(batch, "text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), list(map(len, keys)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate([np.empty(0, np.int64), *keys]))], schema=seeds)

    found = materialize(docs.mapInArrow(select, "doc_id long, key long"), "runs")
    shared = materialize(found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key"), "shared-runs")
    wanted = found.join(shared, "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            for doc_id, text, keys in zip(batch.column("doc_id").to_pylist(), read_texts(batch, "text"), batch.column("keys"), strict=True):
                words = word_hashes(text)
                runs = window_runs(words, run, least_words)
                at = np.flatnonzero(np.isin(runs, keys.values.to_numpy()))
                windows = run_hashes(words, least_words)[at].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(windows), pa.array(runs[at].astype(np.int32)), pa.array(np.full(len(at), doc_id)),
                                                  pa.array(at.astype(np.int32))], names=["window", "run", "doc_id", "at"])

    return docs.join(wanted, "doc_id").mapInArrow(cut, "window long, run int, doc_id long, at int")


def shared_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that another document has too.

    One row per passage: ``doc_id``, ``start_word`` and ``end_word`` (from 0, end exclusive) and
    ``other_id``, the smallest id among the other documents that have a part of it of
    ``least_words`` words. Words are separated by white space and compared by 96 bits of
    hashes a window; overlapping passages are merged. Null, empty and short texts have
    no passages, rows without an id are left out, other columns are ignored, and an
    empty table gives no rows.
    """
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .where("doc_id is not null"))
    windows = materialize(_windows(docs, least_words // 2, least_words), "windows")
    shared = windows.groupBy("window", "run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    found = materialize(windows.join(shared, ["window", "run"]), "shared-windows")
    # The first document of a window is matched with the second, and all others with the first.
    first = (found.groupBy("window", "run", "low")
             .agg(F.min(F.when(F.col("doc_id") > F.col("low"), F.col("doc_id"))).alias("other_id"),
                  F.collect_list(F.when(F.col("doc_id") == F.col("low"), F.col("at"))).alias("places"))
             .select(F.col("low").alias("doc_id"), F.explode("places").alias("at"), "other_id"))
    matches = found.where("doc_id > low").select("doc_id", "at", F.col("low").alias("other_id")).unionByName(first)
    by_start = Window.partitionBy("doc_id").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag("at").over(by_start) + least_words, F.lit(True))
    return (matches.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(by_start))
            .groupBy("doc_id", "passage")
            .agg(F.min("at").alias("start_word"), (F.max("at") + least_words).alias("end_word"), F.min("other_id").alias("other_id"))
            .drop("passage"))
