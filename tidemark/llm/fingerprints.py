"""Document fingerprints: bottom-k sketches of shingle hashes.

The sketch of a text is the ``k`` smallest distinct hashes of its character shingles.
Sketches of parts merge into the sketch of the whole, and two sketches estimate how
alike their texts are, how far one contains the other, and how many shingles each has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemark.llm.texts import in_slices, mix

K, SHINGLE = 128, 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch(text: str, k: int = K, size: int = SHINGLE) -> np.ndarray:
    """The ``k`` smallest distinct 64-bit hashes of all runs of ``size`` code points, sorted.

    A shorter text is one shingle, and the empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = min(size, len(codes))
    if not size:
        return codes
    hashes = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * _STEP + codes[i:i + len(hashes)]
    hashes = mix(hashes)
    # Repeated shingles can fill the smallest places, so more are taken until k are distinct.
    take = 4 * k
    while take < len(hashes):
        low = np.unique(np.partition(hashes, take)[:take])
        if len(low) >= k:
            return low[:k]
        take *= 4
    return np.unique(hashes)[:k]


def pack_sketch(hashes: np.ndarray) -> str:
    """A sketch as base64 text."""
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def unpack_sketch(text: str) -> np.ndarray:
    """The hashes of a packed sketch."""
    return np.frombuffer(base64.b64decode(text), "<u8")


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of both parts together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(hashes: np.ndarray, k: int = K) -> int:
    """The estimated number of distinct shingles; exact below ``k``."""
    return len(hashes) if len(hashes) < k else round((k - 1) * 2.0**64 / float(hashes[-1]))


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """The estimated share of common shingles among all; two empty sketches are alike."""
    low = merge(a, b, k)
    return float(np.isin(low, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(low) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """The estimated share of the shingles of ``a`` that ``b`` has too; 1 when ``a`` is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / distinct_shingles(a, k))


def fingerprint(text: Column | str) -> Column:
    """The packed sketch of a text column; null counts as empty, which gives an empty string."""
    run = lambda texts: pd.Series([pack_sketch(sketch(t or "")) for t in texts], dtype=object)
    return F.pandas_udf(run, StringType())(text)


def _of_pairs(function, kind) -> Column:
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([function(unpack_sketch(x or ""), unpack_sketch(y or "")) for x, y in zip(a, b, strict=True)], dtype="float64")

    return F.pandas_udf(run, kind)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The resemblance of two packed sketches, from 0 to 1; null counts as empty."""
    return _of_pairs(resemblance, DoubleType())(a, b)


def contained(a: Column | str, b: Column | str) -> Column:
    """How far the text of ``b`` contains that of ``a``, from 0 to 1; null counts as empty."""
    return _of_pairs(containment, DoubleType())(a, b)


def shingle_count(packed: Column | str) -> Column:
    """The estimated number of distinct shingles behind a packed sketch; null counts as empty."""
    run = lambda sketches: pd.Series([distinct_shingles(unpack_sketch(s or "")) for s in sketches], dtype="int64")
    return F.pandas_udf(run, LongType())(packed)


def add_fingerprints(df: DataFrame, fingerprints: Mapping[str, str], likenesses: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and likenesses, with one sketch per text in a single pass.

    ``fingerprints`` maps new columns to the text column they stand for, and ``likenesses`` new columns to
    the two text columns that they compare. The text columns are dropped and all others
    stay. Null counts as empty, and two empty texts are alike. An empty table gives no rows.
    """
    texts = dict.fromkeys([*fingerprints.values(), *(c for pair in likenesses.values() for c in pair)])
    kept = [f for f in df.schema if f.name not in texts]
    schema = StructType([*kept, *(StructField(c, StringType()) for c in fingerprints), *(StructField(c, DoubleType()) for c in likenesses)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            of = {c: [sketch(t or "") for t in batch.column(c).to_pylist()] for c in texts}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array([pack_sketch(s) for s in of[c]], pa.string()) for c in fingerprints.values()),
                 *(pa.array([resemblance(x, y) for x, y in zip(of[a], of[b], strict=True)], pa.float64()) for a, b in likenesses.values())], names=schema.names)

    return df.mapInArrow(run, schema)
