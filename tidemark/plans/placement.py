"""Place rows in consecutive batches by looking up their order columns in a table of bounds.

A batch is known by the last (cursor, keys) it takes. The bounds of all batches are one sorted table that
every task gets, and each row finds its batch there by binary search. Rows therefore need no sorting to be placed, and
always get the same batch. Only the order columns visit Python, in Arrow batches: a binary search in
SQL functions took many times as long. The table holds ``MAX_BATCHES`` bounds at most; callers
place longer backlogs in several rounds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value
from tidemark.operators.chunking import transport

MAX_BATCHES = 100_000


def place(rows: DataFrame, order: Sequence[str], bounds: DataFrame, name: str = "batch_id") -> DataFrame:
    """``rows`` with the number (from 1) of the first bound at or above them; rows above all bounds are left out.

    ``order`` is the cursor and its keys, all without nulls. ``bounds`` has these columns
    too, and at most ``MAX_BATCHES`` distinct rows.
    """
    parts = lambda df: [offset_value(df, order[0]), *(transport(df, k) for k in order[1:])]
    ends = sorted(tuple(r) for r in bounds.select(*parts(bounds)).limit(MAX_BATCHES + 1).collect())
    if len(ends) > MAX_BATCHES:
        raise ValueError(f"more than {MAX_BATCHES} bounds; place the rows in several rounds")
    cursors, keys = np.array([e[0] for e in ends], np.int64), [e[1:] for e in ends]

    def find(cursor: pd.Series, *own: pd.Series) -> pd.Series:
        values = cursor.to_numpy(np.int64)
        found, upto = np.searchsorted(cursors, values, "left"), np.searchsorted(cursors, values, "right")
        if own:
            # The keys decide only where a batch ends within the row's cursor value.
            tied = np.flatnonzero(upto > found)
            found[tied] = [bisect_left(keys, key, low, high) for key, low, high in zip(
                zip(*(k.iloc[tied].tolist() for k in own), strict=True), found[tied].tolist(), upto[tied].tolist(), strict=True)]
        return pd.Series(found + 1)

    return rows.withColumn(name, F.pandas_udf(find, "long")(*parts(rows))).where(F.col(name) <= len(ends))
