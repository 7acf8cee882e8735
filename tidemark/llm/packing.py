"""Pack token sequences by minimum bin slack.

For each bin, a subset-sum over the available lengths, held as the bits of one
integer, finds the fullest combination that fits, and the combination is removed.
Pieces of equal length are interchangeable, so the search runs over the histogram
of lengths. A combination is applied as often as the histogram allows, which uses
up at least one length each time. Its work therefore depends on the bin size, not on
the number of pieces, and Spark assigns the pieces to the places found.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import free_prefix
from tidemark.llm.texts import in_slices, read_texts
from tidemark.session import materialize

SHARDS = 4096


def fullest(counts: dict[int, int], size: int) -> list[int]:
    """The lengths of a combination that leaves the least slack, the largest piece included.

    Longer lengths are tried first, so the search ends early when a few pieces fill the bin.
    """
    largest = max(counts)
    size -= largest
    reach, steps, limit = 1, [], (1 << (size + 1)) - 1
    for length in sorted((n for n in counts if n <= size), reverse=True):
        left = min(counts[length] - (length == largest), size // length)
        multiple = 1
        while left and not reach >> size & 1:  # multiples 1, 2, 4, ... stand for every count up to the limit
            take = min(multiple, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & limit
            left, multiple = left - take, multiple * 2
        if reach >> size & 1:
            break
    total, found = reach.bit_length() - 1, [largest]
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            found += [length] * take
            total -= length * take
    return found


def plan_bins(counts: dict[int, int], size: int) -> Iterator[tuple[int, int, dict[int, int]]]:
    """(first bin, number of bins, pieces of each length in every such bin), until all are placed."""
    left, at = {length: n for length, n in counts.items() if n}, 0
    while left:
        chosen = Counter(fullest(left, size))
        times = min(left[length] // n for length, n in chosen.items())
        yield at, times, dict(chosen)
        at += times
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]


def pack(pieces: DataFrame, size: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset``, packed into few sequences of at most ``size``.

    The pieces of a sequence lie side by side from 0. Lengths must be between 1 and
    ``size``; other columns are kept. An empty table gives no rows. The driver holds
    one number per distinct length, at most ``size`` of them.
    """
    own = free_prefix(pieces)
    row, shard, length, base, nth, runs, run = added = [own + name for name in ("row", "shard", "length", "base", "nth", "runs", "run")]
    held = (materialize(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
            .withColumns({shard: F.pmod(row, F.lit(SHARDS)), length: F.col(length_col).cast("long")}))
    parts = held.groupBy(length, shard).agg(F.count("*").alias("n"))
    counts = {r[length]: r["n"] for r in parts.groupBy(length).agg(F.sum("n").alias("n")).collect()}
    rows, used = [], Counter()
    for first, times, chosen in plan_bins(counts, size):
        offset = 0
        for n_tokens, n in sorted(chosen.items(), reverse=True):
            rows.append((n_tokens, used[n_tokens], first, n, offset))
            used[n_tokens] += n * times
            offset += n_tokens * n
    places = held.sparkSession.createDataFrame(rows, f"{length} long, first_rank long, first_bin long, per_bin long, base long")
    # The pieces of a length are ranked in shards, so that a very common length is not ordered in one task.
    earlier = Window.partitionBy(length).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(length, shard, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(base))
    within = Window.partitionBy(length, shard).orderBy(row)
    ranked = held.withColumn(nth, F.row_number().over(within) - 1).join(bases, [length, shard]).withColumn(nth, F.col(base) + F.col(nth))
    listed = places.groupBy(length).agg(F.sort_array(F.collect_list(F.struct("first_rank", "first_bin", "per_bin", "base"))).alias(runs))
    of_run = F.element_at(F.filter(runs, lambda r: r["first_rank"] <= F.col(nth)), -1)
    later = F.col(nth) - F.col(run)["first_rank"]
    return (ranked.join(F.broadcast(listed), length).withColumn(run, of_run)
            .withColumn("sequence_id", (F.col(run)["first_bin"] + F.floor(later / F.col(run)["per_bin"])).cast("long"))
            .withColumn("offset", (F.col(run)["base"] + later % F.col(run)["per_bin"] * F.col(length)).cast("long"))
            .drop(*added))


def arrange(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece, so that the bins follow the order of the pieces.

    The longest pieces of alike bins are taken evenly from those left of their length, and
    each is joined by the nearest pieces of the other lengths. The bins are numbered by the
    mean position of what they hold.
    """
    values, counts = np.unique(lengths, return_counts=True)
    left = dict(zip(values.tolist(), np.split(np.argsort(lengths, kind="stable"), np.cumsum(counts)[:-1]), strict=True))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for first, times, chosen in plan_bins(dict(zip(values.tolist(), counts.tolist(), strict=True)), size):
        near, offset = None, 0
        for length, n in sorted(chosen.items(), reverse=True):
            free, steps = left[length], np.arange(times * n)
            if near is None:
                at = (2 * steps + 1) * len(free) // (2 * times * n)
                near = free[at[::n]]
            else:
                wanted = np.maximum(np.searchsorted(free, np.repeat(near, n)) - n // 2, 0)
                # Each piece once: later ones move on, and back again where the pieces end.
                at = np.minimum(np.maximum.accumulate(wanted - steps) + steps, len(free) - times * n + steps)
            bins[free[at]], offsets[free[at]] = first + steps // n, offset + steps % n * length
            left[length] = np.delete(free, at)
            offset += length * n
    middle = np.bincount(bins, lengths * np.arange(len(lengths))) / np.bincount(bins, lengths)
    return np.argsort(np.argsort(middle, kind="stable"))[bins], offsets


def pack_in_order(pieces: DataFrame, size: int, slot_col: str, rank_col: str, group: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` packed as by ``pack``, with sequences that follow the order of ``slot_col`` and ``rank_col``.

    The order is cut into groups that fill about ``group`` sequences. Each group is packed by itself, so no
    piece moves farther than its group, at the cost of about one partly filled sequence per group.
    ``slot_col`` holds whole numbers from 0, each with few pieces compared to a group.
    """
    row = free_prefix(pieces) + "row"
    held = materialize(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    narrow = held.select(F.col(row).alias("row"), F.col(slot_col).alias("slot"), F.col(rank_col).alias("rank"), F.col(length_col).cast("long").alias("length"))
    # Running length over the slots in two steps, so that they are not ordered in one task.
    slots = narrow.groupBy("slot").agg(F.sum("length").alias("size"))
    last = slots.agg(F.max("slot")).first()[0] or 0
    slots = slots.withColumn("shard", F.floor(F.col("slot") * SHARDS / (last + 1)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    bases = slots.groupBy("shard").agg(F.sum("size").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before(Window.orderBy("shard"))), F.lit(0)).alias("base"))
    start = F.col("base") + F.coalesce(F.sum("size").over(before(Window.partitionBy("shard").orderBy("slot"))), F.lit(0))
    groups = slots.join(bases, "shard").select("slot", F.floor(start / (size * group)).alias("group"))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("slot", "ascending"), ("rank", "ascending"), ("row", "ascending")])
        bins, offsets = arrange(table.column("length").to_numpy(), size)
        return pa.table({"row": table.column("row"), "group": table.column("group"), "bin": bins, "offset": offsets})

    placed = materialize(narrow.join(groups, "slot").groupBy("group").applyInArrow(place, "row long, group long, bin long, offset long"), "places")
    # One row per group.
    firsts = placed.groupBy("group").agg((F.max("bin") + 1).alias("bins")).select(
        "group", F.coalesce(F.sum("bins").over(before(Window.orderBy("group"))), F.lit(0)).alias("first"))
    places = placed.join(firsts, "group").select(F.col("row").alias(row), (F.col("first") + F.col("bin")).alias("sequence_id"), "offset")
    return held.join(places, row).drop(row)


class WordTokenizer:
    """Token ids of UTF-8 texts, with each word encoded once and remembered.

    It suits tokenizers that ignore case, drop white space and cut runs of letters from
    what stands beside them. Their added tokens, such as an end marker, are found inside
    words as usual.
    """

    def __init__(self, path: str, remember: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.remember = Tokenizer.from_file(path), remember
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        # An added token counts only in its own case.
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > self.remember:
            self.known, new = {}, set().union(*words)
        self._learn(new)
        find = self.known.__getitem__
        return [np.frombuffer(b"".join(map(find, of_text)), "<u4") for of_text in words]

    def _learn(self, words: set[bytes]) -> None:
        marked = {w for w in words if w[-1:] in b",." and _LETTERS.fullmatch(w, 0, len(w) - 1)}
        whole = (words - marked | {w[:-1] for w in marked} | {w[-1:] for w in marked}).difference(self.known)
        plain = [w for w in whole if _LETTERS.fullmatch(w)]
        for start in range(0, len(plain), 500):
            some = plain[start:start + 500]
            encoding = self.tokenizer.encode(b" ".join(some).decode(), add_special_tokens=False)
            ends = np.cumsum(4 * np.bincount(encoding.word_ids, minlength=len(some))).tolist()
            ids = np.array(encoding.ids, "<u4").tobytes()
            self.known.update((word, ids[a:b]) for word, a, b in zip(some, [0, *ends], ends, strict=False))
        rest = list(whole.difference(plain))
        for word, encoding in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]


#: a to z and the letters of the second half of Latin-1, in UTF-8.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def tokenize(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text",
             keep: Sequence[str] = ()) -> DataFrame:
    """Token pieces of at most ``size`` ids, each document's ids followed by ``end_id``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` and those of the document named in ``keep``. Only documents with more than ``size`` ids are cut, and their
    last piece may be shorter. A null text counts as empty and has just ``end_id``.
    ``tokenizer_path`` names a file that every executor has, for a tokenizer that never
    joins text across white space.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in in_slices(batches, 200):
            rows = []
            encoded = tokenizer.encode(read_texts(batch, "text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype(np.int32)
                rows += [(doc_id, i, start, len(part := ids[start:start + size]), part) for i, start in enumerate(range(0, len(ids), size))]
            columns = list(zip(*rows, strict=True))
            ends = np.cumsum([0, *columns[3]], dtype=np.int32)
            of_doc = pa.array(np.cumsum(np.equal(columns[1], 0)) - 1)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns[:4], schema.types)),
                                              pa.ListArray.from_arrays(ends, np.concatenate(columns[4])),
                                              *(batch.column(c).take(of_doc) for c in keep)], names=[*schema.names, *keep])

    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
            .mapInArrow(run, f"doc_id long, piece int, start long, length long, ids array<int>{kept}"))


def ids_crc32(ids: pd.Series) -> pd.Series:
    """The CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in ids], dtype="int64")
