"""Phrases whose words occur together far more often than chance would have them.

1. Words, and then phrases of words that are frequent themselves, are dealt to hash partitions. Each
   partition keeps a Misra-Gries summary of its part. Its capacity exceeds the mass of the
   partition divided by the least frequency, so every phrase that is frequent enough is still in it at the end.
2. What the summaries hold becomes a bit table of fixed size. A second pass counts exactly
   all phrases that the table lets through, and true counts decide.
3. Each frequent phrase is scored by its weakest cut into two parts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ranking import best_rows
from tidemark.llm.texts import in_slices, mix, read_texts, word_hashes
from tidemark.session import materialize

_ENDS, _BREAK = b".,;:!?\n\x0b\x0c\r", b"."
_PLAIN = bytes.maketrans(_ENDS + b"\t", _BREAK * len(_ENDS) + b" ")
_WORDS = r"[^\x20\x09-\x0D.,;:!?]+"
_STEP = np.uint64(0x9E3779B97F4A7C15)
CHUNK_WORDS = 1 << 20
FILTER_BITS = 26
#: A task adds up the counts of so many phrases before it passes them on.
HELD_PHRASES = 500_000
PHRASE_PARTS = 256
_KEY_BITS = 24


class Chunk:
    """The words of many texts as numbers; 0 stands where no phrase may pass.

    The same word of two languages has two numbers.
    """

    def __init__(self) -> None:
        fresh = count(1)
        self.numbers: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(fresh.__next__, {_BREAK: 0}))
        self.parts: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        """Append a text, of which a few MB at a time are split into words."""
        text, numbers, start = text.lower().translate(_PLAIN), self.numbers[lang], 0
        while start < len(text):
            end = start + (4 << 20)
            end = text.find(b" ", end) if end < len(text) else -1
            words = text[start:end if end > 0 else len(text)].replace(_BREAK, b" . ").split()
            self.parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            self.size += len(words)
            start = end if end > 0 else len(text)
        self.parts.append(np.zeros(1, np.int64))

    def vocabulary(self) -> tuple[list[bytes], np.ndarray, list[str]]:
        """Word, hash and language of each number."""
        words, langs, hashes = [b""], [""], [np.zeros(1, np.uint64)]
        for lang, numbers in self.numbers.items():
            own = [w for w in numbers if w != _BREAK]
            words += own
            langs += [lang] * len(own)
            hashes.append(mix(word_hashes(b" ".join(own)) + word_hashes(b"lang:" + lang.encode())[0]))
        places = np.concatenate([[0], *(np.fromiter((n for n in v.values() if n), np.int64) for v in self.numbers.values())])
        order = np.argsort(places)
        return [words[i] for i in order], np.concatenate(hashes)[order], [langs[i] for i in order]


def chunks(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[Chunk]:
    """The texts of a task in chunks of about so many words."""
    chunk = Chunk()
    for batch in in_slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), read_texts(batch, "text"), strict=True):
            chunk.add(lang, text)
            if chunk.size >= words:
                yield chunk
                chunk = Chunk()
    if chunk.size:
        yield chunk


Keep = Callable[[int, np.ndarray], np.ndarray]


def count_phrases(ids: np.ndarray, word_hash: np.ndarray, longest: int, keep: Keep) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: where each distinct phrase first occurs, its hash and its exact count.

    Only phrases for which ``keep(size, hashes)`` holds are returned and made longer, because no
    phrase is more frequent than any part of it.
    """
    at = np.flatnonzero(ids)
    codes = ids[at]
    for size in range(1, longest + 1):
        if not len(at):
            return
        _, first, same, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        hashes = word_hash[ids[first]]
        for i in range(1, size):
            hashes = mix(hashes * _STEP + word_hash[ids[first + i]])
        kept = keep(size, hashes)
        yield size, first[kept], hashes[kept], counts[kept]
        going = kept[same]
        at, same = at[going], same[going]
        starts = np.zeros(len(ids) + 1, bool)
        starts[at] = True
        going = starts[at + 1]
        at = at[going]
        codes = same[going] * len(word_hash) + ids[at + size]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32 as their low bytes, then their next bytes, and so on, which compresses small ones well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers again."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class Summary:
    """A Misra-Gries summary of weighted keys.

    It holds about ``capacity`` counters. To make room it lowers all counters by the same amount and
    drops those at zero. It would rather hold more than lower them by ``least`` in all, so
    a key with a weight of ``least`` is never lost, however the mass is spread.
    """

    def __init__(self, capacity: int, least: int) -> None:
        self.capacity, self.least, self.lowered = capacity, least, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in keys with their counts, or the counters of another summary."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, 1 << 16):
            self.merge()

    def merge(self) -> None:
        """Join what is waiting with the counters, and make room."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts[order], first)
        over = len(keys) - self.capacity
        if over > 0:
            by = int(np.partition(counts, over - 1)[over - 1])
            if self.lowered + by < self.least:
                self.lowered += by
                counts = counts - by
                keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """All keys whose weight may be ``least`` or more."""
        self.merge()
        return self.keys[self.counts + self.lowered >= self.least]


def _bit_test(table: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Whether the bit of each hash is set."""
    bits = np.frombuffer(table, np.uint8)

    def test(hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)

    return test


def frequent_table(docs: DataFrame, least: int, mass: int, longest: int, words: bytes | None = None, chunk_words: int = CHUNK_WORDS) -> bytes:
    """A table of 2 ** ``FILTER_BITS`` bits with the bit of every frequent word set, or phrase once ``words`` is known.

    ``mass`` is at least the number of occurrences. The top bits of a hash name its partition, so each partition fills a stretch of the table.
    """
    part_bits = min(max(math.ceil(math.log2(max(mass, 1))) - 28, 8), FILTER_BITS - 3)
    # Twice the average, since partitions differ a little; a summary outgrows this before it loses anything.
    capacity = 2 * mass // (least << part_bits) + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _bit_test(words) if words else None
        keep = lambda size, hashes: known(hashes) if known and size == 1 else np.ones(len(hashes), bool)
        for chunk in chunks(batches, chunk_words):
            found = [(h, c) for size, _, h, c in count_phrases(np.concatenate(chunk.parts), chunk.vocabulary()[1], longest, keep) if size > 1 or not known]
            hashes, counts = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)]), np.concatenate([c for _, c in found] or [np.empty(0, np.int64)])
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            # The bits after those of the partition. Phrases that agree in all of them are counted as one here, which loses none.
            keys = (hashes >> np.uint64(64 - part_bits - _KEY_BITS)).astype(np.int64) & ((1 << _KEY_BITS) - 1)
            parts, starts = np.unique(hashes >> np.uint64(64 - part_bits), return_index=True)
            ends = [*starts[1:], len(hashes)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(parts.astype(np.int32)),
                "keys": pa.array([pack(np.diff(keys[a:b], prepend=0)) for a, b in zip(starts, ends, strict=False)], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in zip(starts, ends, strict=False)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = defaultdict(lambda: Summary(capacity, least))
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "counts")), strict=True):
                summaries[part].add(np.cumsum(unpack(keys)), unpack(counts))
        for part, summary in summaries.items():
            stretch = np.zeros(1 << (FILTER_BITS - part_bits), np.uint8)
            stretch[summary.frequent() >> (_KEY_BITS - FILTER_BITS + part_bits)] = 1
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(stretch).tobytes()], pa.binary())})

    stretches = (docs.mapInArrow(summarise, "part int, keys binary, counts binary").repartition("part")
                 .mapInArrow(merge, "part int, bits binary"))
    table, size = bytearray(1 << (FILTER_BITS - 3)), 1 << (FILTER_BITS - part_bits - 3)
    for row in stretches.collect():
        table[row["part"] * size:(row["part"] + 1) * size] = row["bits"]
    return bytes(table)


def packed_counts(held: Counter) -> pa.RecordBatch:
    """Counts by (language, phrase) in one row for each language and part of its phrases, which is smaller than a row for each phrase."""
    parts = defaultdict(list)
    for (lang, phrase), n in held.items():
        parts[lang, crc32(phrase) % PHRASE_PARTS].append((phrase, n))
    phrases, counts = [], []
    for part in parts.values():
        part.sort()
        phrases.append(b"\n".join([p for p, _ in part]))
        counts.append(pack(np.array([n for _, n in part])))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang for lang, _ in parts], pa.string()), "part": pa.array([i for _, i in parts], pa.int32()),
                                       "phrases": pa.array(phrases, pa.binary()), "counts": pa.array(counts, pa.binary())})


def total_counts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The phrases that all packed counts together have ``least`` times or more, with their total."""
    totals: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, phrases, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrases", "counts")), strict=True):
            held = totals[lang]
            for phrase, n in zip(phrases.split(b"\n"), unpack(counts).tolist(), strict=True):
                held[phrase] += n
    for lang, held in totals.items():
        frequent = [(phrase, n) for phrase, n in held.items() if n >= least]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(frequent), pa.string()), "phrase": pa.array([p for p, _ in frequent], pa.binary()).cast(pa.string()),
            "size": pa.array([p.count(b" ") + 1 for p, _ in frequent], pa.int32()), "count": pa.array([n for _, n in frequent], pa.int64())})


def frequent_phrases(docs: DataFrame, least: int, longest: int, mass: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and exact ``count`` of all phrases that occur ``least`` times or more."""
    words = frequent_table(docs, least, mass, 1, chunk_words=chunk_words)
    phrases = frequent_table(docs, least, mass * (longest - 1), longest, words, chunk_words) if longest > 1 else words

    def count_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = (_bit_test(words), _bit_test(phrases)), Counter()
        for chunk in chunks(batches, chunk_words):
            ids = np.concatenate(chunk.parts)
            names, hashes, langs = chunk.vocabulary()
            for size, first, _, counts in count_phrases(ids, hashes, longest, lambda size, hashes: known[size > 1](hashes)):
                for at, n in zip(first.tolist(), counts.tolist(), strict=True):
                    numbers = ids[at:at + size].tolist()
                    held[langs[numbers[0]], b" ".join([names[i] for i in numbers])] += n
            if len(held) >= HELD_PHRASES:
                yield packed_counts(held)
                held.clear()
        if held:
            yield packed_counts(held)

    counted = docs.mapInArrow(count_exactly, "lang string, part int, phrases binary, counts binary").repartition("lang", "part")
    return materialize(counted.mapInArrow(lambda batches: total_counts(batches, least), "lang string, phrase string, size int, count long"), "phrases")


def _part(start: Column | int, size: Column | int) -> Column:
    """Some words of the phrase, joined again."""
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    A phrase has 2 to ``longest`` words, does not reach across ``.,;:!?`` or a line end, and occurs ``least`` times or
    more. Only A-Z are lower-cased. With ``a`` occurrences of the phrase, ``l`` of its first words, ``r`` of the others and ``n`` words in
    the language, a cut scores ``1000 * a * n div (l * r)``; the lowest cut counts, the earliest of equal ones.
    Phrases that only occur inside one longer phrase are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. All arithmetic is exact for counts
    under 10 ** 15. Null and empty texts have no words, a null language is ``und``, repeated rows
    count each time, other columns are ignored, and an empty table gives no rows. Tasks
    count ``chunk_words`` words at a time, which changes only their memory.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    totals = materialize(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORDS))).cast("long").alias("n")), "word-totals")
    counts = frequent_phrases(docs, least, longest, totals.agg(F.sum("n")).first()[0] or 0, chunk_words)

    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " ", -1)).withColumnRenamed("count", "a")
    parts = lambda side: counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0]))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
            .join(parts("left"), ["lang", "left"]).join(parts("right"), ["lang", "right"]).join(totals, "lang"))
    scored = cuts.withColumn("score", F.expr("(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    best = (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
            .select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score"))
    # A phrase inside a longer one with the same count is inside one that has a single word more.
    inside = (phrases.where("size > 2").select("lang", "a", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"))
              .distinct())
    own = best.join(inside, ["lang", "phrase", "a"], "left_anti")
    ranked = best_rows(own, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
