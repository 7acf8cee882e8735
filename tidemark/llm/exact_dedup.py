"""Exact deduplication with Grace hash tables that compare complete texts.

Two texts are equal when they are identical after each run of white space
(space and the control characters 9 to 13) is replaced by one space.

1. Each input task resolves the copies it holds itself, so a text that fills a
   third of the table leaves each task only once.
2. The surviving texts are dealt to tasks by hash. A task fills an
   open-addressing table with complete texts. When the table reaches its memory
   bound, texts that are not in it go to spill files by further hash bits, and
   each file is resolved the same way. Every level keeps some texts for good, so
   the recursion ends whatever the data.
3. Each document takes over the result of its task's survivor.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import leave_out
from tidemark.llm.texts import in_slices, read_texts
from tidemark.session import materialize

_SPACES = re.compile(rb"[\t-\r][\x20\t-\r]*|\x20[\x20\t-\r]+")
TABLE_BYTES = 128 << 20
_FILES = 16
_NO_ID = (1 << 63) - 1


def normalise(text: bytes) -> bytes:
    """``text`` with each run of white space replaced by one space."""
    return _SPACES.sub(b" ", text)


class TextTable:
    """Open addressing with linear probing; a slot holds a complete text and its record."""

    def __init__(self, max_bytes: int) -> None:
        self.max_bytes, self.bytes, self.used = max_bytes, 0, 0
        self.slots: list[list | None] = [None] * 1024

    def _slot(self, key: int, text: bytes) -> int:
        mask = len(self.slots) - 1
        at = key & mask
        while (held := self.slots[at]) is not None and not (held[0] == key and held[1] == text):
            at = (at + 1) & mask
        return at

    def find_or_add(self, key: int, text: bytes, record: list) -> list | None:
        """The record held for ``text``, which is ``record`` itself when new; None when new and full."""
        at = self._slot(key, text)
        if self.slots[at] is not None:
            return self.slots[at][2]
        if self.bytes and self.bytes + len(text) > self.max_bytes:
            return None
        self.slots[at] = [key, text, record]
        self.bytes += len(text) + 200
        self.used += 1
        if 2 * self.used > len(self.slots):
            old, self.slots = self.slots, [None] * (2 * len(self.slots))
            for entry in filter(None, old):
                self.slots[self._slot(entry[0], entry[1])] = entry
        return record


def resolve(rows: Iterable[tuple[int, bytes, int, int]], max_bytes: int = TABLE_BYTES,
            level: int = 0) -> Iterator[tuple[list[int], list]]:
    """Group ``(key, text, id, size)`` rows by text.

    Yields for each distinct text the ids of its rows and a record
    ``[smallest id, summed size, key, text]``.
    """
    table, members, files = TextTable(max_bytes), {}, {}
    for key, text, doc_id, size in rows:
        record = table.find_or_add(key, text, new := [doc_id, 0, key, text])
        if record is None:
            part = (key >> (60 - 4 * (level % 15))) % _FILES
            pickle.dump((key, text, doc_id, size), files.setdefault(part, tempfile.TemporaryFile()))
            continue
        if record is new:
            members[id(record)] = ([], record)
        record[0] = min(record[0], doc_id)
        record[1] += size
        members[id(record)][0].append(doc_id)
    yield from members.values()
    del table, members
    for file in files.values():
        with file:
            yield from resolve(_read_back(file), max_bytes, level + 1)


def _read_back(file) -> Iterator[tuple[int, bytes, int, int]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. A null text counts as empty,
    so null, empty texts form one group. Other columns of ``docs`` are ignored.
    An empty table gives no rows. ``id_col`` should be a unique integer. Rows that
    repeat an id are each returned and counted. Rows without an id come last in
    their group, so one is kept only when no row with an id has its text.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    schema = pa.schema([("doc_id", pa.int64()), ("near_id", pa.int64()), ("size", pa.int64()),
                        ("key", pa.int64()), ("text", pa.binary())])

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in in_slices(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), read_texts(batch, "text"), strict=True):
                    text = normalise(text)
                    yield int.from_bytes(hashlib.sha256(text).digest()[:8]), text, doc_id, 1

        yield from _batches(((doc_id, near, size if i == 0 else None, key - (1 << 63), text if i == 0 else None)
                             for ids, (near, size, key, text) in resolve(rows(), table_bytes)
                             for i, doc_id in enumerate(ids)), schema)

    local = materialize(docs.select(number.alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                        .mapInArrow(survivors, "doc_id long, near_id long, size long, key long, text binary"), "exact-local")

    out = pa.schema([("near_id", pa.int64()), ("key", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in in_slices(batches) for row in zip(
            (k + (1 << 63) for k in batch.column("key").to_pylist()), *(batch.column(c).to_pylist() for c in ("text", "near_id", "size")), strict=True))
        yield from _batches(((near, key - (1 << 63), keep, size, digest) for ids, (keep, size, key, text) in resolve(rows, table_bytes)
                             for digest in [hashlib.sha256(text).hexdigest()] for near in set(ids)), out)

    found = materialize(local.where("text is not null").select("key", "text", "near_id", "size").repartition("key")
                        .mapInArrow(groups, "near_id long, key long, keep_id long, group_size long, text_sha256 string"), "exact-groups")
    own = F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id")
    return local.select("doc_id", "near_id", "key").join(found, ["near_id", "key"]).select(
        own, F.nullif("keep_id", F.lit(_NO_ID)).alias("keep_id"), "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _batches(rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
        if size >= max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies: of equal texts, the row with the smallest id stays.

    Of rows that have that id and text alike, one stays. All columns are returned as they
    were. Rows without an id always stay.
    """
    return leave_out(docs, id_col, lambda rows, key: exact_groups(rows, key, text_col).where("not kept"))
