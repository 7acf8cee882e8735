"""Find credentials in texts by patterns and by character Markov models.

Three patterns give the base findings: assignments to names such as ``password``,
access key ids, and long hexadecimal strings. Their values are also labelled samples
of random strings, and the other long tokens of the corpus are samples of ordinary
identifiers. A first-order Markov model of the characters is trained on each. A token
that no pattern covers is a finding when the random model explains it better by a
margin per character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import in_slices, read_texts
from tidemark.session import materialize

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Long enough to tell random strings from words, and of the characters that keys are written in.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CLASSES = 67
#: Pairs of evidence for the fallback in the model of ordinary identifiers.
_PRIOR = 100_000


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each base finding, by start and then by kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def overlaps(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test for whether a span overlaps any of ``spans``, which are sorted by start."""
    starts, reach = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return test


_CODES = np.zeros(128, np.uint8)
for _i, _c in enumerate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"):
    _CODES[_c] = _i


def steps(token: str) -> np.ndarray:
    """The character pairs of a token, each as one number."""
    codes = _CODES[np.frombuffer(token.encode("ascii"), np.uint8)].astype(np.int64)
    return codes[:-1] * _CLASSES + codes[1:]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base findings and long tokens per document, kept in the shared folder.

    ``findings`` are structs (kind, start, end); ``tokens`` are the long tokens (start,
    token, secret), where ``secret`` tells whether a base finding covers the token.
    """
    kind = "struct<kind:string,start:int,end:int>"
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    token = pa.list_(pa.struct([("start", pa.int32()), ("token", pa.string()), ("secret", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1000):
            findings, tokens = [], []
            for text in map(bytes.decode, read_texts(batch, "text")):
                base = pattern_findings(text)
                findings.append([dict(zip(("kind", "start", "end"), f, strict=True)) for f in base])
                covered = overlaps([(start, end) for _, start, end in base])
                tokens.append([{"start": m.start(), "token": m[0], "secret": covered(m.start(), m.end())} for m in _TOKEN.finditer(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(findings, found), pa.array(tokens, token)], ["doc_id", "findings", "tokens"])

    return materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                       .mapInArrow(run, f"doc_id long, findings array<{kind}>, tokens array<struct<start:int,token:string,secret:boolean>>"), "secret-scan")


def train(scanned: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random strings against ordinary identifiers.

    Without samples of both kinds no string counts as random.

    Counts cover every long token of the corpus. Each task adds up its own counts, so only
    one row per character pair and task is shuffled. Tokens of digits alone are ordinary.
    """
    schema = "pair int, random long, ordinary long"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, _CLASSES * _CLASSES), np.int64)
        for batch in batches:
            for secret in (True, False):
                of_kind = batch["token"][batch["secret"] == secret]
                if len(of_kind):
                    counts[int(not secret)] += np.bincount(np.concatenate(list(map(steps, of_kind))), minlength=counts.shape[1])
        yield pd.DataFrame({"pair": range(counts.shape[1]), "random": counts[0], "ordinary": counts[1]})

    samples = scanned.select(F.explode("tokens").alias("t")).select("t.token", (F.col("t.secret") & ~F.col("t.token").rlike("^[0-9]+$")).alias("secret"))
    counts = np.zeros((2, _CLASSES, _CLASSES))
    for row in samples.mapInPandas(count, schema).groupBy("pair").agg(F.sum("random"), F.sum("ordinary")).collect():
        counts[:, row[0] // _CLASSES, row[0] % _CLASSES] = row[1:]
    if not counts.sum(axis=(1, 2)).all():
        return np.full(_CLASSES * _CLASSES, -np.inf)
    random, ordinary = counts
    # Where a first character is rare, ordinary identifiers fall back to how common the second one is, so that
    # the few random strings without a pattern do not pass for ordinary. The
    # samples of random strings are mostly hexadecimal, so a share of their model stands for any alphabet.
    common = (ordinary.sum(axis=0) + 0.01) / (ordinary.sum() + 0.01 * _CLASSES)
    likely = (ordinary + _PRIOR * common) / (ordinary.sum(axis=1, keepdims=True) + _PRIOR)
    return np.log((0.9 * random / np.maximum(1, random.sum(axis=1, keepdims=True)) + 0.1 / _CLASSES) / likely).ravel()


def find_secrets(docs: DataFrame, margin: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with all ``findings``, an array of (kind, start, end).

    Positions are code points, ``end`` exclusive, ordered by start and then by kind in the
    order of ``KINDS``. A token found by the models has kind ``model``; its mean
    log-likelihood ratio per character pair is at least ``margin``. Null and empty texts
    have no findings; an empty table gives no rows; other columns are ignored.
    """
    scanned = scan(docs, id_col, text_col)
    ratio = train(scanned)

    def judge(tokens: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": "model", "start": t["start"], "end": t["start"] + len(t["token"])} for t in of_doc
                           if not t["secret"] and ratio[steps(t["token"])].mean() >= margin] for of_doc in tokens], dtype=object)

    added = F.pandas_udf(judge, scanned.schema["findings"].dataType)("tokens")
    every = F.transform(F.concat("findings", added), lambda f: F.struct(
        f["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), f["kind"]).alias("place"), f["end"].alias("end")))
    return scanned.select("doc_id", F.transform(F.array_sort(every), lambda f: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), f["place"].cast("int")).alias("kind"), f["start"].alias("start"), f["end"].alias("end"))).alias("findings"))
