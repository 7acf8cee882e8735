"""The operators applied to the bundled tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    collocations,
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    passages,
    quality,
    ranked_search,
    rule_votes,
    secret_scan,
    toxicity,
    warc,
)

#: Documents of this remainder are held out of training.
FOLDS, HELD_OUT = 5, 0
SEQUENCE, END_ID = 4096, 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A bundled table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT


def training_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents that models may learn from."""
    return table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col(label).alias("label"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_block", "mix_slot", "mix_rank")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern findings, and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = lambda of: F.array_join(F.transform(of, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"] != "model")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(spans(base), 256).alias("base_sha256"), spans("findings").alias("spans"), count("model").alias("n_model"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.tokenize(table(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE, END_ID)
    checksum = F.pandas_udf(packing.ids_crc32, "long")
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32")), SEQUENCE)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from a web archive written for it."""
    pages = table(spark, tables_dir, "pages")
    folder = warc.archive_folder(pages)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups by shingles of three words that agree to 85 per cent."""
    return near_dedup.near_groups(table(spark, tables_dir, "documents"), words=3, percent=85)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fifth."""
    scores = quality.score_quality(table(spark, tables_dir, "documents"), training_labels(spark, tables_dir, "quality"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ at most in white space."""
    return exact_dedup.exact_groups(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fifth."""
    scores = toxicity.score_toxicity(table(spark, tables_dir, "documents"), training_labels(spark, tables_dir, "toxic"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(table(spark, tables_dir, "documents"))


def voted_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: two hard limits, then the verdict of rules that vote."""
    judged = rule_votes.judge(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
