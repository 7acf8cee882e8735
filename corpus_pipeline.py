"""From raw documents to packed training sequences.

Toxic documents and copies go, the sources are interleaved by target weights, and the
result is packed into sequences of tokens. Each stage is written before the next
reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from tidemark.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.drop_toxic(docs, queries.training_labels(spark, tables_dir, "toxic"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ at most in white space."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that every source gets its share throughout.

    ``mix_slot`` and ``mix_rank`` hold the order for the packing.
    """
    return mixing.mix(docs).drop("mix_block").orderBy("mix_slot", "mix_rank")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens, which follow the mix."""
    pieces = packing.tokenize(docs, queries.tokenizer_path(), queries.SEQUENCE, queries.END_ID, keep=["mix_slot", "mix_rank"])
    return packing.pack_in_order(pieces, queries.SEQUENCE, "mix_slot", "mix_rank").drop("mix_slot", "mix_rank")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``tables_dir``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
