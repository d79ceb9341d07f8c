"""From raw documents to packed training sequences.

The stages run in order, each on what the one before it kept: quality rules drop
junk documents, repeated lines go, one document of each group of near-duplicates
stays, sources are mixed to their target weights, and what remains is tokenised
and packed.  ``run`` writes every stage's result to the shared work folder and
reads it back for the next, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.mixing import mixed_documents
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack
from tillroll.llm.quality_rules import kept_documents
from tillroll.llm.repeated_lines import drop_repeated_lines
from tillroll.session import new_output_dir
from tillroll.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the base rules and the rules learned from ``labels`` let through."""
    return kept_documents(docs, read_table(spark, data_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line holds, give or take two characters."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, a row each time, cut where a source's target ends."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token ids in sequences of at most 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
