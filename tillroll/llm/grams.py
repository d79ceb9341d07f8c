"""Hashed byte n-grams of whole texts, and the labelled examples that models learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import texts


def gram_buckets(text: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket, of 2**bits, of every run of ``size`` (at most 8) bytes."""
    n = len(text) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    code = text[:n].astype(np.uint64)
    for i in range(1, size):
        code <<= np.uint64(8)
        code |= text[i : i + n]
    code += np.uint64(size)
    code *= np.uint64(0x9E3779B97F4A7C15)
    code >>= np.uint64(64 - bits)
    return code.view(np.int64)


def presence(text: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """One flag per bucket: does any n-gram of the given sizes fall there?"""
    flags = np.zeros(1 << bits, bool)
    for size in sizes:
        flags[gram_buckets(text, size, bits)] = True
    return flags


def presence_rows(docs: DataFrame, table: np.ndarray, sizes: tuple[int, ...], bits: int) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``grams``, the flags of its bytes (seen through ``table``), packed."""
    rest = [c for c in docs.columns if c != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence(table[t], sizes, bits)).tobytes() for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(packed, pa.binary())], names=[*rest, "grams"]
            )

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, "text").mapInArrow(pack, f"{kinds}, grams binary")


def score_presence(
    docs: DataFrame, weights: np.ndarray, table: np.ndarray, sizes: tuple[int, ...], bits: int, block: int = 128
) -> DataFrame:
    """doc_id and ``scores``: the length-normalised presence vector of each whole text times ``weights``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                flags = np.stack([presence(table[t], sizes, bits) for t in texts(part.column("text"))])
                found = flags.astype(np.float32) @ weights
                found /= np.sqrt(np.maximum(flags.sum(1), 1))[:, None]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(found.astype(float)), pa.list_(pa.float64()))],
                    names=["doc_id", "scores"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, scores array<double>")


def examples(rows: DataFrame, kind: str | Column, most: int) -> DataFrame:
    """At most ``most`` rows, as evenly from each kind as there are rows: those with the smallest hash of doc_id.

    Kinds are few.  Each is counted first, so that only about twice the rows wanted are ranked.
    """
    rows = rows.withColumns({"_kind": F.col(kind) if isinstance(kind, str) else kind, "_hash": F.xxhash64("doc_id")})
    share = F.least(F.lit(1.0), (2 * most + 100) / F.count(F.lit(1)))
    cuts = rows.groupBy("_kind").agg((-(2.0**63) + share * 2.0**64).alias("_cut"))
    order = Window.partitionBy("_kind").orderBy("_hash", "doc_id")
    return (
        rows.join(F.broadcast(cuts), "_kind")
        .where(F.col("_hash") <= F.col("_cut"))
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= most)
        .orderBy("_place", "_hash", "doc_id")
        .limit(most)
        .drop("_kind", "_hash", "_cut", "_place")
    )
