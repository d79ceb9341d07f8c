"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Every document is a set of hashed word shingles.  Each of ``hashes`` random
orders of the shingles gives two signature values, its smallest and its largest
member, so half as many hash evaluations fill a signature.  Bands of ``rows``
values put documents that are probably alike into the same bucket.

Documents with equal sets are one text from then on, whatever their number.
Within a bucket every text is first compared with the bucket's smallest one, and
links are confirmed on the full sets.  Only texts that this leaves in different
groups although they share a bucket are compared pair by pair, first by parity
sketches that rule out most pairs for certain.  So a large group of copies costs
few comparisons each, and no link between different texts is lost.  Where many
texts stay apart, ``leader_turns`` first pairs them with members drawn at random.

With 40 orders, 20 bands of 4 values find a pair at similarity 0.8 with a
chance of 1 - (1 - 0.8**4)**20, more than 0.9999.

Defined cases: a null or empty text has no shingles and is linked with nothing;
a text with fewer words than a shingle has is one shingle; rows with equal
doc_id count as one document per row; columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.sieve import Sieve, make_sieve
from tillroll.llm.text import LOWER, mix, running_sums, slices, span_hashes, texts, window_hashes, word_hashes
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

HASHES = 40
ROWS = 4
PARITY_BITS = 1024
SLICE_BYTES = 2 << 20
_FACTORS = np.random.default_rng(8).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    found = word_hashes(LOWER[text])
    if 0 < len(found) < words:
        return span_hashes(running_sums(found), np.array([0]), np.array([len(found)]))
    return np.unique(window_hashes(found, words))


def signature(shingles: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """The smallest and then the largest member under each order."""
    low, high = np.full(len(factors), 2**64 - 1, np.uint64), np.zeros(len(factors), np.uint64)
    for first in range(0, len(shingles), 1 << 14):
        ordered = shingles[first : first + (1 << 14), None] * factors
        low, high = np.minimum(low, ordered.min(0)), np.maximum(high, ordered.max(0))
    return np.concatenate((low, high))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A set as the parities of how many members hash to each of ``PARITY_BITS`` places, in longs.

    Two sets differ in at least as many members as their parities differ in places.
    """
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signatures(words: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            out = []
            for text in texts(batch.column("text")):
                found = shingle_set(text, words)
                names = [int(np.add.reduce(found).view(np.int64)), int(np.bitwise_xor.reduce(mix(found + np.uint64(1))).view(np.int64))]
                bands = np.zeros(0, np.int64)
                if len(found):
                    values = mix(signature(found)).reshape(-1, rows)
                    turns = np.arange(1, 2 * rows, 2, dtype=np.uint64)
                    bands = mix((values * turns).sum(1, dtype=np.uint64) + np.arange(len(values), dtype=np.uint64)).view(np.int64)
                out.append((len(found), *names, bands, parity_bits(found)))
            sizes, sums, xors, bands, parity = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(xors, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "parity"],
            )

    return sign


def _sets(docs: DataFrame, wanted: Sieve, words: int) -> DataFrame:
    """(id, shingles) of the documents that pass the sieve."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (batch.filter(pa.compute.is_valid(batch.column("doc_id"))) for batch in batches)
        asked = (batch.filter(pa.array(wanted.passes(batch.column("doc_id").to_numpy()))) for batch in known)
        for part in slices(asked, "text", SLICE_BYTES):
            found = [shingle_set(t, words).view(np.int64) for t in texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` percent of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    enough = 100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def confirmed_pairs(docs: DataFrame, pairs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The pairs (a, b) of doc_ids whose documents share at least ``percent`` percent of their shingles."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _confirmed(pairs, _sets(docs, make_sieve(pairs.select(F.explode(F.array("a", "b")))), words), percent)


def _still_split(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their group, of buckets whose texts are in several groups."""
    grouped = members.join(groups, members["text_id"] == groups["node"], "left").select(
        "bucket", "text_id", "n_shingles", F.coalesce("component", "text_id").alias("in_group")
    )
    split = grouped.groupBy("bucket").agg(F.min("in_group").alias("_low"), F.max("in_group").alias("_high"))
    return grouped.join(split.where("_low < _high").select("bucket"), "bucket")


def _pair(a: str, b: str) -> tuple:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _with_leaders(split: DataFrame, turn: int) -> DataFrame:
    """Each text of another group than its bucket's leader, paired with it; every turn and bucket draws its own leader."""
    draw = F.struct(F.xxhash64("text_id", "bucket", F.lit(turn)), F.col("text_id").alias("leader"), F.col("in_group").alias("its"))
    leaders = split.groupBy("bucket").agg(F.min(draw).alias("drawn")).select("bucket", "drawn.*")
    return split.join(leaders, "bucket").where("in_group <> its").select(*_pair("text_id", "leader")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = ROWS, leader_turns: int = 0) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept, for every document."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(
        _signatures(words, rows), "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, parity array<long>"
    ).checkpoint()
    key = ["n_shingles", "set_sum", "set_xor"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    # One row per distinct set; its smallest document stands for it.
    distinct = linkable.groupBy(*key).agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("parity").alias("parity")
    ).checkpoint()

    buckets = distinct.select("text_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("text_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(shared.select("bucket", "first"), "bucket").checkpoint()
    near_first = members.where("text_id <> first").select(F.col("first").alias("a"), F.col("text_id").alias("b")).distinct().checkpoint()
    sets = _sets(docs, make_sieve(near_first.select(F.explode(F.array("a", "b")))), words).checkpoint()
    groups = components(_confirmed(near_first, sets, percent))
    for turn in range(leader_turns):
        tried = _with_leaders(_still_split(members, groups), turn)
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = components(known.unionByName(_confirmed(tried, sets, percent)))

    # What is still apart is compared across the groups, unless sizes or parities rule a link out.
    split = _still_split(members, groups).join(distinct.select("text_id", "parity"), "text_id").checkpoint()
    other = split.select("bucket", *[F.col(c).alias(f"_{c}") for c in ("text_id", "n_shingles", "in_group", "parity")])
    places = F.aggregate(F.zip_with("parity", "_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    sizes = F.col("n_shingles") + F.col("_n_shingles")
    possible = (100 + percent) * places <= (100 - percent) * sizes
    across = (
        split.join(other, (split["bucket"] == other["bucket"]) & (F.col("in_group") < F.col("_in_group")) & possible)
        .select(*_pair("text_id", "_text_id"))
        .distinct()
        .checkpoint()
    )
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(known.unionByName(_confirmed(across, sets, percent)))

    # Only sets with copies or links need a lookup; every other document is its own group.
    named = distinct.join(groups, distinct["text_id"] == groups["node"], "left").select(
        *[F.col(k).alias(f"_{k}") for k in key], "copies", F.coalesce("component", "text_id").alias("_component"), "text_id"
    ).where("copies > 1 or _component <> text_id").repartition("text_id")
    same = (signed["n_shingles"] == named["_n_shingles"]) & (signed["set_sum"] == named["_set_sum"]) & (signed["set_xor"] == named["_set_xor"])
    found = signed.drop("bands", "parity").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller doc_id, and without repeated rows."""
    gone = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    left = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    twice = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_twice")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    if twice.isEmpty():
        return left
    same = left["doc_id"] == twice["_twice"]
    return left.join(twice, same, "left_anti").unionByName(left.join(twice, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus by 80 % of shared two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
