"""Removing passages that an earlier document already holds, by fixed-block anchors.

A passage repeats if ``window`` consecutive words of a document also occur in a
document with a smaller id.  Any such run covers a whole block of the earlier
document, when its words are cut into non-overlapping blocks of half the length.
So the blocks are the index, every rolling window of a block's length is a
probe, and documents without a hit are done.  In the others, hits are extended:
every full-length run of words is compared, and touching runs join up to the
maximal repeat.

All comparisons are between hashes: 40 bits and the bucket for anchors, which
only choose documents, and 64 bits and an independent bucket for full runs.
Tasks settle what repeats within their own slice of text first and send one
copy on, so a passage that very many documents share is not gathered as often.

Defined cases: a null or empty text has no words; a row with a null doc_id has
no place in the order and stays whole; rows that repeat a doc_id are copies of
one document, not of each other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.postings import SCHEMA, SLICE_BYTES, bucket_count, exchange, groups, packed, received, unpacked
from tillroll.llm.sieve import PARTS_SCHEMA, Sieve, make_sieve, marked, merged_sieve
from tillroll.llm.text import mix, slices, texts, window_hashes, word_hashes, word_spans
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

WINDOW = 50
_KEY_BYTES = 5
_KEY_MASK = np.uint64((1 << 39) - 1)  # the 40th bit marks an indexed block
_ANCHOR = np.uint64(1 << 39)
_PARTS = 8


def _windows(part: pa.RecordBatch, size: int, second: bool = False) -> tuple[np.ndarray, ...]:
    """Owner, place, hash and, if asked for, a second hash of every run of ``size`` words."""
    ids = part.column("doc_id").to_numpy()
    words = [word_hashes(t) for t in texts(part.column("text"))]
    found = [window_hashes(w, size) for w in words]
    sizes = np.array([len(f) for f in found], np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    other = np.concatenate([window_hashes(mix(w + np.uint64(1)), size) for w in words]) if second else None
    return np.repeat(ids, sizes), place, np.concatenate(found), other


def _first_and_last(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """In key order: the order, each run's start and length, and for each entry its key's smallest and largest owner."""
    order, starts, lengths = groups(keys)
    if not len(keys):
        return order, starts, lengths, owner, owner
    sorted_owner = owner[order]
    low, high = np.minimum.reduceat(sorted_owner, starts), np.maximum.reduceat(sorted_owner, starts)
    return order, starts, lengths, np.repeat(low, lengths), np.repeat(high, lengths)


def _with_hits(docs: DataFrame, block: int) -> Sieve:
    """A sieve of the documents that share a block of words with another document."""

    def send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            owner, place, keys, _ = _windows(part, block)
            order, starts, _, low, high = _first_and_last(owner, keys)
            shared = low != high  # settled within this slice; the first copy still meets other slices
            first = np.zeros(len(keys), bool)
            first[starts] = True
            sent = np.zeros(len(keys), bool)
            sent[order] = first | ~shared
            anchor = place % block == 0
            anchor[order[shared & first]] = True
            code = (keys & _KEY_MASK) | np.where(anchor, _ANCHOR, np.uint64(0))
            bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            yield packed(0, bucket[sent], owner[sent], None, code[sent], _KEY_BYTES)
            settled = np.unique(owner[order[shared]])
            yield packed(1, settled % buckets, settled, None, settled.view(np.uint64), 1)

    def receive(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, _, codes = unpacked(batches, 0, _KEY_BYTES)
        hits = []
        for part in range(_PARTS):  # keys fall into one part each, so the arrays that sorting needs stay small
            mine = np.flatnonzero(codes % np.uint64(_PARTS) == part)
            owners, code = owner[mine], codes[mine]
            order, starts, lengths, low, high = _first_and_last(owners, code & _KEY_MASK)
            hit = low != high
            if len(code):
                hit &= np.repeat(np.maximum.reduceat(code[order] & _ANCHOR, starts) > 0, lengths)
            hits.append(np.unique(owners[order[hit]]))
        settled, _, _ = unpacked(batches, 1, 1)
        yield marked((*hits, settled))

    return merged_sieve(exchange(docs, send, receive, PARTS_SCHEMA))


def _only(docs: DataFrame, sieve: Sieve, passing: bool) -> DataFrame:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.passes(batch.column("doc_id").to_numpy()) == passing))

    return docs.mapInArrow(choose, docs.schema)


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, starts): where runs of ``window`` words start that a smaller doc_id also holds; one row a document."""
    anchored, owner_buckets = _with_hits(docs, window // 2), bucket_count(docs)

    def send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(anchored.passes(b.column("doc_id").to_numpy()))) for b in batches)
        for part in slices(chosen, "text", SLICE_BYTES):
            owner, place, keys, other = _windows(part, window, second=True)
            order, _, _, low, _ = _first_and_last(owner, keys)
            repeats = np.zeros(len(keys), bool)
            repeats[order] = owner[order] > low
            bucket = (other % np.uint64(buckets)).astype(np.int64)
            yield packed(0, bucket[~repeats], owner[~repeats], place[~repeats], keys[~repeats])
            yield packed(1, owner[repeats] % buckets, owner[repeats], place[repeats], keys[repeats], 1)

    def receive(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, place, keys = unpacked(batches, 0)
        order, _, _, low, _ = _first_and_last(owner, keys)
        later = order[owner[order] > low]
        settled, at, _ = unpacked(batches, 1, 1)
        owner, place = np.concatenate((owner[later], settled)), np.concatenate((place[later], at))
        by_owner = np.lexsort((place, owner))
        owner, place = owner[by_owner], place[by_owner]
        yield packed(0, owner % owner_buckets, owner, place, np.zeros(len(owner), np.uint64), 1)

    def by_document(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, place, _ = unpacked(batches, 0, 1)
        by_owner, starts, _ = groups(owner)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(owner)), pa.int32()), pa.array(place[by_owner].astype(np.int32))
        )
        yield pa.RecordBatch.from_arrays([pa.array(owner[by_owner][starts]), lists], names=["doc_id", "starts"])

    return received(exchange(docs, send, receive, SCHEMA), by_document, "doc_id long, starts array<int>")


def _trim(window: int):
    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(texts(batch.column("text")), batch.column("starts")):
                words = text.tobytes().split()
                sizes.append(len(words))
                if runs.is_valid and len(runs):
                    at = runs.values.to_numpy()
                    at = at[at + window <= len(words)]  # rows that share a doc_id may differ in length
                    depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[: len(words)] == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return trim


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and text: the words left of every document, a space between them."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named, nameless = docs.where("doc_id is not null"), docs.where("doc_id is null")
    runs = repeated_runs(named, window).checkpoint()
    sieve = make_sieve(runs.select("doc_id"))
    none = F.lit(None).cast("array<int>").alias("starts")
    whole = _only(named, sieve, False).unionByName(nameless).select("doc_id", "text", none)
    cut = _only(named, sieve, True).join(runs, "doc_id", "left").select("doc_id", "text", "starts")
    schema = "doc_id long, n_words long, n_removed long, text string"
    return whole.mapInArrow(_trim(window), schema).unionByName(cut.mapInArrow(_trim(window), schema))


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from the corpus every run of 50 words that an earlier document holds; texts as checksums."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
