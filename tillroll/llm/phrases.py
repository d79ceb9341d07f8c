"""Collocations of two or three words, from a suffix tree of the corpus built in parts.

Every word starts a suffix; three words of it, or fewer up to the next
punctuation mark, are all that phrases of that length need.  The tree of all
suffixes is partitioned by its prefixes: a first pass counts words and hashed
two-word prefixes, and prefixes are put in groups of at most ``GROUP_SUFFIXES``
suffixes, the memory that one subtree may take.  A prefix too frequent for any
group is extended by its third word and so spread over several.  The second pass
sends every suffix to its group.  A task takes its groups one after another,
sorts a group's suffixes, which lines up the subtree, and reads each phrase's
count from the totals of its leaves.  Equal suffixes are combined before they are
sent, so a phrase that a third of the corpus repeats costs a task little.

Words are named by 64-bit hashes of language and text.  A phrase's score compares
its count with those of the parts that it falls into at its weakest cut.

Defined cases: a null text is empty; a null language is ``und``; texts are read
whole, in slices of many texts; repeated rows count each time; phrases in equal
places go by their bytes; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER, byte_sums, mix, slices, span_hashes, texts
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

LEAST_COUNT = 10
MOST_PER_LANGUAGE = 2000
CONTAINED_PERCENT = 50
GROUP_SUFFIXES = 1 << 21
SLOT_BITS = 16
SLICE_BYTES = 2 << 20
SALTS = 64
SUFFIXES = "part int, first binary, second binary, third binary, counts binary"

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_IN_WORD = ~_BREAKS
_IN_WORD[list(b" \t")] = False


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts: where they stand, their keys, and whether the next one continues the piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys of three consecutive words from each word that has a next one; 0 after a piece's end."""
        piece = np.cumsum(_BREAKS[self.data], dtype=np.int32)[self.starts]
        goes_on = np.append(piece[1:] == piece[:-1], [False] * min(1, len(piece)))
        second = np.where(goes_on, np.append(self.keys[1:], np.uint64(0))[: len(self.keys)], np.uint64(0))
        third = np.where(goes_on, np.append(second[1:], np.uint64(0))[: len(self.keys)], np.uint64(0))
        return self.keys[goes_on], second[goes_on], third[goes_on]


def words_of(batch: pa.RecordBatch) -> Words:
    """All words of a batch of (text, lang), lower-cased."""
    held = list(texts(batch.column("text")))
    data = LOWER[np.frombuffer(b"\n".join(t.tobytes() for t in held) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _IN_WORD[data])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    text = np.repeat(np.arange(len(held)), np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in held)]))))
    languages = batch.column("lang").dictionary_encode()
    seeds = np.array([_text_hash(x.encode()) for x in languages.dictionary.to_pylist()], np.uint64)
    keys = _together(span_hashes(byte_sums(data), starts, ends), seeds[languages.indices.to_numpy()][text])
    return Words(data, starts, ends, text, np.maximum(keys, np.uint64(1)))


def _text_hash(text: bytes) -> np.uint64:
    return span_hashes(byte_sums(np.frombuffer(text, np.uint8)), np.zeros(1, np.int64), np.array([len(text)]))[0]


def _together(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) ^ second)


def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (_together(first, second) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def counted_words(docs: DataFrame) -> DataFrame:
    """lang, key, word and n; rows without a word hold how many suffixes have a prefix in slot ``key``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_slot = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = words_of(batch)
            if not len(found.keys):
                continue
            keys, places, n = np.unique(found.keys, return_index=True, return_counts=True)
            offsets = np.stack((found.starts, found.ends), axis=1).astype(np.int32)
            spelled = pa.StringArray.from_buffers(2 * len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(found.data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(found.text[places])), pa.array(keys.view(np.int64)),
                 spelled.take(pa.array(2 * places)), pa.array(n)],
                names=["lang", "key", "word", "n"],
            )
            first, second, _ = found.suffixes()
            in_slot += np.bincount(_slots(first, second), minlength=len(in_slot))
        used = np.flatnonzero(in_slot)
        none = pa.nulls(len(used), pa.string())
        yield pa.RecordBatch.from_arrays([none, pa.array(used), none, pa.array(in_slot[used])], names=["lang", "key", "word", "n"])

    return docs.mapInArrow(count, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Groups:
    """Which group each slot of prefixes belongs to, and over how many groups a slot too large for one is spread."""

    first: np.ndarray
    spread: np.ndarray

    @property
    def count(self) -> int:
        return int((self.first + self.spread).max())

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        slot = _slots(first, second)
        extended = _together(_together(first, second), third) % self.spread[slot].astype(np.uint64)
        return self.first[slot] + extended.astype(np.int64)


def group_prefixes(in_slot: np.ndarray, budget: int) -> Groups:
    """Put neighbouring slots together while their suffixes fit the budget; a larger slot gets groups of its own."""
    first, spread = np.zeros(len(in_slot), np.int64), np.maximum(1, -(-in_slot // budget))
    group, held = 0, 0
    for slot, n in enumerate(in_slot.tolist()):
        if held and held + n > budget:
            group, held = group + 1, 0
        first[slot] = group
        held += n
        if spread[slot] > 1:
            group, held = group + int(spread[slot]), 0
    return Groups(first, spread)


def _combined(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted rows of ``columns``, each once, with the sum of its counts."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.add.reduceat(counts[order], starts) if len(starts) else counts


def sent_suffixes(docs: DataFrame, groups: Groups) -> DataFrame:
    """The suffixes of each slice of texts, packed into a row per group."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            suffixes = words_of(batch).suffixes()
            part = groups.of(*suffixes)
            (part, *suffixes), counts = _combined([part, *suffixes], np.ones(len(part), np.int64))
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
            pieces = [slice(*edge) for edge in zip(edges[:-1].tolist(), edges[1:].tolist())]
            packed = [pa.array([c[p].tobytes() for p in pieces], pa.binary()) for c in (*suffixes, counts.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[edges[:-1]].astype(np.int32)), *packed], names=["part", "first", "second", "third", "counts"]
            )

    return docs.mapInArrow(send, SUFFIXES)


def subtree_counts(sent: DataFrame, groups: Groups, least: int) -> DataFrame:
    """w1, w2, w3 (0 for a phrase of two words) and a, the phrase's count, from ``least`` on.

    Totals of prefixes that were spread over groups are added up afterwards.
    """

    def read(rows: list[dict]) -> pa.RecordBatch:
        joined = {c: b"".join(r[c] for r in rows) for c in ("first", "second", "third", "counts")}
        words = [np.frombuffer(joined[c], np.uint64) for c in ("first", "second", "third")]
        leaves, totals = _combined(words, np.frombuffer(joined["counts"], np.uint32).astype(np.int64))
        starts = np.flatnonzero(np.append(True, (np.diff(leaves[0]) != 0) | (np.diff(leaves[1]) != 0)))
        pairs, pair_totals = [leaves[0][starts], leaves[1][starts]], np.add.reduceat(totals, starts)
        whole = (totals >= least) & (leaves[2] != 0)
        known = (pair_totals >= least) | (groups.spread[_slots(*pairs)] > 1)
        columns = [np.concatenate((leaf[whole], pair[known])) for leaf, pair in zip(leaves, [*pairs, np.zeros_like(pairs[0])])]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c.view(np.int64)) for c in columns), pa.array(np.concatenate((totals[whole], pair_totals[known])))],
            names=["w1", "w2", "w3", "a"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["part"] != row["part"]:
                    yield read(held)
                    held = []
                held.append(row)
        if held:
            yield read(held)

    partitions = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = sent.repartitionById(partitions, F.col("part") % partitions).sortWithinPartitions("part")
    counts = grouped.mapInArrow(build, "w1 long, w2 long, w3 long, a long")
    return counts.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _cut(k: int, left: str, right: str) -> Column:
    """(score, k, l, r) of the phrase cut after k words, in exact decimals."""
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * a * a) div (cast({left} as decimal(19,0)) * {right})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PER_LANGUAGE, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``most`` closest phrases of each language.

    Phrases that mostly occur within one longer phrase are left out.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = counted_words(docs).checkpoint()
    in_slot = np.zeros(1 << SLOT_BITS, np.int64)
    for row in counted.where(F.col("word").isNull()).select("key", "n").collect():  # a row per slot at most
        in_slot[row["key"]] = row["n"]
    groups = group_prefixes(in_slot, budget)
    counts = subtree_counts(sent_suffixes(docs, groups), groups, least).checkpoint()

    sizes = counted.where(F.col("word").isNotNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("word").isNotNull() & (F.col("n") >= least))
    word = lambda i: frequent.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"f{i}"), "lang")
    named = counts.join(word(1), "w1").join(word(2).drop("lang"), "w2")
    pairs = counts.where("w3 = 0")
    triples = counts.where("w3 != 0")

    inside = triples.select("a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"))
    longest = inside.groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer"))
    two = (
        named.where("w3 = 0")
        .join(longest, ["w1", "w2"], "left")
        .where(F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", _cut(1, "f1", "f2").alias("cut"))
    )
    three = (
        named.where("w3 != 0")
        .join(word(3).drop("lang"), "w3")
        .join(pairs.select("w1", "w2", F.col("a").alias("f12")), ["w1", "w2"])
        .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"])
        .select(
            "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
            F.array_min(F.array(_cut(1, "f1", "f23"), _cut(2, "f12", "f3"))).alias("cut"),
        )
    )
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    return (
        two.unionByName(three)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*best)))
        .where(F.col("place") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= most)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
