"""Toxicity from the nearest labelled examples.

Texts are compared by the TF-IDF cosine over a vocabulary of character sequences
that tell the labels apart (abusive word stems, mostly), so that a long text's
ordinary words don't drown them.  The nearest examples are found exactly in an
inverted index: examples lie in blocks, each term knows its largest weight in
each block, and many texts together read the blocks by falling upper bound, each
leaving out those that can hold no nearer example.  The neighbours vote by similarity; votes are weighted by
how many labelled documents each example stands for.  One more faint neighbour
votes with the toxic share of the labelled documents that hold the text's terms,
and decides if no example has any of them.

The vocabulary is learned from every toxic document and as many clean ones (at
least ``MIN_CLEAN``, taken by hash of doc_id), so a sequence that few toxic
documents hold is found too; document frequencies are counted over all documents.
The examples are at most ``max_examples`` of those, evenly from both labels.
Texts are never shuffled but for the documents learned from.

Defined cases: a null or empty text, and one without any of the terms, scores
the base rate of such texts; without labels the score is 0; repeated rows give
repeated results; labels that are null or neither 0 nor 1 are not learned from.
A very long text counts whole, like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.grams import examples, gram_buckets
from tillroll.llm.sieve import make_sieve
from tillroll.llm.text import LOWER, slices, texts
from tillroll.sources.tables import read_table

GRAM = 5
BITS = 20
MIN_CLEAN = 20_000
MAX_EXAMPLES = 6000
MAX_TERMS = 4000
MIN_ASSOCIATION = 12.0
NEIGHBOURS = 15
BLOCK = 32  # examples that share an upper bound
SHELF = 16  # blocks that are read at once
TOGETHER = 128  # texts that read them together
SLICE_BYTES = 8 << 20  # of text whose terms are held at once
SLACK = 1e-3  # more than single precision can lose in a cosine
THRESHOLD = 0.7
# Lower case, with ASCII digits, marks and white space all read as one kind of gap.
_FOLDED = LOWER.copy()
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _buckets(text: np.ndarray) -> np.ndarray:
    return gram_buckets(np.concatenate(([32], _FOLDED[text], [32])).astype(np.uint8), GRAM, BITS)


@dataclass(frozen=True)
class Vocabulary:
    """The sequences that speak for toxicity, with what the corpus and its labels tell about them."""

    term_of: np.ndarray  # bucket -> term, -1 for the rest
    toxic_share: np.ndarray  # of the labelled documents that hold the term
    idf: np.ndarray

    def terms(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms that a text holds, and how often."""
        found = self.term_of[_buckets(text)]
        return np.unique(found[found >= 0], return_counts=True)

    def vector(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's terms and their TF-IDF weights, scaled to length one."""
        terms, counts = self.terms(text)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / max(1e-12, np.sqrt((weights**2).sum()))


class BlockMaxIndex:
    """Unit vectors, all weights positive, as lists per term, cut into blocks with their largest weights.

    Abusive texts share most terms, so the lists are long: a block holds its part
    of every list as a row of single-precision weights, and many texts read a shelf
    of blocks at once.  What may be among the nearest is then weighed exactly.
    """

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray], n_terms: int):
        self.size, self.blocks, self.n_terms = len(terms), -(-len(terms) // BLOCK), n_terms
        self.ends = np.cumsum([0, *map(len, terms)])
        self.term, self.weight = (np.concatenate([*x, np.zeros(0, kind)]) for x, kind in ((terms, np.int64), (weights, float)))
        owner = np.repeat(np.arange(self.size), np.diff(self.ends))
        self.largest = np.zeros((n_terms, self.blocks), np.float32)
        np.maximum.at(self.largest, (self.term, owner // BLOCK), self.weight.astype(np.float32))

    @cached_property
    def shelves(self) -> list[np.ndarray]:
        """The lists of ``SHELF`` blocks each, a row per term; made once in every worker."""
        found = []
        for first in range(0, self.size, SHELF * BLOCK):
            last = min(self.size, first + SHELF * BLOCK)
            held = slice(self.ends[first], self.ends[last])
            lists = np.zeros((self.n_terms, last - first), np.float32)
            lists[self.term[held], np.repeat(np.arange(last - first), np.diff(self.ends[first : last + 1]))] = self.weight[held]
            found.append(lists)
        return found

    def _exact(self, found: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The cosines of some vectors, none of them empty, in double precision."""
        query = np.zeros(self.n_terms)
        query[terms] = weights
        length = self.ends[found + 1] - self.ends[found]
        ends = np.cumsum(length)
        places = np.arange(ends[-1]) + np.repeat(self.ends[found] - ends + length, length)
        return np.add.reduceat(query[self.term[places]] * self.weight[places], ends - length)

    def _near(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
        """Cosines up to ``SLACK``, 0 where the block's bound rules the vector out of the k nearest."""
        used = np.unique(np.concatenate([terms for terms, _ in queries]))
        asked = np.zeros((len(queries), len(used)), np.float32)
        for row, (terms, weights) in zip(asked, queries):
            row[np.searchsorted(used, terms)] = weights
        every = len(used) == self.n_terms
        bounds = asked @ (self.largest if every else self.largest[used])
        bounds = np.maximum.reduceat(bounds, np.arange(0, self.blocks, SHELF), axis=1)
        cosines, best = np.zeros((len(queries), self.size), np.float32), np.zeros((len(queries), k), np.float32)
        for shelf in np.argsort(-bounds.sum(0), kind="stable").tolist():
            rows = np.flatnonzero(bounds[:, shelf] + SLACK >= best[:, 0])
            if len(rows):
                lists = self.shelves[shelf]
                near = asked[rows] @ (lists if every else lists[used])
                cosines[rows, shelf * SHELF * BLOCK : shelf * SHELF * BLOCK + near.shape[1]] = near
                both = np.concatenate((best[rows], near), axis=1)
                best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        cosines[cosines < best[:, :1] - SLACK] = 0
        return cosines

    def nearest_of_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (terms, weights) the k vectors with the largest cosines above 0, to six places, and those; ties to the smaller number."""
        nearest = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        # Texts with about as many terms go together, so that short ones read few lists.
        asked = sorted((i for i, (terms, _) in enumerate(queries) if len(terms) and self.size), key=lambda i: len(queries[i][0]))
        for first in range(0, len(asked), TOGETHER):
            some = asked[first : first + TOGETHER]
            for i, cosines in zip(some, self._near([queries[i] for i in some], k)):
                found = np.flatnonzero(cosines)
                if len(found):
                    rounded = np.rint(self._exact(found, *queries[i]) * 1e6) / 1e6
                    first_k = np.argsort(-rounded, kind="stable")[:k]
                    first_k = first_k[rounded[first_k] > 0]
                    nearest[i] = found[first_k], rounded[first_k]
        return nearest

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest vectors of one text."""
        return self.nearest_of_each([(terms, weights)], k)[0]


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples to compare texts with."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    base_rate: float

    def scores(self, found: list[np.ndarray], k: int) -> list[tuple[float, list[int]]]:
        """Score and nearest examples of each text; examples without a common term never count."""
        vectors = [self.vocabulary.vector(text) for text in found]
        return [self._vote(*vector, *near) for vector, near in zip(vectors, self.index.nearest_of_each(vectors, k))]

    def _vote(self, terms: np.ndarray, weights: np.ndarray, near: np.ndarray, cosines: np.ndarray) -> tuple[float, list[int]]:
        if not len(terms) or not len(self.doc_ids):
            return self.base_rate, []
        votes, faint = cosines**2 * self.stands_for[near], 0.05 * self.stands_for.min()
        prior = weights**2 @ self.vocabulary.toxic_share[terms]
        return float((votes @ self.toxic[near] + faint * prior) / (votes.sum() + faint)), self.doc_ids[near[:3]].tolist()


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, how many texts of either label hold it."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(texts(batch.column("text")), batch.column("toxic").to_pylist()):
            seen[toxic, np.unique(_buckets(text))] += 1
    held = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[0][held]), pa.array(seen[1][held])], names=["bucket", "clean", "toxic"])


def _counts(rows: DataFrame) -> list[int]:
    found = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    return [found.get(0, 0), found.get(1, 0)]


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` (doc_id, toxic) with their texts; other texts stay out of the join."""
    sieve = make_sieve(chosen.select("doc_id"))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.passes(batch.column("doc_id").to_numpy())))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(sift, "doc_id long, text string").join(chosen, "doc_id")


def learn_vocabulary(docs: DataFrame, learned: DataFrame, totals: list[int]) -> Vocabulary:
    """The terms most associated with toxic texts among ``learned`` (text, toxic); ``totals``: all labels, clean and toxic."""
    n = [max(1, x) for x in _counts(learned)]
    seen = learned.select("text", "toxic").mapInArrow(_holders, "bucket long, clean long, toxic long")
    seen = seen.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Chi-squared of holding the sequence against the label, both labels weighing the same.
    clean, toxic = F.col("clean") / n[0], F.col("toxic") / n[1]
    pooled = (clean + toxic) / 2
    strength = (toxic - clean) ** 2 / (pooled * (1 - pooled) * (1 / n[0] + 1 / n[1]))
    chosen = seen.where(toxic > clean).withColumn("strength", strength).where(F.col("strength") >= MIN_ASSOCIATION)
    rows = chosen.orderBy(F.desc("strength"), "bucket").limit(MAX_TERMS).collect()
    buckets, clean, toxic = (np.array([r[c] for r in rows], np.int64) for c in ("bucket", "clean", "toxic"))
    clean, toxic = clean * (totals[0] / n[0]), toxic * (totals[1] / n[1])
    term_of = np.full(1 << BITS, -1, np.int32)
    term_of[buckets] = np.arange(len(rows))
    vocabulary = Vocabulary(term_of, toxic / np.maximum(1e-9, clean + toxic), np.ones(len(rows)))
    return Vocabulary(term_of, vocabulary.toxic_share, _rarity(docs, vocabulary))


def _rarity(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Each term's inverse document frequency over all documents."""
    shared, n_terms = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.idf)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms + 1, np.int64)  # the last counts the documents
        for batch in batches:
            held[-1] += batch.num_rows
            for text in texts(batch.column("text")):
                held[shared.value.terms(text)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms + 1)), pa.array(held)], names=["term", "held"])

    total = np.zeros(n_terms + 1)
    for row in docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        total[row["term"]] = row["held"]
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Learn the terms of toxic documents, and index a bounded, even sample of labelled ones."""
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = _counts(known)
    clean_share = max(MIN_CLEAN, totals[1]) / max(1, totals[0])
    chosen = known.where((F.col("toxic") == 1) | (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < clean_share * 1_000_000))
    learned = _texts_of(docs, chosen).checkpoint()
    vocabulary = learn_vocabulary(docs, learned, totals)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.vector(t) for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("toxic"),
                    pa.array([t.astype("<i8").tobytes() for t, _ in found], pa.binary()),
                    pa.array([w.astype("<f8").tobytes() for _, w in found], pa.binary()),
                ],
                names=["doc_id", "toxic", "terms", "weights"],
            )

    sample = examples(learned.select("doc_id", "toxic"), "toxic", max_examples).select("doc_id").distinct()
    rows = (
        learned.join(F.broadcast(sample), "doc_id")  # max_examples ids at most
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))  # ids may repeat
        .mapInArrow(weigh, "doc_id long, toxic int, terms binary, weights binary")
        .toPandas()
    )
    rows["terms"] = [np.frombuffer(t, "<i8") for t in rows["terms"]]
    # Examples with the same strongest term lie together, which keeps the blocks' upper bounds close.
    rows["lead"] = [t[np.frombuffer(w, "<f8").argmax()] if len(t) else -1 for t, w in zip(rows["terms"], rows["weights"])]
    rows = rows.sort_values(["lead", "doc_id"])
    index = BlockMaxIndex(list(rows["terms"]), [np.frombuffer(w, "<f8") for w in rows["weights"]], len(vocabulary.idf))
    toxic = rows["toxic"].to_numpy(np.int64)
    stands_for = np.array([totals[label] / max(1, (toxic == label).sum()) for label in (0, 1)])[toxic]
    empty = stands_for * (rows["lead"].to_numpy() < 0)
    return ExampleIndex(
        vocabulary, index, rows["doc_id"].to_numpy(np.int64), toxic.astype(float), stands_for, float(empty @ toxic / max(1e-9, empty.sum()))
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> DataFrame:
    """doc_id, score (0 to 1) and evidence, the doc_ids of up to three nearest examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # its size is bounded by max_examples and MAX_TERMS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = shared.value.scores(list(texts(batch.column("text"))), neighbours)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                    pa.array([e for _, e in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "score", "evidence"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, evidence array<long>"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus, learning from the labels of two thirds of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence"
    )
