"""Approximate nearest neighbours by largest inner product, with early abandoning.

Vectors are dealt to lists around centroids.  A query scans the lists whose
centroids promise most.  Within a list, vectors are rotated by a random
orthogonal matrix and read in blocks of dimensions: after each block, the
distance so far, scaled up to all dimensions, is tested against the distance
that the query's current k-th neighbour allows, and candidates that fail are
abandoned.  A query first scans its best list; the k-th score found there goes
along to its other lists, which return better vectors only.  Scores of the
survivors are computed exactly, on the original vectors.  The inner product becomes a distance through
|q - v|^2 = |q|^2 + |v|^2 - 2 q.v, so vectors of any length compare rightly.

Centroids and the number of lists to scan are fitted on at most ``max_sample``
vectors, those with the smallest hash of vec_id: as many lists are scanned as
the sample's own neighbours need for ``recall``.  Every vector is indexed.
Large lists are cut into shards of about ``shard_rows`` vectors, so a list that
holds a third of the table is spread over many tasks.

Defined cases: vectors that are null, all zero, of another length than most, or
that hold a null or non-finite number take no part, as queries or candidates;
ties go to the smaller vec_id; a row never finds its own vec_id; of rows that share
a vec_id only the smallest vector takes part; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

NEIGHBOURS = 20
MAX_SAMPLE = 20_000
MAX_LISTS = 1024
SHARD_ROWS = 8192
TOGETHER = 64
STEP = 16
CONFIDENCE = 3.0


@dataclass(frozen=True)
class Lists:
    """Centroids, the vectors each list holds, and how many lists a query scans."""

    centroids: np.ndarray
    scanned: int
    sizes: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector: the nearest centroid."""
        return np.argmax(vectors @ self.centroids.T - (self.centroids**2).sum(1) / 2, axis=1)

    def for_queries(self, queries: np.ndarray, least: int, later: bool) -> list[np.ndarray]:
        """The lists that each query scans first, which hold ``least`` vectors if there are as many, or those it scans later."""
        order = np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")
        enough = ((np.cumsum(self.sizes[order], axis=1) < least).sum(1) + 1).tolist()
        return [o[n : self.scanned] if later else o[:n] for o, n in zip(order, enough)]


def fit_lists(sample: np.ndarray, total: int, recall: float, k: int, rounds: int = 10) -> Lists:
    """Cluster the sample, then find how many lists hold ``recall`` of its own neighbours."""
    count = int(np.clip(total // 500, 1, min(MAX_LISTS, max(1, len(sample) // 15))))
    if len(sample) == 0 or count == 1:
        return Lists(sample[:1], 1, np.zeros(min(1, len(sample)), np.int64))
    random = np.random.default_rng(3)
    centroids = sample[random.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        owner = Lists(centroids, 1, np.zeros(count)).of(sample)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        held = np.bincount(owner, minlength=count)
        centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids)
    owner = Lists(centroids, 1, np.zeros(count)).of(sample)
    asking = random.choice(len(sample), min(len(sample), 500), replace=False)
    scores = sample[asking] @ sample.T
    scores[np.arange(len(asking)), asking] = -np.inf
    nearest = np.argpartition(-scores, min(k, len(sample) - 2), axis=1)[:, :k]
    place = np.argsort(np.argsort(-(sample[asking] @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, owner[nearest], axis=1).ravel())
    return Lists(centroids, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1, np.zeros(count, np.int64))


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(5).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Scanner:
    """The vectors of one shard, ready to be scanned for one query after another."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        turned = self.vectors @ turn
        self.blocks = [np.ascontiguousarray(turned[:, i : i + STEP]) for i in range(0, turned.shape[1], STEP)]
        self.block_squares = [(block**2).sum(1) for block in self.blocks]
        self.squares = (self.vectors**2).sum(1)

    def survivors(self, turned: np.ndarray, squares: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which vectors may still score ``bounds`` or more for each (rotated) query: one row of flags per query.

        Vectors that all these queries have abandoned are not read further.
        """
        rows = np.arange(len(self.ids))
        so_far, alive = np.zeros((len(turned), len(rows))), np.ones((len(turned), len(rows)), bool)
        allowed, seen, dimensions = (squares - 2 * bounds + 1e-9)[:, None], 0, turned.shape[1]
        for block, block_squares in zip(self.blocks[:-1], self.block_squares):
            part = turned[:, seen : seen + STEP]
            so_far += block_squares[rows] - 2 * (part @ block[rows].T) + (part**2).sum(1)[:, None]
            seen += STEP
            least = max(1.0, dimensions / seen / (1 + CONFIDENCE / np.sqrt(seen)) ** 2) * so_far
            alive &= least - self.squares[rows] <= allowed
            wanted = alive.any(axis=0)
            if wanted.mean() < 0.7:
                rows, so_far, alive = rows[wanted], so_far[:, wanted], alive[:, wanted]
        flags = np.zeros((len(turned), len(self.ids)), bool)
        flags[:, rows] = alive
        return flags

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int, bound: float, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best, best first, ties by id, of those given and those in ``rows`` from ``bound`` on."""
        rows = rows[self.ids[rows] != query_id]
        # Summed row by row, so that equal vectors get equal scores.
        exact = (self.vectors[rows] * query).sum(1)
        good = exact >= bound
        if not good.any():
            return ids, scores
        ids, scores = np.concatenate((ids, self.ids[rows[good]])), np.concatenate((scores, exact[good]))
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(id, v): the vectors that take part, as doubles."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding").cast("array<double>")
    good = F.forall(v, finite) & F.exists(v, lambda x: x != 0)
    rows = table.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), v.alias("v")
    )
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (usual["n"] if usual else 0))
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id").checkpoint()
    if repeated.isEmpty():
        return rows
    smallest = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("v").alias("v"))
    return rows.join(repeated, "id", "left_anti").unionByName(smallest)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = 0.98) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k nearest found of every query row.

    ``is_query`` is a condition on ``id``, the vector's id.
    """
    checkpoint_root(table.sparkSession)
    rows = usable_vectors(table)
    result = "query_id long, vec_id long, score double"
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(MAX_SAMPLE).select("v").toArrow()["v"]
    if not total:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = fit_lists(_matrix(sample), total, recall, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fitted.of(_matrix(batch.column("v"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))], names=["id", "v", "list"])

    listed = rows.mapInArrow(assign, "id long, v array<double>, list int").checkpoint()
    sizes = np.zeros(len(fitted.centroids), np.int64)
    for row in listed.groupBy("list").count().collect():  # one row per list, MAX_LISTS at most
        sizes[row["list"]] = row["count"]
    lists = Lists(fitted.centroids, fitted.scanned, sizes)
    shards = np.maximum(1, -(-sizes // SHARD_ROWS))
    first_shard = np.cumsum(shards) - shards

    def ask(later: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                scanned = lists.for_queries(_matrix(batch.column("v")), k + 1, later)
                asked = [[s for x in found for s in range(first_shard[x], first_shard[x] + shards[x])] for found in scanned]
                rows = pa.array(np.repeat(np.arange(len(asked)), [len(a) for a in asked]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for a in asked for s in a], pa.int32()), *(batch.column(c).take(rows) for c in ("bound", "id", "v"))],
                    names=["shard", "bound", "id", "v"],
                )

        return send

    numbers = lambda values: F.array(*[F.lit(int(x)) for x in values])
    place = F.element_at(numbers(first_shard), F.col("list") + 1) + F.pmod(
        F.xxhash64("id"), F.element_at(numbers(shards), F.col("list") + 1)
    )
    held = listed.select(place.cast("int").alias("shard"), F.lit(None).cast("double").alias("bound"), "id", "v")
    turn = rotation(lists.centroids.shape[1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema(
            [("shard", pa.int32()), ("bound", pa.float64()), ("id", pa.int64()), ("v", pa.list_(pa.float64()))]
        ))
        asks = pa.compute.is_valid(table["bound"]).to_numpy()
        shard, bound, ids = (table[c].to_numpy() for c in ("shard", "bound", "id"))
        vectors = _matrix(table["v"]) if len(ids) else np.zeros((0, 1))
        # What a query has found in one shard of this task narrows its search in the next.
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for one in np.unique(shard[asks]):
            here = shard == one
            if not (here & ~asks).any():
                continue
            scanner = Scanner(ids[here & ~asks], vectors[here & ~asks], turn)
            queries = np.flatnonzero(here & asks)
            for some in (queries[i : i + TOGETHER] for i in range(0, len(queries), TOGETHER)):
                so_far = [best.get(ids[q], (np.zeros(0, np.int64), np.zeros(0))) for q in some]
                least = np.array([max(bound[q], scores[-1]) if len(scores) == k else bound[q] for q, (_, scores) in zip(some, so_far)])
                alive = scanner.survivors(vectors[some] @ turn, (vectors[some] ** 2).sum(1), least)
                for q, flags, at_least, held in zip(some, alive, least, so_far):
                    best[ids[q]] = scanner.nearest(ids[q], vectors[q], np.flatnonzero(flags), k, at_least, *held)
        for query_id, (found, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"]
            )

    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def search(queries: DataFrame, later: bool) -> DataFrame:
        asked = queries.mapInArrow(ask(later), "shard int, bound double, id long, v array<double>")
        return held.unionByName(asked).repartitionById(partitions, "shard").mapInArrow(scan, result)

    queries = listed.where(is_query).select("id", "v", F.lit(float("-inf")).alias("bound"))
    first = search(queries, later=False).withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("_bound"))
    narrowed = queries.join(bounds, "id", "left").select("id", "v", F.coalesce("_bound", "bound").alias("bound"))
    found = first.drop("rank").unionByName(search(narrowed, later=True))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched in all embeddings."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
