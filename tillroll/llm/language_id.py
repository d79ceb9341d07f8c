"""Language identification with a string kernel.

Two texts are as alike as the n-grams that both hold (a blended spectrum of one
to three bytes, counted by presence), over the geometric mean of their numbers.
Kernel ridge regression, one language against the rest, is solved in the span
of a few landmark texts (Nystroem).  As this kernel is linear in the presence
vectors, landmarks and coefficients fold into one matrix, and texts are scored
in blocks by a matrix product.

``max_examples`` bounds the texts learned from, taken evenly from the languages
by hash of doc_id; every document is scored on its whole text.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; so
is every text when nothing can be learned; null languages are not learned from;
repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.grams import examples, presence_rows, score_presence
from tillroll.llm.text import LOWER
from tillroll.sources.tables import read_table

SIZES = (1, 2, 3)
BITS = 14
MAX_EXAMPLES = 2000
LANDMARKS = 400
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages


def solve_landmarks(flags: np.ndarray, targets: np.ndarray, landmarks: int, ridge: float) -> np.ndarray:
    """Kernel ridge regression in the span of the first ``landmarks`` rows, as weights of the buckets."""
    flags /= np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
    chosen = flags[:landmarks]
    near, among = flags @ chosen.T, chosen @ chosen.T
    left = near.T @ near + ridge * among + 1e-6 * len(flags) * np.eye(len(chosen))
    return chosen.T @ np.linalg.solve(left, near.T @ targets)


def fit(labelled: DataFrame, max_examples: int = MAX_EXAMPLES, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang)."""
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    chosen = examples(known.select("doc_id", "lang").distinct(), "lang", max_examples)
    # One text for each, as ids may repeat; languages take turns, so that the landmarks hold all of them.
    learned = known.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    rows = presence_rows(learned, LOWER, SIZES, BITS).toPandas().sort_values(["lang", "doc_id"])
    rows = rows.iloc[rows.groupby("lang").cumcount().argsort(kind="stable")]
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    flags = np.stack([np.unpackbits(np.frombuffer(g, np.uint8)) for g in rows["grams"]]).astype(np.float32)
    targets = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    return LanguageModel(languages, solve_landmarks(flags, targets, landmarks, 0.1).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document."""
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # The text goes through the scorer once; one that can't be read is null there and has no n-grams.  A last
    # column of ones tells it from a text whose n-grams the model has never seen, which scores 0 for all languages.
    given = docs.select("doc_id", F.when(readable, F.col("text")).alias("text"))
    weights = np.hstack((model.weights, np.ones((len(model.weights), 1), np.float32)))
    scored = score_presence(given, weights, LOWER, SIZES, BITS)
    scored = scored.select("doc_id", F.slice("scores", 1, len(model.languages)).alias("scores"), (F.element_at("scores", -1) == 0).alias("empty"))
    best, empty = F.array_max("scores"), F.col("empty")
    place = F.array_position("scores", best).cast("int")
    names = F.array(*[F.lit(x) for x in model.languages])
    return scored.select(
        "doc_id",
        F.when(empty, F.lit(UNKNOWN)).otherwise(F.element_at(names, place)).alias("lang_pred"),
        F.when(empty, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (best + 1) / 2))).alias("score"),
    )


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
