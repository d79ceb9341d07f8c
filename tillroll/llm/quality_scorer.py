"""Quality classifier without hand labels: heuristics vote, their accuracies are estimated, a scorer learns.

Seven heuristic labellers look at text statistics and call a document good,
junk, or abstain.  They overlap and err, so expectation-maximisation estimates
how often each is right for good and for junk documents, from how often each
pattern of votes occurs over the whole corpus (at most 3**7 patterns, whatever
its size).  The posterior of a document's pattern is its weak label.  A linear
scorer over hashed n-gram presence is then trained on at most ``max_examples``
weakly labelled documents and scores every whole text.

Defined cases: a null or empty text gets no votes on its content, has weak label
null and score 0, and is not kept; if all documents look alike, the posterior
keeps to the prior; repeated rows give repeated results; other columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.grams import examples, presence_rows, score_presence
from tillroll.llm.quality_rules import text_statistics
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

SIZES = (1, 2, 3)
BITS = 14
MAX_EXAMPLES = 2000
AS_IS = np.arange(256, dtype=np.uint8)
JUNK, GOOD, ABSTAIN = 0, 1, 2


def _vote(value: Column, good: tuple[float, float], junk_outside: tuple[float, float]) -> Column:
    """Good within one range, junk outside a wider one, no vote between."""
    return (
        F.when(value.between(*good), GOOD).when(~value.between(*junk_outside), JUNK).otherwise(ABSTAIN).cast("int")
    )


def labellers() -> dict[str, Column]:
    """One vote per heuristic, over the columns of ``text_statistics``."""
    over = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols": _vote(over("n_symbols", "word_chars"), (0, 0.005), (0, 0.03)),
        "capitals": _vote(over("n_capitals", "word_chars"), (0, 0.12), (0, 0.4)),
        "marks": _vote(over("n_marks", "word_chars"), (0.001, 0.08), (0, 0.15)),
        "digits": _vote(over("n_digits", "word_chars"), (0, 0.1), (0, 0.3)),
        "repeats": _vote(over("n_repeat_words", "n_words"), (0, 0.2), (0, 0.5)),
        "repeated_lines": _vote(over("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.3)),
        "word_length": _vote(over("word_chars", "n_words"), (3, 9), (2, 15)),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" for each vote pattern, and each labeller's vote rates given (junk, good).

    Starts from the majority vote; a labeller's rates are kept off 0 and 1 by
    one imagined vote of each kind.
    """
    good = (votes == GOOD).sum(1) + 1.0
    posterior = good / (good + (votes == JUNK).sum(1) + 1)
    hot = np.stack([votes == v for v in (JUNK, GOOD, ABSTAIN)], 2).astype(float)  # patterns x labellers x votes
    rates = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        weights = np.stack([(1 - posterior) * counts, posterior * counts])
        rates = np.einsum("cp,plv->clv", weights, hot) + 1
        rates /= rates.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        logs = np.einsum("plv,clv->cp", hot, np.log(rates)) + np.log(prior)[:, None]
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior, rates


def train(flags: np.ndarray, soft: np.ndarray, ridge: float = 0.01, care: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights by bucket, and the margin from which a document counts as good.

    Ridge regression of 2 x label - 1 on normalised presence, either kind
    counting as much as the other.  There are far fewer examples than buckets,
    so the examples' coefficients are solved for and then folded into weights.
    The cut is set on leave-one-out margins; a good document lost costs ``care``
    times as much as a junk document kept.
    """
    flags /= np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
    share = np.clip(soft.mean(), 1e-3, 1 - 1e-3)
    weight = soft / share + (1 - soft) / (1 - share)
    inverse = np.linalg.inv(flags @ flags.T + ridge * np.diag(1 / weight))
    target = 2 * soft - 1
    answer = inverse @ target
    margins = target - answer / np.diag(inverse)
    cuts = np.concatenate(([margins.min() - 0.1], np.quantile(margins, np.linspace(0, 1, 401))))
    lost = [(soft * (margins < c)).sum() / max(soft.sum(), 1e-9) for c in cuts]
    missed = [((1 - soft) * (margins >= c)).sum() / max((1 - soft).sum(), 1e-9) for c in cuts]
    return flags.T @ answer, float(cuts[np.argmin(care * np.array(lost) + np.array(missed))])


def score_quality(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """doc_id, weak_label (posterior of the votes), score (0 to 1) and kept, for every document."""
    checkpoint_root(docs.sparkSession)
    names = list(labellers())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    votes = text_statistics(docs).where("n_words > 0").select("doc_id", *[v.alias(n) for n, v in labellers().items()])
    votes = votes.checkpoint()
    patterns = votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).orderBy(*names).toPandas()
    if patterns.empty:
        return docs.select(
            "doc_id", F.lit(None).cast("double").alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("kept")
        )
    posterior, _ = estimate(patterns[names].to_numpy(), patterns["n"].to_numpy(float))
    labels = docs.sparkSession.createDataFrame(pd.DataFrame(patterns[names].assign(weak_label=posterior)))
    weak = votes.join(F.broadcast(labels), names).select("doc_id", "weak_label")

    chosen = examples(weak.where("doc_id is not null").distinct(), F.col("weak_label") > 0.5, max_examples)
    rows = presence_rows(docs.join(F.broadcast(chosen), "doc_id"), AS_IS, SIZES, BITS).toPandas().sort_values("doc_id")
    flags = np.stack([np.unpackbits(np.frombuffer(g, np.uint8)) for g in rows["grams"]]).astype(np.float32)
    weights, cut = train(flags, rows["weak_label"].to_numpy())
    scored = score_presence(docs, weights[:, None].astype(np.float32), AS_IS, SIZES, BITS)
    margin = F.element_at("scores", 1)
    score = F.when(margin == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (margin - cut + 1) / 2)))
    weak_once = weak.groupBy("doc_id").agg(F.min("weak_label").alias("weak_label"))
    return scored.select("doc_id", score.alias("score")).join(weak_once, "doc_id", "left").select(
        "doc_id", "weak_label", "score", (F.col("score") >= 0.5).alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document of the corpus."""
    return score_quality(read_table(spark, data_dir, "documents"))
