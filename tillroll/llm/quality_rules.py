"""Quality rules: a learned decision list over text statistics.

Each document gets interpretable statistics (``text_statistics``).  Sequential
covering then learns an ordered list of rules from labelled documents: a rule
is a conjunction of thresholds, grown on two thirds of the examples and pruned
on the other third; the junk it covers is set aside and the next rule is grown.
The list becomes one Spark conditional expression, so scoring adds no Python.

Learning reads at most ``max_examples`` labelled documents, those with the
smallest hash of their id; statistics and verdicts cover every document.

Defined cases: a null or empty text has zero words and fails the base rules;
without usable labels (or with labels of one kind only) the list is empty and
the base rules alone decide; a null doc_id is kept as a row; columns of the
input other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import texts, window_hashes, word_hashes
from tillroll.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_digits", "n_marks",
)  # one long column each
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
_FEATURES = ("n_words", *RATIOS)


def _table(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


_SYMBOLS = _table(b"#*$%&|<>")
_CAPITALS = _table(bytes(range(65, 91)))
_DIGITS = _table(b"0123456789")
_MARKS = _table(b"!?.,;:")
_WORD_STARTS = np.array([b not in b" \t\n\v\f\r" and b & 0xC0 != 0x80 for b in range(256)])


def _counts(text: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    words = word_hashes(text)
    _, which, times = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    repeated = np.flatnonzero(times[which] > 1) if len(which) else np.zeros(0, int)
    for i in range(3):
        covered[repeated + i] = True
    per_byte = np.bincount(text, minlength=256)
    total = lambda members: int(per_byte[members].sum())
    return (
        len(words), total(_WORD_STARTS), total(_SYMBOLS), len(lines) - len(set(lines)), int(covered.sum()),
        len(lines), total(_CAPITALS), total(_DIGITS), total(_MARKS),
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([_counts(t) for t in texts(batch.column("text"))], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c) for c in rows.T)], names=["doc_id", *COUNTS]
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and one count per statistic, over each whole text.

    ``word_chars`` counts code points inside words; ``n_symbols`` the characters
    ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside three-word windows found more than once.
    """
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_statistics, schema)


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; the texts are read once and not shuffled."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("document").field("text")
            rows = np.array([_counts(t) for t in texts(column)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column("document"), *(pa.array(c) for c in rows.T)], names=["document", *COUNTS])

    rules = fit_rules(docs, labels)
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    schema = f"document {whole.schema[0].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return whole.mapInArrow(measure, schema).where(~base_failed() & rejected_by(rules).isNull()).select("document.*")


def base_failed() -> Column:
    """True for texts with too few words or mostly repeated ones, whatever the labels say."""
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _feature(name: str) -> Column:
    if name not in RATIOS:
        return F.col(name).cast("double")
    over, under = RATIOS[name]
    return F.col(over) / F.greatest(F.col(under), F.lit(1))


@dataclass(frozen=True)
class Threshold:
    """One comparison of a rule: ``feature`` above or not above ``value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return _feature(self.feature) > self.value if self.above else _feature(self.feature) <= self.value

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.value if self.above else table[self.feature] <= self.value


Rule = tuple[Threshold, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for part in rule:
        found &= part.covers(table)
    return found


def _grow(table: dict[str, np.ndarray], junk: np.ndarray, max_parts: int) -> Rule:
    """Add the threshold with the largest information gain until only junk is covered."""
    rule: Rule = ()
    inside = np.ones(len(junk), bool)
    while len(rule) < max_parts and (~junk & inside).any():
        p0, n0 = (junk & inside).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, 65), method="lower"))
            for low, high in zip(cuts, cuts[1:]):
                for above in (True, False):
                    part = Threshold(name, above, float(low + high) / 2)
                    hit = part.covers(table) & inside
                    p, n = (junk & hit).sum(), hit.sum()
                    if p and (g := p * (np.log2(p / n) - np.log2(p0 / n0))) > gain:
                        best, gain = part, g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.covers(table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray], junk: np.ndarray, min_precision: float = 0.9, max_rules: int = 12, max_parts: int = 4
) -> list[Rule]:
    """Sequential covering: the ordered rules that pick out junk.

    A rule stays only if at least ``min_precision`` of what it covers among the
    held-back third is junk, so that clean documents are left alone.
    """
    rules: list[Rule] = []
    left = np.ones(len(junk), bool)
    pruning = np.arange(len(junk)) % 3 == 2
    while len(rules) < max_rules and (junk & left & ~pruning).any():
        grow, prune = left & ~pruning, left & pruning
        pick = lambda rows: {k: v[rows] for k, v in table.items()}
        rule = _grow(pick(grow), junk[grow], max_parts)
        held, held_junk = pick(prune), junk[prune]

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, held, len(held_junk))
            return ((held_junk & hit).sum() - (~held_junk & hit).sum()) / max(1, hit.sum())

        best = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covered(best, held, len(held_junk))
        if not best or not hit.any() or (held_junk & hit).sum() < min_precision * hit.sum():
            break
        rules.append(best)
        left &= ~_covered(best, table, len(junk))
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row; null if none does."""
    verdict = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        condition = F.lit(True)
        for part in rules[k - 1]:
            condition = condition & part.column()
        verdict = F.when(condition, F.lit(k)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> list[Rule]:
    """Learn the list from documents whose label ``quality`` is 0 (junk) or 1."""
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = text_statistics(docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi"))
    examples = (
        labelled.where(~base_failed())
        .join(F.broadcast(known), "doc_id")
        .select("doc_id", "quality", *[_feature(f).alias(f) for f in _FEATURES])
        .toPandas()
        .sort_values("doc_id")
    )
    table = {f: examples[f].to_numpy(float) for f in _FEATURES}
    return learn_rules(table, examples["quality"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed``, ``rule`` and ``kept``."""
    rules = fit_rules(docs, labels)
    judged = text_statistics(docs).withColumns({"base_failed": base_failed(), "rule": rejected_by(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus with rules learned from ``labels``."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
