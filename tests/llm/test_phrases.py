"""Collocations against counts taken in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string"  # the last clashes on purpose


def brute_force(rows, least, most):
    counts, total, lower = defaultdict(Counter), Counter(), {i: i + 32 for i in range(65, 91)}
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], total[lang], score))
        found += [(lang, i, p.decode(), *rest) for i, (_, _, p, *rest) in enumerate(sorted(kept)[:most], 1)]
    return sorted(found)


def made_up_rows():
    random.seed(8)
    words = ["New", "york", "city", "the", "the", "of", "é", "Über", "ÉTÉ", "x\xa0y", "😀", "a-b", "sea"]
    marks = [" ", " ", " ", "\t ", ", ", ".", "\n", "\r", "!", "\v"]
    text = lambda: "".join(random.choice(words) + random.choice(marks) for _ in range(random.randint(0, 90)))
    rows = [(i, text(), random.choice(["en", "de", None]), "x") for i in range(150)]
    return [*rows, (900, None, "en", "x"), (901, "", None, "x"), (902, "one two " * 4000, "en", "x"), (0, "again the same", "en", "x"), (903, ". , \n", "fr", None)]


@pytest.mark.parametrize("budget", [phrases.GROUP_SUFFIXES, 50])
def test_phrases_match_brute_force(spark, budget):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, 10, 40, budget).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 40)


def test_words_spelled_like_their_language(spark):
    rows = [(i, f"hier {lang} dort {lang} {lang}", lang, "x") for i in range(12) for lang in ("de", "en", "fr", "und", None)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 10, 40).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 40)


def test_groups_keep_to_the_budget():
    in_slot = np.array([5, 0, 5, 1, 45, 3, 10, 2])
    groups = phrases.group_prefixes(in_slot, 10)
    assert groups.first.tolist() == [0, 0, 0, 1, 2, 7, 8, 9]
    assert groups.spread.tolist() == [1, 1, 1, 1, 5, 1, 1, 1] and groups.count == 10


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
