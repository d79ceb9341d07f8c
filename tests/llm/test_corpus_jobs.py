"""Corpus jobs against brute force, exact round trips and held-out accuracy on small made-up texts."""

import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    grams,
    language_id,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    quality_rules,
    quality_scorer,
    repeated_lines,
    repeated_passages,
    toxicity,
)
from tillroll.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"  # the last clashes on purpose
random.seed(4)
ENGLISH = ["the", "river", "house", "with", "green", "window", "and", "they", "walked", "slowly", "there", "morning"]
GERMAN = ["der", "fluss", "haus", "mit", "grün", "fenster", "und", "sie", "gingen", "langsam", "dort", "morgen"]


def prose(n, words=ENGLISH):
    return " ".join(random.choice(words) + random.choice(["", "", "s", "ed"]) for _ in range(n))


@cache
def made_up_documents():
    base, passage = prose(120), prose(60)
    rows = [(i, prose(80, GERMAN if i % 3 == 0 else ENGLISH), "de" if i % 3 == 0 else "en", f"s{i % 3}") for i in range(40)]
    rows += [(100, base, "en", "s0"), (101, base, "en", "s0"), (102, base + " end", "en", None), (103, passage + " x " + base, "en", "s1")]
    rows += [(104, prose(5) + "\n" + passage + "\r\n " + prose(3), "en", "s1"), (105, None, None, None), (106, "", "en", "s2")]
    rows += [(107, " \n\t ", "en", "s2"), (108, "word", "en", "s2"), (109, "Grüße  aus  Köln  …", "de", "s2")]
    rows += [(110, prose(20_000), "en", "s0"), (111, "!!! 123", "en", "s0")]
    return [(*r, "x") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = made_up_documents()
    sets = {}
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets[r[0]] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=2).collect()}
    assert {k: r.component_id for k, r in found.items()} == group
    assert all(found[k].n_shingles == len(s) for k, s in sets.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 90)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {i: 0 for i in range(51)} | {90: 90, 100: 90}


def test_repeated_passages_match_brute_force(docs, empty):
    texts = {r[0]: split(r[1]) for r in made_up_documents()}
    first = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][j : j + 50]), i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, words in texts.items():
        gone = {k for j in range(len(words) - 49) if first[tuple(words[j : j + 50])] < i for k in range(j, j + 50)}
        assert found[i].text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_repeated_passages_with_rows_of_different_length_under_one_id(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(1, passage), (2, passage), (2, "only a few words")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(rows).collect())
    assert found == [(1, 60, 0), (2, 4, 0), (2, 60, 60)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_edit_distance():
    left = ["".join(random.choices("abc", k=random.randint(8, 30))) for _ in range(500)]
    right = ["".join(c for c in x if random.random() > 0.06) + random.choice(["", "a", "bc"]) for x in left]
    code = lambda x: np.frombuffer(x.encode("utf-32-le"), "<u4")
    found = repeated_lines.within_edits([code(x) for x in left], [code(x) for x in right], 2)
    assert found.tolist() == [edit_distance(a, b) <= 2 for a, b in zip(left, right)]


def test_lines_within_two_edits_form_classes(spark, empty):
    line = "A line that many pages carry at their foot"
    rows = [(1, f"{line}\nfirst own text here, long enough"), (2, f"other words, nothing alike at all\n{line}."), (3, f"\n{line[:-4]}foXt\nmore own words of the third page"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.line_no): r for r in repeated_lines.line_classes(docs).collect()}
    assert len(found) == 6
    assert [(found[k].class_doc_id, found[k].class_line_no) for k in ((1, 0), (2, 1), (3, 1))] == [(1, 0)] * 3
    left = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].split("\n")[0], 3: "\nmore own words of the third page", 4: None}
    assert repeated_lines.line_classes(empty).count() == 0


def test_links_of_lines_with_repeated_characters_match_brute_force(spark):
    lines = {f"Item {i} {mark * n} {j}" for mark in ".-" for n in (20, 24, 25) for i in range(1, 4) for j in range(3, 6)}
    lines = sorted(lines | {mark * n for mark in "=-" for n in range(20, 26)})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in repeated_lines.line_classes(docs).collect()}
    assert found == {i: sum(a != b and edit_distance(a, b) <= 2 for b in lines) for i, a in enumerate(lines)}


def test_edits_grow_with_the_length_of_short_lines(spark):
    random.seed(3)
    lines = sorted({"".join(random.choices("ab", k=random.randint(7, 24))) for _ in range(400)})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in repeated_lines.line_classes(docs).collect()}
    linked = lambda a, b: a != b and edit_distance(a, b) <= min(2, min(len(a), len(b)) // 10)
    assert found == {i: sum(linked(a, b) for b in lines) for i, a in enumerate(lines)}


def test_links_of_one_template_cost_rows_in_proportion_to_its_lines(spark):
    lines = [f"Page {i:02d} of the catalogue that every shop has on its counter" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert repeated_lines.linked_lines(docs).count() <= 1000
    found = repeated_lines.line_classes(docs).collect()
    assert {(r.class_doc_id, r.n_links, r.kept) for r in found} == {(0, 99, True), (0, 99, False)}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_a_line_linked_only_through_a_later_one_stays(spark):
    line = "A notice that many pages carry, number {}"
    docs = spark.createDataFrame([(i, line.format(n)) for i, n in enumerate(("1111", "2222", "1122", "1122"))], "doc_id long, text string")
    found = {r.doc_id: (r.class_doc_id, r.kept) for r in repeated_lines.line_classes(docs).collect()}
    assert found == {0: (0, True), 1: (0, True), 2: (0, False), 3: (0, False)}
    left = repeated_lines.drop_repeated_lines(docs.where("doc_id < 3")).collect()
    assert {r.doc_id for r in left if r.text} >= {0, 1}


def test_mostly_repeated_documents_lose_their_repeated_lines(spark):
    line = lambda d, i: " ".join(f"{w}{d}x{i}" for w in ENGLISH)
    first, second = ([line(d, i) for i in range(10)] for d in (1, 2))
    borrowed = [*first[:4], "own words that no other page has", *second[:4]]
    near_copy = [*first[:9], first[9].replace("morning", "evening")]
    texts = {1: first, 2: second, 3: borrowed, 4: near_copy, 5: first, 6: first[:3] + second[:3]}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    left = repeated_lines.drop_repeated_lines(docs)
    found = {r.doc_id: r.text.split("\n") for r in left.collect()}
    assert found == texts | {3: [borrowed[4]], 6: [""]}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(left).where("text <> ''").collect()} == {1, 2, 3}


def test_mix_meets_targets(docs, empty):
    found = mixing.mix(docs, block_words=4).collect()
    assert {r.doc_id: r.size for r in found} == {r[0]: len(split(r[1])) for r in made_up_documents()}
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 12
    assert mixing.mix(empty).count() == 0
    words = mixing.mixed_documents(docs).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == mixing.mix(docs).agg(F.sum("taken")).first()[0]


def test_mix_and_near_duplicates_with_missing_and_repeated_ids(spark):
    rows = [(None, prose(40), "a"), (None, prose(50), "a"), (1, prose(30), "a"), *[(2, "word " * 30, "b")] * 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").cache()
    words = lambda found: found.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).collect()
    assert sorted(words(mixing.mixed_documents(docs))) == sorted(mixing.mix(docs).groupBy("source").agg(F.sum("taken")).collect())
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 2]


def test_highest_quotients(spark):
    votes = {1: 53000.0, 2: 24000.0, 3: 23000.0}
    seats = spark.createDataFrame([(k, v, 7.0) for k, v in votes.items()], "id long, votes double, seats double")
    found = mixing.highest_quotients(seats, "votes", "seats", [], "won")
    assert {r.id: r.won for r in found.collect()} == {1: 3, 2: 2, 3: 2}


def test_packing_round_trip(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).collect()
    for doc_id, text, *_ in made_up_documents():
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    held = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert held.get(p.sequence_id, 0) == p.offset
        held[p.sequence_id] = p.offset + p.length
    assert max(held.values()) <= 1024 and sum(1024 - n for n in held.values()) < 1024
    assert packing.pack(empty, file).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(0)
    vectors = np.round(random_.normal(size=(300, 8)), 2)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] + [1.0] * 7), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("id") % 20 == 0, k=5).collect()
    for q in range(0, 300, 20):
        scores = [(-(vectors[q] * v).sum(), i) for i, v in enumerate(vectors) if i != q]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == [i for _, i in sorted(scores)[:5]]
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_in_many_lists(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(40, 16)) * 2
    vectors = centres[random_.integers(0, 40, 6000)] + random_.normal(size=(6000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    repeats = [(0, rows[0][1]), (0, [9.0] * 16), (60, rows[60][1])]  # of different vectors with one id the smallest stays
    table = spark.createDataFrame(rows + repeats, "vec_id long, embedding array<double>").repartition(5)
    vectors[0] = min(rows[0][1], [9.0] * 16)
    found = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("id") % 60 == 0).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    right = 0
    for q in range(0, 6000, 60):
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        assert len(found[q]) == 20 and all(scores[i] == s for i, s in found[q].items())
        right += len(found[q].keys() & set(np.argsort(-scores)[:20].tolist()))
    assert right >= 0.95 * 20 * 100


def test_languages_of_held_out_texts(docs, empty):
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i].lang_pred == ("de" if i % 3 == 0 else "en") for i in range(1, 40, 2))
    assert {found[i].lang_pred for i in (105, 106, 107, 111)} == {"und"}
    unseen = docs.sparkSession.createDataFrame([(1, "ж"), (2, "日本"), (3, "1 2")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred in ("de", "en") for r in language_id.predict(unseen, model).collect()} == {1: True, 2: True, 3: False}
    assert language_id.predict(docs, language_id.fit(empty)).where("lang_pred <> 'und'").count() == 0


def made_up_labels(spark):
    """Half of 200 texts hold invented insults or symbol junk, as the labels say."""
    rows = []
    for i in range(200):
        toxic, junk = i % 2, i % 5 == 0
        text = prose(70).split()
        text.insert(30, "blorfhead gnarfling" if toxic else "good neighbour")
        rows.append((i, " ".join(w.upper() + "!!###" for w in text) if junk else " ".join(text), int(not junk), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_and_toxicity_of_held_out_texts(spark, docs, empty):
    labelled = made_up_labels(spark).cache()
    index = toxicity.fit(labelled.select("doc_id", "text"), labelled.where("doc_id < 120"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, index).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 2 == 1) for i in range(120, 200))
    judged = {r.doc_id: r.kept for r in quality_rules.judge(labelled.select("doc_id", "text"), labelled.where("doc_id < 120")).collect()}
    assert all(judged[i] == (i % 5 != 0) for i in range(120, 200))
    scored = {r.doc_id: r.kept for r in quality_scorer.score_quality(labelled).collect()}
    assert np.mean([scored[i] == (i % 5 != 0) for i in range(200)]) > 0.95
    none = labelled.limit(0)
    assert quality_rules.judge(docs, none).where("kept").count() > 40
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, none)).where("score > 0").count() == 0
    assert quality_scorer.score_quality(empty).count() == 0


def test_rare_insults_count_whatever_the_sample(spark):
    """Made-up labelled texts: one toxic text in twelve holds an invented insult of its own kind."""
    word = lambda i: "good neighbour" if i % 2 == 0 else "zrugmolk vexbarn" if i % 24 == 1 else "blorfhead gnarfling"
    rows = [(i, f"{prose(30)} {word(i)} {prose(30)}", i % 2) for i in range(480)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    new = spark.createDataFrame([(1000, f"{prose(30)} zrugmolk vexbarn {prose(9)}"), (1001, prose(40))], "doc_id long, text string")
    for most in (6000, 4):
        index = toxicity.fit(labelled.select("doc_id", "text"), labelled, most)
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(new, index).collect()}
        assert scores[1000] >= toxicity.THRESHOLD > scores[1001]


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(5)
    dense = rng.random((500, 60)) * (rng.random((500, 60)) < 0.1)
    dense[100:140], dense[7] = dense[99], 0  # ties and a vector without terms
    dense /= np.maximum(1e-12, np.sqrt((dense**2).sum(1, keepdims=True)))
    held = [np.flatnonzero(v) for v in dense]
    index = toxicity.BlockMaxIndex(held, [v[t] for v, t in zip(dense, held)], 60)
    for query in [*dense[::9], dense[99], np.zeros(60)]:
        for k in (1, 15, 600):
            cosines = np.rint(dense @ query * 1e6) / 1e6
            expected = [i for i in np.lexsort((np.arange(500), -cosines))[:k] if cosines[i] > 0]
            terms = np.flatnonzero(query)
            found, near = index.nearest(terms, query[terms], k)
            assert found.tolist() == expected and np.allclose(near, cosines[expected])


def test_texts_that_read_the_index_together_find_their_own_nearest(monkeypatch):
    rng = np.random.default_rng(6)
    dense = np.zeros((700, 90))
    for i in range(700):  # seven kinds of vectors with terms of their own, so that most blocks are ruled out
        dense[i, 10 * (i // 100) : 10 * (i // 100) + 12] = rng.random(12) + 0.1
    dense /= np.sqrt((dense**2).sum(1, keepdims=True))
    monkeypatch.setattr(toxicity, "SHELF", 2)
    monkeypatch.setattr(toxicity, "TOGETHER", 9)
    terms = [np.flatnonzero(v) for v in dense]
    index = toxicity.BlockMaxIndex(terms, [v[t] for v, t in zip(dense, terms)], 90)
    queries = [*dense[::13], np.zeros(90)]
    found = index.nearest_of_each([(np.flatnonzero(q), q[q > 0]) for q in queries], 15)
    for query, (near, cosines) in zip(queries, found, strict=True):
        exact = np.rint(dense @ query * 1e6) / 1e6
        expected = [i for i in np.lexsort((np.arange(700), -exact))[:15] if exact[i] > 0]
        assert near.tolist() == expected and np.allclose(cosines, exact[expected])


def test_examples_are_even_and_bounded(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id % 100 = 0, 'few', 'many') as kind")
    found = grams.examples(rows, "kind", 600).groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in found} == {"few": 200, "many": 400}


def test_text_statistics(spark):
    rows = [(1, "a b c a b c\nx\nx\n\n#é 1!"), (2, None)]
    found = quality_rules.text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0][:6] == (1, 10, 13 - 1, 1, 1, 6)
    assert found[1][1:] == (0,) * 9


def test_checksum_of_ids():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == 0x99F8B879
