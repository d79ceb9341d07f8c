"""Cross-selling rules by brute force and reorder scores that never look ahead."""

import random
from itertools import combinations

import pytest

from helpers import customer, order, shop
from tillroll.functions.text import title_case
from tillroll.plans import baskets, reorders


def brute_force_rules(rows, one_in):
    count = {}
    for row in rows:
        for k in range(1, len(row) + 1):
            for s in combinations(sorted(row), k):
                count[s] = count.get(s, 0) + 1
    n = sum(bool(row) for row in rows)
    frequent = {s: c for s, c in count.items() if one_in * c >= n}
    return {
        (tuple(x for x in s if x != c), c): (f, f / n, f / frequent[tuple(x for x in s if x != c)], f * n / (frequent[tuple(x for x in s if x != c)] * frequent[c,]))
        for s, f in frequent.items() if len(s) > 1 for c in s
    }


@pytest.mark.parametrize("one_in", [5, 12, 30])
def test_rules_match_brute_force(spark, one_in):
    random.seed(one_in)
    kinds = ["Ä", "a", "B", "c d", "e", "F", "g", "h"]
    rows = [set(random.sample(kinds, random.choices([0, 1, 2, 3, 8], [1, 4, 4, 3, 1])[0])) for _ in range(60)]
    found = baskets.association_rules(spark.createDataFrame([(list(r),) for r in rows], "items array<string>"), one_in).collect()
    want = brute_force_rules(rows, one_in)
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in found}
    assert len(got) == len(found) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert all(got[(a,), b][3] == got[(b,), a][3] for (*rest, a), b in got if not rest)


def test_no_baskets_no_rules(spark):
    assert baskets.association_rules(spark.createDataFrame([], "items array<string>")).count() == 0


def months_of_orders(last_quarter):
    """Made-up customers: C0 to C19 order monthly until March 2026, S0 to S19 ordered once in 2024."""
    orders = [order(f"O{i}-{m}", f"C{i}", f"{2024 + m // 12}-{m % 12 + 1:02}-0{i % 9 + 1} 10:00:00") for i in range(20) for m in range(27)]
    orders += [order(f"S{i}", f"S{i}", f"2024-0{i % 9 + 1}-01 08:00:00") for i in range(20)]
    return orders + [order(f"L{c}", c, "2026-04-01 00:00:00") for c in last_quarter]


def test_scores_use_nothing_from_the_cutoff_on(spark, tmp_path):
    people = [customer(f"{k}{i}", reg="2023-01-01") for k in "CS" for i in range(20)] + [customer("NEW")]
    scored = []
    for name, later in (("regulars", [f"C{i}" for i in range(20)]), ("others", ["S1", "S2", "NEW"])):
        data = shop(spark, people, orders=months_of_orders(later))
        rows = reorders.repeat_order_scores(spark, data, str(tmp_path / name)).collect()
        assert {r.customer_id for r in rows if r.ordered_again} == set(later) - {"NEW"}
        scored.append({r.customer_id: (r.orders_before, r.score) for r in rows})
        measures = {r.ranked_by: r.measure for r in spark.read.parquet(str(tmp_path / name / "measures")).collect()}
        pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in rows if a.ordered_again for b in rows if not b.ordered_again]
        assert measures["score"] == pytest.approx(sum(pairs) / len(pairs)) and "orders_before" in measures
    assert scored[0] == scored[1] and len(scored[0]) == 40
    assert min(s for c, (_, s) in scored[0].items() if c[0] == "C") > 0.9 > 0.1 > max(s for c, (_, s) in scored[0].items() if c[0] == "S")


def test_scores_without_any_past(spark):
    assert reorders.repeat_order_scores(spark, shop(spark)).count() == 0
    one = reorders.repeat_order_scores(spark, shop(spark, [customer("C1")], orders=[order("O1", "C1", "2026-03-31 23:59:59")])).collect()
    assert [(r.orders_before, r.ordered_again) for r in one] == [(1, False)] and 0 <= one[0].score <= 1


def test_title_case_applied_twice_changes_nothing(spark):
    names = ["ßa", "straße STRASSE", "two-way t-bar (3-pack) 4k", "ŉb", "ǆ", " é\t", "aİb", "ΑΣ"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    once = rows.select(title_case(rows["name"]).alias("name"))
    assert [r[0] for r in once.select(title_case(once["name"])).collect()] == [r[0] for r in once.collect()]
    assert once.collect()[2][0] == "Two-Way T-Bar (3-Pack) 4K"
