"""Column dependencies counted by hand, with missing values, repeated rows and both zeros."""

from tillroll.operators.dependencies import column_dependencies

SCHEMA = "town string, state string, `tax.rate` double"


def test_conflicts_and_exceptions(spark):
    rows = [("a", "X", 0.0), ("a", "X", -0.0), ("a", "X", 1.0), ("a", "Y", 2.0), ("b", "Y", 2.0), ("b", "Y", 2.0), ("", "Y", None), (None, "Z", 3.0)]
    found = {(r.determinant, r.dependent): tuple(r)[2:] for r in column_dependencies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("town", "state"): (3, 1, 1, False),
        ("state", "town"): (2, 1, 2, False),
        ("town", "tax.rate"): (2, 1, 2, False),
        ("tax.rate", "town"): (3, 1, 1, False),
        ("state", "tax.rate"): (3, 1, 1, False),
        ("tax.rate", "state"): (4, 0, 0, True),
    }


def test_columns_without_common_rows_hold(spark):
    for rows in ([], [("a", None, None), (None, "X", None)]):
        found = column_dependencies(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(found) == 6 and all(tuple(r)[2:] == (0, 0, 0, True) for r in found)


def test_values_spread_over_many_groups_are_counted_once(spark):
    rows = [(f"t{i % 7}" if i % 5 else None, f"s{i * i % 11}", float(i % 3)) for i in range(300)]
    distinct = set(rows)

    def by_hand(of, on):
        seen = {}
        for row in distinct:
            if row[of] is not None and row[on] is not None:
                seen.setdefault(row[of], []).append(row[on])
        against = [len(held) - max(map(held.count, held)) for held in seen.values()]
        return len(seen), sum(len(set(held)) > 1 for held in seen.values()), sum(against), not any(against)

    names = ["town", "state", "tax.rate"]
    found = column_dependencies(spark.createDataFrame(rows, SCHEMA), group_rows=10).collect()
    assert {tuple(r) for r in found} == {(a, b, *by_hand(i, j)) for i, a in enumerate(names) for j, b in enumerate(names) if i != j}
