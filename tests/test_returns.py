"""Returned units go to the oldest purchase that still has some, never to a later one."""

import datetime
import random
from collections import Counter

import pytest

from tillroll.plans.returns import match_returns

SCHEMA = "customer_id string, product_id string, order_ts timestamp_ntz, item_id string, quantity int, unit_price double, discount_percent double"


def unit_by_unit(lines):
    """The same rule, a unit at a time over a queue per customer and product."""
    queues, taken = {}, Counter()
    for who, what, _, item, quantity, *_ in sorted(lines, key=lambda r: (r[2], r[3])):
        queue = queues.setdefault((who, what), [])
        queue += [item] * quantity
        for _ in range(-quantity):
            taken[item, queue.pop(0) if queue else None] += 1
    return taken


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_units_match_a_queue_per_customer_and_product(spark, block):
    random.seed(block)
    start = datetime.datetime(2025, 1, 1)
    lines = [
        (random.choice("AB"), random.choice("PPPQ"), start + datetime.timedelta(hours=random.randrange(200)), f"I{i:03}", random.choice([-7, -3, -2, -1, 0, 1, 2, 6]), 10.0, 0.0)
        for i in range(250)
    ]
    rows = match_returns(spark.createDataFrame(lines, SCHEMA), block).collect()
    found = {(r.return_item_id, r.purchase_item_id): r.units for r in rows}
    assert len(found) == len(rows) and found == unit_by_unit(lines)


def test_refund_and_price_paid(spark):
    def day(n):
        return datetime.datetime(2025, 1, n)

    lines = [
        ("A", "P", day(1), "I1", 2, 10.0, 50.0),
        ("A", "P", day(2), "I2", 1, 8.0, 0.0),
        ("A", "P", day(3), "I3", -4, 9.0, 0.0),
        ("A", "P", day(4), "I4", 9, 1.0, 0.0),
        ("B", "P", day(5), "I5", 3, 1.0, 0.0),
    ]
    rows = {r.purchase_item_id: (r.units, r.refund, r.paid) for r in match_returns(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert rows == {"I1": (2, 18.0, 10.0), "I2": (1, 9.0, 8.0), None: (1, 9.0, None)}
    assert match_returns(spark.createDataFrame([], SCHEMA)).count() == 0
