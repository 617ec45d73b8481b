import math
import random
from collections import Counter, defaultdict

import pytest

from txnrisk.operators.card_history import card_history, one_per_transaction
from txnrisk.operators.drift import column_drift

DAY = 86_400


def test_card_history_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key in range(400):
        card = rng.choice([1, 1, 1, 2, 3])
        second = rng.choice([0, 5, 5, DAY, DAY + 5, DAY + 6, 2 * DAY + 5]) + rng.randrange(3) * rng.randrange(4 * DAY)
        rows.append((key, card, second, rng.randrange(10**6) / 1000, rng.choice([None, float("nan"), 1.0, 2.0, 3.0])))
    schema = "TransactionID long, card1 long, TransactionDT long, TransactionAMT double, addr1 double"
    expected = {}
    for key, card, t, _, _ in rows:
        past = [r for r in rows if r[1] == card and r[2] < t]
        day = [r[3] for r in past if r[2] >= t - DAY]
        known = {r[4] for r in past if r[4] is not None and r[4] == r[4]}
        last = (t - max(r[2] for r in past)) / DAY if past else None
        expected[key] = (card, len(past), len(known), last, len(day), round(sum(day), 3))
    # A card or a time may be missing; the table of arrivals repeats and contradicts the labelled one.
    labelled = spark.createDataFrame(rows[:250] + rows[:20], schema)
    arrived = spark.createDataFrame(rows[250:] + [(0, 9, 9, 9.0, 9.0), (900, None, 5, 1.0, 1.0)], schema)
    found = {r[0]: tuple(r[1:]) for r in card_history(one_per_transaction(labelled, arrived)).collect()}
    assert found.pop(900) == (None, 0, 0, None, 0, 0.0)
    assert found == expected


def test_drift_equals_brute_force(spark):
    rng = random.Random(8)
    nan = float("nan")

    def table(n, shift):
        return [(i, rng.choice([None, nan, *range(9)]) if i % 3 else shift + rng.random(), rng.choice(["a", "A", "b ", None][shift:]), None) for i in range(n)]

    old, new = table(300, 0), table(170, 1)
    old, new = ([(i, None if v is None else float(v), s, e) for i, v, s, e in t] for t in (old, new))
    schema = "id long, v double, s string, none double"
    frames = [spark.createDataFrame(t, schema) for t in (old, new)]

    def present(rows, column):
        return [r[column] for r in rows if r[column] is not None and r[column] == r[column]]

    a, b = present(old, 1), present(new, 1)
    greatest = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    c, d = Counter(present(old, 2)), Counter(present(new, 2))
    levels = sum(abs(c[x] / c.total() - d[x] / d.total()) for x in c | d) / 2
    found = {r[0]: tuple(r[1:]) for r in column_drift(*frames, leave_out=["id"]).collect()}
    assert found == {
        "v": pytest.approx((1 - len(a) / 300, 1 - len(b) / 170, greatest)),
        "s": pytest.approx((1 - c.total() / 300, 1 - d.total() / 170, levels)),
        "none": (1.0, 1.0, None),
    }
    swapped = {r.column: r.distance for r in column_drift(*frames[::-1], leave_out=["id"]).collect()}
    assert swapped["v"] == pytest.approx(greatest) and swapped["s"] == pytest.approx(levels)
    assert {r.distance for r in column_drift(frames[0].limit(0), frames[1]).collect()} == {None}
