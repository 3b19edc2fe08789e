"""Hard negatives equal those of a plain search over made-up vectors."""

import random

from pyspark.sql import functions as F

from logtide.llm import hard_negatives
from logtide.llm.common import prepare

ROWS = "vec_id long, embedding array<float>, label int, score string, slot string"


def searched(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    """The same answer by sorting all rows for each anchor."""
    import math

    known = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (str(label), [math.floor(x * 256) for x in vector])
        if sum(x * x for x in row[1]) >= 2**62:
            continue
        known[i] = min(known.get(i, row), row)
    out = set()
    for a in filter(is_anchor, known):
        scores = sorted((-sum(x * y for x, y in zip(known[a][1], known[b][1])), b) for b in known if b != a)
        same = [(s, b) for s, b in scores if known[b][0] == known[a][0]][:positives]
        other = [(-s, b) for s, b in scores if known[b][0] != known[a][0]]
        for score, positive in same:
            within = [(s, b) for s, b in other if low * -score <= 100 * s <= high * -score][:negatives]
            out.update((a, positive, k + 1, b, -score, s) for k, (s, b) in enumerate(within))
    return out


def test_equal_to_a_plain_search_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    # Quarters make many equal scores; a third of the rows repeat one vector.
    draw = lambda: [rng.randrange(-2, 5) / 4 for _ in range(6)]
    rows = [(i, [0.5] * 6 if i % 3 == 0 else draw(), rng.randrange(3), "x", "y") for i in range(400)]
    rows += [(7, draw(), 1, "x", "y"), (401, None, 1, "x", "y"), (402, [None] * 6, 1, "x", "y"), (403, [float("nan")] * 6, 1, "x", "y"),
             (404, [float("inf")] + [0.0] * 5, 1, "x", "y"), (405, draw(), None, "x", "y"), (None, draw(), 1, "x", "y"),
             (410, [1.0] * 3, 2, "x", "y"), (411, [], 2, "x", "y"), (420, [3.0e7] * 6, 1, "x", "y")]
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 300)  # 12 anchors a block
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 5)
    table = prepare(spark).createDataFrame(rows, ROWS).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == searched(rows, lambda i: i % 10 == 0)
    assert {r[2] for r in got} == {1, 2, 3}


def test_no_rows_give_no_negatives(spark):
    empty = prepare(spark).createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(10, [1.0], 1, "x", "y")], ROWS)
    assert hard_negatives.hard_negatives(alone, F.col("vec_id") % 10 == 0).collect() == []
