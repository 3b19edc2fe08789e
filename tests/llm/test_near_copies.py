"""Near copies equal those of comparing all pairs of made-up texts."""

import random
import re

import numpy as np

from logtide.llm import near_copies
from logtide.llm.common import prepare


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()


def compared(docs):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and common and 100 * common >= 80 * union:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_texts():
    """Made up: families of edited copies around and beyond the threshold, copies, and odd texts."""
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "One", "one", "ONE two", "é É", "one two three", "x " * 50, "a b c"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 300]))]
        for edits in range(14):
            words = base.copy()
            for _ in range(edits * len(base) // 100 + edits % 2):
                words[rng.randrange(len(words))] = f"e{rng.randrange(99)}"
            texts.append(" ".join(words))
            if edits % 5 == 0:
                texts.append(" ".join(words).upper())
    texts.append(" ".join(f"v{k % 7_000}" for k in range(30_000)))
    rng.shuffle(texts)
    return texts


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    docs = list(enumerate(made_texts(), 10))
    table = prepare(spark).createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, id string, bucket string").repartition(3)
    wanted = compared(docs)
    assert {tuple(r) for r in near_copies.near_copies(table).collect()} == wanted
    monkeypatch.setattr(near_copies, "STAR_TEXTS", 3)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    assert {tuple(r) for r in near_copies.near_copies(table).collect()} == wanted
    assert near_copies.near_copies(table.limit(0)).collect() == []


def test_sketches_are_full_and_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(8)
    for size in (1, 5, 40, 900):
        agreed = []
        for _ in range(60):
            pool = rng.integers(1, 1 << 62, size * 2, dtype=np.uint64)
            common = pool[: size - size // 3]
            a, b = np.r_[common, pool[size : size + size // 3]], np.r_[common, pool[size + size // 3 : size + 2 * (size // 3)]]
            both = near_copies.sketches([np.unique(a), np.unique(b)])
            assert (both != np.iinfo(np.uint64).max).all()
            agreed.append((both[0] == both[1]).mean())
        assert abs(np.mean(agreed) - len(common) / (len(common) + 2 * (size // 3))) < 0.03
