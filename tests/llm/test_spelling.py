"""Spelling variants equal those of a plain comparison of all words."""

import random
import re
from collections import Counter

from logtide.llm import spelling
from logtide.llm.common import prepare


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:] and len(a) == len(b)


def compared(counts, times=5):
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-kept[v], v) for v in kept if one_edit(w, v)) for w in kept}
    form = {w: near[w][0][1] for w in kept if near[w] and -near[w][0][0] >= times * kept[w]}
    out = set()
    for w, n in kept.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), kept.get(form.get(w))))
    return out


def test_equal_to_comparing_all_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeéÿß×") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    for _ in range(400):  # edits of edits, so that chains and ties appear
        w = rng.choice(words)
        k = rng.randrange(len(w))
        words.append(rng.choice([w[:k] + w[k + 1:], w[:k] + rng.choice("abzé") + w[k:], w[:k] + rng.choice("abzé") + w[k + 1:]]))
    counts = {w: rng.choice([4, 5, 6, 25, 26, 130, 700]) for w in set(words)}
    rows = [(w, part, "y") for w, n in counts.items() for part in (1, n - 1)] + [(None, 9, "y")]
    table = prepare(spark).createDataFrame(rows, "word string, n long, root string")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    wanted = compared(counts)
    assert len(got) == len(wanted) and set(got) == wanted
    assert any(root != form for _, form, root, *_ in wanted if form), "no chain of forms in the made-up words"
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_words_are_runs_of_letters_with_ascii_lowered(spark, monkeypatch):
    texts = ["ÀB c×d'Ef_gĀhÿ ab AB", "", None, "1 2", "ab ab xy"]
    docs = prepare(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    wanted = Counter((i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    monkeypatch.setattr(spelling, "WORDS_HELD", 2)
    for spelled, name in ((None, lambda i, w: w), (lambda i, w: f"{i}{w}",) * 2):
        got, want = Counter(), Counter()
        for r in spelling.count_words(docs, spelled=spelled).collect():
            got[r.word] += r.n
        for (i, w), n in wanted.items():
            want[name(i, w)] += n
        assert got == want


def test_no_table_of_words_is_broadcast(spark, monkeypatch):
    """A vocabulary of a few megabytes on disk takes hundreds once it is spread out by signature."""
    plans = []
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(spelling, "stored", lambda df, name, keep=spelling.stored: (plan(df), keep(df, name))[1])
    table = prepare(spark).createDataFrame([("lettters", 5), ("letters", 50), ("another", 9)], "word string, n long")
    plan(spelling.spelling_variants(table))
    assert sum(p.count("SortMergeJoin") for p in plans) >= 4 and not any("Broadcast" in p for p in plans)
