"""The stages of the corpus pipeline on made-up documents whose ids are null, repeated or shared."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from logtide.llm.common import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mark string, size string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    prepare(spark).createDataFrame([(1, words(50, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, base, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], SCHEMA)
    return dict(pipeline.STAGES)[stage](spark, docs, base)


def pairs(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_row_of_each_group_of_copies_stays(spark, base):
    a, b, c = words(1, 90), words(2, 90), words(3, 90)
    near = a.replace(a.split()[40], "changed", 1)
    rows = [(5, a), (5, a), (3, near), (None, a), (3, b), (None, c), (None, c), (9, None), (9, None), (10, "")]
    assert pairs(kept(spark, base, "near copies", rows)) == Counter([(3, near), (3, b), (None, c), (9, None), (10, "")])


def test_only_the_rows_that_leak_go(spark, base):
    leak, clean = f"{words(4, 30)} {words(50, 40)} {words(5, 30)}", words(6, 90)
    rows = [(1, leak), (1, clean), (None, leak), (None, clean), (2, None), (2, clean), (2, clean)]
    assert pairs(kept(spark, base, "benchmark leaks", rows)) == Counter([(1, clean), (None, clean), (2, None), (2, clean), (2, clean)])


def test_every_kind_of_id_can_be_mixed_in(spark, base):
    rows = [(k // 2 if k % 5 else None, words(k, 10)) for k in range(60)]
    mixed = kept(spark, base, "source mixture", rows)
    found = mixed.collect()
    assert set(pairs(mixed)) <= set(rows) and max(pairs(mixed).values()) == 1
    assert sum(r.taken for r in found) == 900 and all(0 < r.taken <= 2 * r.size == 20 for r in found)


def test_documents_of_no_letters_and_repeated_lines_go(spark, base):
    lines = "\n".join(words(k, 6) for k in range(70, 74))
    rows = [(1, "12 34"), (None, words(7, 40)), (2, None)]
    assert pairs(kept(spark, base, "language", rows))[(1, "12 34")] == 0
    cleaned = pairs(kept(spark, base, "line dedup", [(1, lines), (2, "own start\n" + lines), (3, None)]))
    assert cleaned == Counter([(1, lines), (2, "own start"), (3, None)])


def test_all_stages_take_an_empty_table(spark, base):
    for name, stage in pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), base).collect() == [], name
