"""Token counts after edits equal those of encoding the edited text anew."""

import os
import random

import pytest

from logtide.llm import token_counts
from logtide.llm.common import prepare

PARTS = ["a", "b", " ", "  ", "\n", "'s", "n't", "7", "é", ".", "word ", "the ", "\n\n"]


@pytest.fixture(scope="module")
def ranks(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return token_counts.read_ranks(prepare(spark), f"file://{folder}/byte_bpe_50k.tiktoken")


def made(rng, sizes):
    return "".join(rng.choice(PARTS) for _ in range(rng.choice(sizes)))


def test_trees_follow_any_edits(ranks):
    split, counts = token_counts._encoder(ranks, token_counts.PATTERN)
    encode, rng = counts.encoding.encode_ordinary, random.Random(1)
    for _ in range(400):
        text = made(rng, [0, 1, 5, 200, 600])
        tree = token_counts.TokenTree.of(text, split, counts)
        for _ in range(6):
            start, length, new = rng.randrange(len(text) + 2), rng.choice([0, 1, 3, 50]), made(rng, [0, 1, 4, 300])
            tree.edit(start, length, new)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length :]
            assert tree.text == text and tree.tokens == len(encode(text))


def test_edits_of_a_table_encode_only_their_surroundings(spark, ranks):
    text = "some words and more of them " * 2000
    rows = [(1, text, [(9, 4, "new"), (20_000, 0, " inserted")]), (2, None, [(0, 5, "x")]), (3, "", None), (4, "kept", [None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,text:string>>")
    after = {r.doc_id: r for r in token_counts.apply_edits(token_counts.count_tokens(docs, ranks), ranks).collect()}
    encode = token_counts._encoder(ranks, token_counts.PATTERN)[1].encoding.encode_ordinary
    assert after[1].n_tokens == len(encode(after[1].text)) and after[1].chars_encoded < 2000
    assert [after[i].text for i in (2, 3, 4)] == ["x", "", "kept"]
    assert token_counts.count_tokens(docs.where("false"), ranks).count() == 0
