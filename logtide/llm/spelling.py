"""Spelling variants: words one edit apart, each led to the far more frequent word that it is a form of.

An edit inserts, deletes or replaces one letter, so the letters of two such words, taken as multisets,
differ in at most two places. Candidates come from PartEnum signatures for that Hamming distance:
the alphabet is cut into ``len(PARTS)`` parts, and a signature is what is left of a word's sorted
letters without two of them. Letters that differ lie in at most two parts, so near words have at
least one signature in common, whatever the edit. They also begin or end alike, for an edit leaves
one half of a word as it was; a signature counts together with either end. An equality join finds the
candidates, and the join itself checks the edit distance, so that no other pair ever leaves it.

Every join here is of tables that grow with the vocabulary. They are small on disk and many times
that in memory, so all of them are merge joins and none is broadcast through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Every fourth letter of the alphabet, accented ones included: parts of about equal use.
_ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = [_ALPHABET[k::4] for k in range(4)]
SHORTEST = 6
RAREST = 5
TIMES = 5
# A task counts so many different words before it passes them on.
WORDS_HELD = 200_000


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spelled=None) -> DataFrame:
    """Rows (word, n) for the runs of letters in all texts, with A to Z in lower case.

    A word has several rows, to be added up. ``spelled(doc_id, word)``, if given, says what a document's
    word is counted as. Null texts have no words.
    """
    def counted(batches):
        held = Counter()
        for batch in batches:
            for own, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = LETTERS.findall(data.lower().decode())  # bytes.lower changes ASCII letters only
                if spelled is None:
                    held.update(found)
                    continue
                for word, n in Counter(found).items():
                    held[spelled(own, word)] += n
            if len(held) > WORDS_HELD:
                yield _counts(held)
                held = Counter()
        yield _counts(held)

    texts = docs.where(F.col(text).isNotNull()).select(doc_id, F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(counted, "word string, n bigint")


def _counts(held: Counter):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])


def signatures(word: Column, half: int) -> Column:
    """Hashes of which two words within one edit of each other share at least one.

    Both words must have at least ``2 * half`` letters.
    """
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    ends = F.substring(word, 1, half), F.substring(word, -half, half)
    left = [F.translate(letters, a + b, "") for a, b in combinations(PARTS, 2)]
    return F.array(*[F.xxhash64(F.lit(2 * k + side), rest, end) for k, rest in enumerate(left) for side, end in enumerate(ends)])


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Pairs (word, near, near_n) of distinct words of a table (word, n) that are one edit apart, both ways round."""
    keyed = words.select("word", "n", F.explode(signatures(F.col("word"), shortest // 2)).alias("signature"))
    other = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("signature").alias("shared"))
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = keyed.hint("merge").join(other, (F.col("signature") == F.col("shared")) & (F.col("word") < F.col("near")) & close)
    pairs = pairs.select("word", "near", "n", "near_n").distinct()
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of (word, form) leads to; every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("further"))
        stepped = stored(reached.hint("merge").join(onward, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        reached = stepped.drop("moved")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, times: int = TIMES) -> DataFrame:
    """Group the words of a table (word, n), whose rows of one word are added up; see :func:`count_words`.

    Words of at least ``shortest`` letters that occur ``rarest`` times or more are kept, one row each:
    ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words one edit away) and ``form_n``. ``form``
    is the most frequent near word (ties: the first in code point order) if it occurs at least ``times``
    as often, else null. ``root`` is where following forms ends, the word itself without one. Null words
    are left out; ``shortest`` is at least 2. An empty table gives an empty one.
    """
    counted = words.groupBy("word").agg(F.sum("n").alias("n"))
    kept = stored(counted.where((F.length("word") >= shortest) & (F.col("n") >= rarest)), "spelling")
    best = near_words(kept, shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = kept.hint("merge").join(best, "word", "left").withColumn("leads", -F.col("best.less") >= F.lit(times) * F.col("n"))
    formed = stored(formed.select(
        "word", F.when(F.col("leads"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("leads"), -F.col("best.less")).alias("form_n")), "spelling")
    ends = roots(formed.where("form is not null"))
    return formed.hint("merge").join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
