"""Removing lines that repeat elsewhere, found as overlapping windows of three lines.

A single line recurs too easily to mean anything, a run of three seldom does. Every three
consecutive lines are hashed; a window's first occurrence in the corpus, by document id and then
position, stays, and later ones mark the lines they cover, but for those that the first one covers
too. Marked lines go, each once, however many windows cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from ``text`` the lines covered by later occurrences of three-line windows.

    Adds ``lines`` and ``lines_removed``. Lines end at ``\\n``. Texts under three lines and windows
    of blank lines alone never match. A null text stays null and counts no lines; a text of which
    every line goes becomes empty. A null id comes before all others. Rows that repeat both id and
    text are one document: they are treated alike and are no repetition of each other. Columns
    starting with ``window_`` are dropped.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("window_")])
    rows = docs.withColumn("window_lines", F.split(F.col(text), "\n", -1)).withColumn(
        "window_text", F.xxhash64(F.col(text)))
    # Two hashes with different seeds make 128 bits: no false match in any corpus.
    spans = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("window_lines") - WINDOW),
                 lambda i: F.trim(F.array_join(F.slice("window_lines", i + 1, WINDOW), "")) != ""),
        lambda i: F.struct(i.alias("at"), F.array_join(F.slice("window_lines", i + 1, WINDOW), "\n").alias("of")))
    windows = (
        rows.where(F.size("window_lines") >= WINDOW)
        .select(F.struct(F.col(doc_id).alias("id"), F.col("window_text").alias("text")).alias("doc"),
                F.inline(spans))
        .select("doc", "at", F.xxhash64(F.lit(1), "of").alias("a"), F.xxhash64(F.lit(2), "of").alias("b"))
    )
    firsts = (
        windows.groupBy("a", "b")
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("a", "b", "first")
    )
    # A window that overlaps its own first occurrence, as in a run of equal lines, marks only what lies beyond.
    start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    covered = (
        windows.join(firsts, ["a", "b"])
        .where(F.struct("doc", "at") > F.col("first"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct(start.alias("start"), (F.col("at") + WINDOW - 1).alias("stop"))).alias("at"))
        .select(F.col("doc.id").alias("window_id"), F.col("doc.text").alias("window_of"),
                F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(i["start"], i["stop"])))).alias("window_covered"))
    )
    marked = rows.drop("window_lines").join(
        covered, F.col(doc_id).eqNullSafe(F.col("window_id")) & (F.col("window_text") == F.col("window_of")), "left")
    marked = marked.withColumn("window_lines", F.split(F.col(text), "\n", -1)).withColumn(
        "lines", F.when(F.col(text).isNull(), 0).otherwise(F.size("window_lines")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("window_lines") - 1), F.col("window_covered"))
    cleaned = F.array_join(F.transform(kept, lambda i: F.get("window_lines", i)), "\n")
    marked = marked.withColumn("lines_removed", F.coalesce(F.size("window_covered"), F.lit(0))).withColumn(
        text, F.when(F.col("window_covered").isNull(), F.col(text)).otherwise(cleaned))
    return marked.withColumn("lines_removed", F.greatest("lines_removed", F.lit(0))).drop(
        *[c for c in marked.columns if c.startswith("window_")])
