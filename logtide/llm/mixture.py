"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mixture's words. Shares follow the sources' weights but never
exceed ``most`` times what a source holds; what a full source leaves over is shared again among
the others. A source is then read in whole epochs as often as its target allows, and the rest of
the target is filled by Efraimidis-Spirakis sampling: each document draws an exponential key
divided by its quality weight, and documents are taken in the order of their keys until the
running total of their words reaches the budget.

The running total needs no task that sees a whole source: keys fall into ``KEY_RANGES`` ranges of
equal probability, whose totals are summed first, and only documents of one range meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 16_384


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets per source from a table of (source, source_size), one row per source.

    Sources take the weights in turn, in code point order with null last. A target is
    ``level * weight``, or ``most * source_size`` where that is less; the common level is the one
    at which targets add up to ``share`` of all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # In the order in which a rising level fills the sources: the level if all before are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    rows = rows.withColumn("level", F.first(fits, ignorenulls=True).over(everything))
    target = F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, doc_id: str = "doc_id",
                source: str = "source", weights=(5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` counts the words that the mixture takes of the document, repeats included: ``size``
    for each whole epoch and again if the sample takes it. The last document that a source gives
    is cut to what its budget still lacks, so the words taken equal the target rounded down, and
    no document exceeds ``ceil(most)`` times its size. ``quality`` (default 1) must be positive;
    twice the weight makes a document twice as likely to come next.

    Null sources form a source of their own. Documents without words take nothing. Rows that
    repeat an id are documents of their own with equal keys. Columns named like an output
    are replaced and those starting with ``mix_`` dropped. An empty table gives an empty table.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    quality = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    rows = (
        docs.withColumn("mix_key", -F.log(draw) / quality)
        .withColumn("size", size)
        .withColumn("mix_range", F.floor((F.lit(1.0) - F.exp(-F.col("mix_key"))) * KEY_RANGES))
        .withColumn("mix_source", F.col(source))
    )
    ranges = stored(rows.groupBy("mix_source", "mix_range").agg(F.sum("size").alias("words")), "mixture")
    sizes = ranges.groupBy(F.col("mix_source").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("mix_of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("mix_epochs"),
    )
    targets = targets.withColumn("mix_budget", F.floor(F.col("target")) - F.col("mix_epochs") * F.col("source_size"))
    earlier = Window.partitionBy("mix_source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("mix_source").alias("mix_of_range"), F.col("mix_range").alias("mix_range_of"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("mix_before"),
    )
    plan = stored(
        starts.join(targets, F.col("mix_of_range").eqNullSafe(F.col("mix_of"))).drop("mix_of"), "mixture")
    together = rows.drop("source_size", "target", "taken").join(
        plan, F.col("mix_source").eqNullSafe(F.col("mix_of_range")) & (F.col("mix_range") == F.col("mix_range_of")))
    in_order = Window.partitionBy("mix_source", "mix_range").orderBy("mix_key", doc_id, "size")
    reached = F.col("mix_before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("mix_budget") - (reached - F.col("size"))
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), left))
    mixed = together.withColumn("taken", (F.col("mix_epochs") * F.col("size") + sampled).cast("bigint"))
    return mixed.drop(*[c for c in mixed.columns if c.startswith("mix_")])
