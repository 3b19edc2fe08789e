"""Running aggregates in a group's order that stay parallel when one group is huge.

A window partitioned by a group key is one task per group. For a group too large for one task
(a hot shard, say), rows are range-partitioned in group order into chunks, each chunk is
scanned by its own window, and the chunk results are corrected with offsets computed from one
small summary row per (group, chunk): counts and sums add the totals of earlier chunks, maxima
take the larger, and the previous row of a chunk's first row is the last row of the chunk
before it. Everything is native Spark; the chunk assignment is materialised so it is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide import session

# Groups larger than this are split into chunks; smaller ones keep one plain window.
GROUP_ROWS_PER_TASK = 2_000_000


@dataclass
class Scan:
    """One running aggregate: ``kind`` is 'rank' (0-based position), 'sum', 'max' or 'previous'.

    'sum' and 'max' include the current row unless ``before`` is set; 'previous' is the value
    of the previous row in the group (NULL on the group's first row).
    """

    out: str
    kind: str
    value: Column | None = None
    before: bool = False


def largest_group(df: DataFrame, group: list[str]) -> int:
    top = df.groupBy(*group).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def running(df: DataFrame, group: list[str], order: list[str], scans: list[Scan], chunks: int | None = None,
            group_rows_per_task: int = GROUP_ROWS_PER_TASK) -> DataFrame:
    """Add each scan's column to ``df``; chunked only when a group exceeds one task's share."""
    spark = df.sparkSession
    if chunks is None and largest_group(df, group) <= group_rows_per_task:
        return _scan(df.withColumn("__chunk", F.lit(0)), group, order, scans, offsets=None).drop("__chunk")
    chunks = chunks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(chunks, *group, *order).withColumn("__chunk", F.spark_partition_id())
    ranged = session.cut_lineage(ranged)
    return _scan(ranged, group, order, scans, offsets=True).drop("__chunk")


def _value(scan: Scan) -> Column:
    return scan.value if scan.value is not None else F.lit(1)


def _scan(df: DataFrame, group: list[str], order: list[str], scans: list[Scan], offsets) -> DataFrame:
    local = Window.partitionBy(*group, "__chunk").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("__n", F.row_number().over(local))
    for s in scans:
        v = _value(s)
        if s.kind == "rank":
            staged = staged.withColumn(f"__l_{s.out}", F.col("__n") - 1)
        elif s.kind == "sum":
            staged = staged.withColumn(f"__l_{s.out}", F.sum(v).over(before if s.before else upto))
        elif s.kind == "max":
            staged = staged.withColumn(f"__l_{s.out}", F.max(v).over(before if s.before else upto))
        elif s.kind == "previous":
            staged = staged.withColumn(f"__l_{s.out}", F.lag(v).over(local))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    if offsets is None:
        out = staged
        for s in scans:
            local_value = F.col(f"__l_{s.out}")
            if s.kind == "sum":
                local_value = F.coalesce(local_value, F.lit(0))
            out = out.withColumn(s.out, local_value)
        return out.drop("__n", *[f"__l_{s.out}" for s in scans])

    order_struct = F.struct(*order)
    summary_aggs = []
    for s in scans:
        v = _value(s)
        if s.kind == "rank":
            summary_aggs.append(F.count(F.lit(1)).alias(f"__t_{s.out}"))
        elif s.kind == "sum":
            summary_aggs.append(F.sum(v).alias(f"__t_{s.out}"))
        elif s.kind == "max":
            summary_aggs.append(F.max(v).alias(f"__t_{s.out}"))
        else:
            summary_aggs.append(F.max_by(v, order_struct).alias(f"__t_{s.out}"))
    summary = df.groupBy(*group, "__chunk").agg(*summary_aggs)
    prior = Window.partitionBy(*group).orderBy("__chunk")
    earlier = prior.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = []
    for s in scans:
        t = F.col(f"__t_{s.out}")
        if s.kind in ("rank", "sum"):
            offset_cols.append(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"__o_{s.out}"))
        elif s.kind == "max":
            offset_cols.append(F.max(t).over(earlier).alias(f"__o_{s.out}"))
        else:
            offset_cols.append(F.lag(t).over(prior).alias(f"__o_{s.out}"))
    table = session.cut_lineage(summary.select(*group, "__chunk", *offset_cols))
    keys = [*group, "__chunk"]
    joined = staged.join(table, keys, "left")
    out = joined
    for s in scans:
        loc, off = F.col(f"__l_{s.out}"), F.col(f"__o_{s.out}")
        if s.kind == "rank":
            value = off + loc
        elif s.kind == "sum":
            value = F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))
        elif s.kind == "max":
            value = F.greatest(off, loc)
        else:
            value = F.when(F.col("__n") == 1, off).otherwise(loc)
        out = out.withColumn(s.out, value)
    return out.drop("__n", *[f"__l_{s.out}" for s in scans], *[f"__o_{s.out}" for s in scans])
