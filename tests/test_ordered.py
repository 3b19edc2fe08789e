"""Running aggregates give the same rows whether a group is scanned whole or in chunks."""

# All rows here are made up for the tests; several are deliberately malformed or corrupted.
from logtide.plans import delivery
from logtide.functions import ordered as O
from pyspark.sql import functions as F


def test_chunked_scans_equal_plain_window(spark):
    rows = [("g", i, (i * 37) % 101, i % 3) for i in range(1, 3001)] + [("h", i, i, 0) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "g string, o int, v int, flag int")
    scans = [O.Scan("r", "rank"), O.Scan("s", "sum", F.col("v")), O.Scan("m", "max", F.col("v"), before=True),
             O.Scan("p", "previous", F.col("v"))]
    plain = O.running(df, ["g"], ["o"], scans)
    chunked = O.running(df, ["g"], ["o"], scans, chunks=11)
    cols = ["g", "o", "r", "s", "m", "p"]
    assert sorted(plain.select(cols).collect()) == sorted(chunked.select(cols).collect())
    first = {r.g: r for r in plain.where("o = 1").collect()}
    assert first["g"].r == 0 and first["g"].p is None and first["g"].m is None


def test_idle_batches_in_chunks(spark, sf001):
    fan = delivery._fanned(spark, sf001)
    from logtide.operators import batching as B

    a = B.idle_batches(fan, 10).select(*delivery.PACKED_COLUMNS)
    b = B.idle_batches(fan, 10, chunks=9).select(*delivery.PACKED_COLUMNS)
    assert sorted(a.collect()) == sorted(b.collect())
