"""Connected groups equal those of a union-find over the same links."""

import random

import pytest

from logtide.llm.components import connected


def roots_of(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _random(n, m):
    draw = random.Random(5)
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]


@pytest.mark.parametrize("links", [
    [],
    [(1, 2), (1, 3), (3, 1), (7, 9)],
    [(k, k + 1) for k in range(60)],
    [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(100)],
    _random(200, 150),
], ids=["none", "stars", "chain", "shuffled chain", "random"])
def test_groups_equal_union_find(spark, links):
    found = connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    wanted = roots_of([link for link in links if link[0] != link[1]])
    assert len(found) == len(wanted)
    assert {r.node: r.root for r in found} == wanted


def test_links_two_steps_from_their_root_take_few_stages(spark):
    links = spark.createDataFrame([(k, k // 10) for k in range(100, 1000)] + [(k, k // 10) for k in range(10, 100)], "a bigint, b bigint")
    context, joins = spark.sparkContext, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    context.setJobGroup("two steps", "connected groups")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = connected(links)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert {r.node: r.root for r in found.collect()} == {k: int(str(k)[0]) for k in range(1, 1000)}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("two steps") for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in map(tracker.getStageInfo, stages) if s and s.numCompletedTasks]
    assert 0 < len(ran) <= 13
