"""Operations reports against plain Python, on rows made up for the test and on stored tables."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from logtide.plans import logs, operations
from logtide.sources import records as S


def test_incidents_equal_one_pass_in_time_order(spark):
    draw, start = random.Random(3), dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(seconds=s) for s in (0, 1799, 3598, 5398, 7198, 7198)]  # gaps of just under, then just 30 minutes
    rows = [("edge", "t", t, "error") for t in times]
    rows += [(draw.choice("ab"), draw.choice(["x", "y", None]), start + dt.timedelta(seconds=draw.randrange(200_000)),
              draw.choice(["error", "critical"])) for _ in range(250)]
    wanted, last = defaultdict(list), {}
    for app, task, at, level in sorted(rows, key=lambda r: (r[0], r[2])):
        if app not in last or (at - last[app][1]).total_seconds() >= 1800:
            last[app] = (at, at)
        last[app] = (last[app][0], at)
        wanted[app, last[app][0]].append((at, level, task))
    table = spark.createDataFrame(rows, "container_app string, container_task string, timestamp timestamp_ntz, level string")
    found = operations.incidents(table.withColumn("timestamp", table.timestamp.cast("timestamp")))
    found = found.withColumns({c: found[c].cast("timestamp_ntz") for c in ("started", "ended")}).collect()
    assert {(r.container_app, r.started): (r.ended, r.errors, r.critical, r.tasks) for r in found} == {
        k: (v[-1][0], len(v), sum(x[1] == "critical" for x in v), len({x[2] for x in v} - {None})) for k, v in wanted.items()}


def test_lines_without_team_go_to_the_owner_of_their_app(spark):
    rows = [("a", "red", 5)] * 2 + [("a", "blue", 1)] * 2 + [("a", "", 10)] * 3 + [("b", "", 7), (None, "", 2), (None, "red", 4)]
    found = operations.charged(spark.createDataFrame(rows, "container_app string, team string, size int")).collect()
    assert sorted(map(tuple, found)) == [("", 2, 9, 0, 1), ("blue", 5, 32, 3, 1), ("red", 3, 14, 0, 1)]


def test_statements_that_differ_in_literals_share_a_shape(spark):
    texts = ["SELECT *\n FROM t1 WHERE id = 42 AND name='O 7';", "select * from t1  where id = 7 and name='x' ;", None]
    found = spark.createDataFrame([(t,) for t in texts], "q string").select(operations.statement_shape("q")).collect()
    assert [r[0] for r in found] == ["select * from t1 where id = ? and name=?;", "select * from t1 where id = ? and name=? ;", None]


def test_reports_account_for_every_line(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    good = logs.once(logs._good_logs(spark, odd).select("line_id", "hostname")).collect()
    assert sum(r.lines for r in operations.team_log_costs(spark, odd).collect()) == len(good)
    assert sum(r.queries for r in operations.slow_query_digest(spark, odd).collect()) == sum(r.hostname == "aws-rds" for r in good)
    errors = Counter()
    for r in operations.error_incidents(spark, odd).collect():
        errors[r.container_app] += r.errors
    for r in logs.error_level_share(spark, odd).collect():
        errors[r.container_app] -= r.errors
    assert not any(errors.values())
