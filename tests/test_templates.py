"""Templates learned from made-up log lines tell the statements apart that wrote them."""

import os
import random
from collections import defaultdict

from logtide.plans import templates


def name(r):
    return "".join(r.choices("ghijklmnop", k=9))


STATEMENTS = {
    "user <*> logged in from <ip>": lambda r: f"user {name(r)} logged in from 10.0.{r.randrange(99)}.{r.randrange(99)}",
    "user <*> logged out after <num>": lambda r: f"user {name(r)} logged out after {r.randrange(999)}",
    "cache warm": lambda r: "cache warm",
    "cache cold": lambda r: "cache cold",
    'done {"title": <str>, "ms": <num>}': lambda r: f'done {{"title": "{"a b " * r.randrange(5)}\\"x", "ms": {r.random()}}}',
    'done {"level": <str>, "tries": <num>}': lambda r: f'done {{"level": "l {r.random()}", "tries": {r.randrange(9)}}}',
}


def test_each_statement_gets_its_own_template(spark):
    rng = random.Random(4)
    lines = [(n, wanted, write(rng)) for n in range(80) for wanted, write in STATEMENTS.items()]
    rows = [(i, text) for i, (_, _, text) in enumerate(lines)] + [(-1, None), (-2, ""), (-3, ': "' + "\\a" * 40_000 + '"')]
    got = {r.line_id: r for r in templates.mine_templates(spark.createDataFrame(rows, "line_id long, text string"), "line_id", "text").collect()}
    assert len(got) == len(rows) and got[-1].template == got[-2].template == ""
    for i, (_, wanted, _) in enumerate(lines):
        assert got[i].template == wanted and len(got[i].params) == wanted.count("<*>")


def test_every_stored_line_has_one_template(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = templates.log_template_mining(spark, base).collect()
    stored = {r.line_id for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).select("line_id").collect()}
    assert {r.line_id for r in rows} == stored
    texts = defaultdict(set)
    for r in rows:
        texts[r.template_id].add(r.template)
    assert all(len(t) == 1 for t in texts.values())
    # Embedded JSON keeps its keys.
    assert not any('{"title": <*>' in r.template for r in rows)
