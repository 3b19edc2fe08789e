# All rows here are made up for the tests; several are deliberately malformed or corrupted.

import datetime as dt

from logtide.operators import decode as dec

UUID = "0f1e2d3c-4b5a-6978-8a9b-0c1d2e3f4a5b"
T = "2024-01-01T00:00:07+00:00"


def decode(spark, lines, env="production", year=2024):
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    rows = dec.decode_logs(df, env, year, col="line").orderBy("id").collect()
    return {r.id: r for r in rows}


def test_traditional_syslog_takes_the_given_year(spark):
    r = decode(spark, ["Mar  3 08:15:00 web-1 docker/ab12[77]: up"])[0]
    assert r.error is None
    assert r.timestamp == dt.datetime(2024, 3, 3, 8, 15, 0)
    assert (r.hostname, r.programname, r.rawlog, r.decoder_msg_type) == ("web-1", "docker/ab12", "up", "syslog")


def test_rfc3339_without_colon_after_pid(spark):
    r = decode(spark, [f"{T} web-1 agent[9] stopping"])[0]
    assert (r.programname, r.rawlog) == ("agent", "stopping")
    assert r.timestamp == dt.datetime(2024, 1, 1, 0, 0, 7)


def test_offsets_convert_to_utc_and_bodies_keep_newlines(spark):
    r = decode(spark, ["2024-01-01T00:00:07.5-05:00 h p: a\nb\r\n"])[0]
    assert r.timestamp == dt.datetime(2024, 1, 1, 5, 0, 7, 500000)
    assert r.rawlog == "a\nb\r\n"


def test_payload_and_container_identity(spark):
    program = "prod--cart/arn%3Aaws%3Aecs%3Aus-east-1%3A999988887777%3Atask%2F" + UUID
    rows = decode(spark, [
        f'{T} web-1 {program}: at {{"title":"paid"}}',
        f'{T} web-1 {program}: at {{"title":"paid","container_app":"x"}}',
        f'{T} web-1 {program}: at {{"title":"paid","container_app":""}}',
    ])
    first = rows[0]
    assert first.decoder_msg_type == "Kayvee"
    assert (first.prefix, first.postfix) == ("at ", "")
    assert (first.container_env, first.container_app, first.container_task) == ("prod", "cart", UUID)
    assert rows[1].container_app == "x"
    assert rows[2].container_app == "cart"


def test_greedy_env_capture_and_other_regions(spark):
    df = spark.createDataFrame(
        [("a--b--c/arn%3Aaws%3Aecs%3Aus-west-2%3A123456789012%3Atask%2F" + "a" * 32,),
         ("x--y/arn%3Aaws%3Aecs%3Aeu-west-1%3A123456789012%3Atask%2F" + "a" * 32,)],
        "programname string",
    )
    rows = dec.enrich_container_meta(df).collect()
    assert (rows[0].container_env, rows[0].container_app) == ("a--b", "c")
    assert rows[1].container_env is None


def test_slow_query_user_beats_payload(spark):
    line = (f"{T} aws-rds shop-db: # Time: x\n# User@Host: app[app] @ [10.0.0.1]  Id: 42\n"
            'SELECT 1; {"user":"payload"}')
    r = decode(spark, [line])[0]
    assert (r.user, r.user_id) == ("app[app]", "42")


def test_junk_lines_are_errors_with_everything_else_null(spark):
    rows = decode(spark, ["plain words", "", "2026-12-01T00:00:00Z  : empty host", "Dec 32 99:99:99 h p: x"])
    for r in rows.values():
        assert r.error is not None
        assert r.timestamp is None and r.env is None and r.fields is None


def test_embedded_json_edge_cases(spark):
    bodies = ['{"a":1} x {"b":2}', "lone { brace", "{broken", "{}", '{"a":1,"a":2}',
              'p {"timestamp":"t","rawlog":"r"} q', 'n {"x":{"y":[1,2]}}']
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, rawlog string")
    rows = {r.id: r for r in dec.extract_json_payload(df).collect()}
    assert [rows[i].has_payload for i in range(4)] == [False, False, False, False]
    assert rows[4].has_payload and rows[4].fields["a"].toJson() == "2"
    assert rows[5].has_payload and rows[5].fields == {}
    assert (rows[5].prefix, rows[5].postfix) == ("p ", " q")
    assert rows[6].fields["x"].toJson() == '{"y":[1,2]}'


def test_fluentbit_envelopes(spark):
    def env(**kw):
        import json

        return json.dumps(kw)

    arn = "arn:aws:ecs:us-west-2:1:task/c/t1"
    lines = [
        env(fluent_ts="2024-01-01T00:00:07.179+0000", log="hello", ecs_task_arn=arn,
            ecs_task_definition="prod--cart--d--1:4"),
        env(fluent_ts="2024-01-01T00:00:07.179+0000", log="hello", ecs_task_definition="prod--cart"),
        env(fluent_ts="2024-01-01T00:00:07Z", log="hello"),
        env(log="hello"),
        env(fluent_ts="2024-01-01T00:00:07+0000", log=5),
        env(fluent_ts="2024-01-01T00:00:07+0000", log='{"container_app":"", "k":1}', ecs_task_definition="a--b--c"),
    ]
    rows = decode(spark, lines)
    r = rows[0]
    assert (r.hostname, r.container_env, r.container_app, r.container_task) == ("aws-fargate", "prod", "cart", "t1")
    assert r.decoder_msg_type == "fluentbit"
    assert r.timestamp == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert rows[1].container_env is None and rows[1].error is None
    assert rows[2].error is not None and rows[3].error is not None and rows[4].error is not None
    assert rows[5].container_app == "" and rows[5].container_env == "a" and rows[5].decoder_msg_type == "Kayvee"


def test_non_string_payload_value_wins_as_null_but_stays_in_fields(spark):
    r = decode(spark, [f'{T} web-1 prog: {{"programname": 7, "user": true}}'])[0]
    assert r.programname is None and r.user is None
    assert r.fields["programname"].toJson() == "7"


def test_decode_is_one_projection_without_python(spark):
    df = spark.createDataFrame([(1, "x")], "id long, line string")
    plan = dec.decode_logs(df, "e", 2024)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_long_names_decode_in_linear_time(spark):
    import time

    from logtide.operators import decode

    # Made up: names of many dashes, with and without a task behind them.
    task = "/arn%3Aaws%3Aecs%3Aus-west-1%3A123456789012%3Atask%2F" + "a" * 32
    rows = [("-" * 10_000,), ("-" * 10_000 + "/arn%3A",), ("a" + "-" * 10_000 + "b" + task,), ("x y--z--w" + task,)]
    df = decode.enrich_container_meta(spark.createDataFrame(rows, "programname string"))
    df.collect()
    start = time.monotonic()
    got = [(r.container_env, r.container_app, r.container_task) for r in df.collect()]
    assert time.monotonic() - start < 1
    assert got == [(None,) * 3] * 2 + [("a" + "-" * 9_998, "b", "a" * 32), ("y--z", "w", "a" * 32)]
