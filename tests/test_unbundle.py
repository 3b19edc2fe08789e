# All rows here are made up for the tests; several are deliberately malformed or corrupted.

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from logtide.sources import records as record_source
from logtide.operators import unbundle as U
from logtide.sources import records as S

SEQ = "49" + "0" * 52


def varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def field(number, payload):
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def aggregate(records, checksum_ok=True):
    body = field(1, b"pk")
    for r in records:
        body += field(3, varint(1 << 3) + varint(0) + field(3, r))
    digest = hashlib.md5(body).digest()
    if not checksum_ok:
        digest = bytes(16)
    return bytes.fromhex("f3899ac2") + body + digest


def bundle(group, stream, events):
    doc = {"messageType": "DATA_MESSAGE", "owner": "1", "logGroup": group, "logStream": stream,
           "subscriptionFilters": ["f"], "logEvents": events}
    return gzip.compress(json.dumps(doc).encode())


def records_df(spark, payloads, raw_text=None):
    rows = []
    for i, p in enumerate(payloads):
        text = raw_text[i] if raw_text and i in raw_text else base64.b64encode(p).decode()
        rows.append(("shard-0", f"{i + 1}", 0, "pk", text, None))
    return spark.createDataFrame(rows, S.RECORD_SCHEMA)


def split(spark, payloads, nested=True, raw_text=None):
    df = S.normalize_records(records_df(spark, payloads, raw_text))
    rows = U.split_records(df, nested_bundles=nested).collect()
    out = {}
    for r in rows:
        out.setdefault(int(r.sequence_number), []).append(r)
    for v in out.values():
        v.sort(key=lambda r: (r.agg_index if r.agg_index is not None else -1, r.msg_index or 0))
    return out


def test_plain_zlib_and_aggregates(spark):
    payloads = [
        b"plain line",
        zlib.compress(b"zlib line"),
        aggregate([b"a", b"b", b"c"]),
        aggregate([zlib.compress(b"x"), zlib.compress(b"y")]),
        aggregate([b"a"], checksum_ok=False),
        b"",
        bytes.fromhex("f3899ac2"),
    ]
    out = split(spark, payloads)
    assert [bytes(r.message) for r in out[1]] == [b"plain line"]
    assert out[2][0].encoding == "zlib" and bytes(out[2][0].message) == b"zlib line"
    assert [bytes(r.message) for r in out[3]] == [b"a", b"b", b"c"]
    assert [r.agg_index for r in out[3]] == [0, 1, 2]
    assert [bytes(r.message) for r in out[4]] == [b"x", b"y"]
    assert bytes(out[5][0].message) == payloads[4]
    assert bytes(out[6][0].message) == b"" and out[6][0].error is None
    assert bytes(out[7][0].message) == payloads[6]


def test_errors_become_single_rows(spark):
    good_body = aggregate([b"a"])
    broken = bytearray(good_body)
    body = bytes(broken[4:-16])[:-2]
    broken_agg = bytes.fromhex("f3899ac2") + body + hashlib.md5(body).digest()
    payloads = [broken_agg, zlib.compress(b"abcdef" * 20)[:-6], gzip.compress(b"not json"), b"x^junk", b"ok"]
    out = split(spark, payloads, raw_text={4: "aGk"})
    for seq in (1, 2, 3, 4, 5):
        assert len(out[seq]) == 1
        assert out[seq][0].error is not None and out[seq][0].message is None


def test_bundles_render_one_line_per_event(spark):
    uuid = "0f1e2d3c-4b5a-6978-8a9b-0c1d2e3f4a5b"
    events = [{"id": "1", "timestamp": 1704067200250, "message": f"START RequestId: {uuid}"},
              {"id": "2", "timestamp": 1704067201000, "message": "no id\nsecond line"}]
    payloads = [bundle("/aws/lambda/prod--cart", "s", events), aggregate([bundle("flows", "eni-7", events[:1])])]
    out = split(spark, payloads)
    lines = [bytes(r.message).decode() for r in out[1]]
    assert lines[0] == (f"2024-01-01T00:00:00.250001+00:00 aws-lambda prod--cart{U.ARN}{uuid}: START RequestId: {uuid}")
    assert lines[1].endswith(f"prod--cart{U.ARN}{U.DUMMY}: no id\nsecond line")
    nested = [bytes(r.message).decode() for r in out[2]]
    assert nested[0].startswith("2024-01-01T00:00:00.250001+00:00 eni-7 flows--eni-7" + U.ARN + U.DUMMY)
    flat = split(spark, payloads[1:], nested=False)
    assert len(flat[1]) == 1 and flat[1][0].encoding == "gzip" and bytes(flat[1][0].message)[:2] == b"\x1f\x8b"


def test_bundle_with_null_timestamp_fails_whole(spark):
    events = [{"id": "1", "timestamp": 1, "message": "a"}, {"id": "2", "timestamp": None, "message": "b"}]
    out = split(spark, [bundle("g", "s", events)])
    assert len(out[1]) == 1 and out[1][0].error is not None


def test_normalize_rejects_bad_sequences_and_base64(spark):
    rows = [("s", "12x", 0, "k", "aGk=", None), ("s", "", 0, "k", "aGk=", None), ("s", "-5", 0, "k", "aGk=", None),
            ("s", "0005", 0, "k", "aGk=", None), ("s", "5", 0, "k", "aGk", None), ("s", "6", 0, "k", "a$b=", None),
            ("s", "7", 0, "k", "", None), ("s", "000", 1, "k", "aGk=", None)]
    df = S.normalize_records(spark.createDataFrame(rows, S.RECORD_SCHEMA))
    out = {r.sequence_number: r for r in df.collect()}
    for bad in ("12x", "", "-5", "5", "6"):
        assert out[bad].error is not None
    for bad in ("12x", "", "-5"):
        assert out[bad].pos_seq is None and out[bad].pos_len is None and out[bad].pos_sub is None
    assert (out["0005"].pos_seq, out["0005"].pos_len) == ("5", 1)
    assert out["7"].error is None and bytes(out["7"].data) == b""
    assert out["000"].pos_seq == "0"


def test_attribution_rules(spark):
    uuid = "0f1e2d3c-4b5a-6978-8a9b-0c1d2e3f4a5b"
    cases = [
        ("/aws/lambda/prod--cart", "any", f"x {uuid}", "lambda", "aws-lambda", f"prod--cart{U.ARN}{uuid}"),
        ("/ecs/prod--cart", "fargate/dev--cart/" + "a" * 32, "m", "fargate", "aws-fargate", f"prod--cart{U.ARN}{'a' * 32}"),
        ("/aws/batch/job", f"prod--cart/default/{uuid}", "m", "batch", "aws-batch", f"prod--cart{U.ARN}{uuid}"),
        ("/aws/rds/cluster/shop-db/slowquery", "i", "m", "rds", "aws-rds", "shop-db"),
        ("/aws-glue/jobs/prod/cart/p1", "jr_ab12-1", "m", "glue", "aws-glue", f"prod--cart{U.ARN}jr_ab12"),
        ("flows", "eni-7", "m", "default", "eni-7", f"flows--eni-7{U.ARN}{U.DUMMY}"),
        ("/ecs/prod--cart", "other", "m", "default", "other", f"/ecs/prod--cart--other{U.ARN}{U.DUMMY}"),
        ("/aws-glue/jobs/a/b/c", "jr_abc-progress-bar", "m", "glue", "aws-glue", f"a--b{U.ARN}jr_abc-progress"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "g string, s string, m string")
    from pyspark.sql import functions as F

    who = df.select("m", *[v.alias(k) for k, v in U.bundle_attribution(F.col("g"), F.col("s")).items()])
    program = U.event_program(F.col("source_kind"), F.col("program"), F.col("lambda_prefix"), F.col("m"))
    got = who.select("source_kind", "hostname", program.alias("programname")).collect()
    for case, row in zip(cases, got):
        assert (row.source_kind, row.hostname, row.programname) == case[3:]


def test_records_end_where_their_last_character_does(spark):
    # Made up: a line feed after the digits or the base64 text makes a record invalid.
    rows = [("s", "12\n", 0, "k", "QUJD", None), ("s", "12", 0, "k", "QUJDQUI\n", None), ("s", "12", 0, "k", "QUJD", None)]
    df = spark.createDataFrame(rows, record_source.RECORD_SCHEMA)
    assert [r.error is None for r in record_source.normalize_records(df).collect()] == [False, False, True]
    with pytest.raises(Exception, match="invalid record"):
        record_source.normalize_records(df, strict=True).count()


def test_highly_compressed_records_leave_in_several_batches():
    import zlib

    import pyarrow as pa

    # Made up: ten records of a megabyte of zeros each.
    blob = zlib.compress(bytes(1 << 20))
    batch = pa.RecordBatch.from_pydict({"shard_id": ["s"] * 10, "data": [blob] * 10, "kind": ["zlib"] * 10,
                                        "error": pa.nulls(10, pa.string())})
    out = list(U._unbundle_rows([batch], ["shard_id"], True, True, flush_bytes=3 << 20))
    assert [b.num_rows for b in out] == [3, 3, 3, 1]
    assert all(len(v.as_py()) == 1 << 20 for b in out for v in b.column("payload"))


def test_unbundled_records_leave_in_small_batches_by_default():
    import pyarrow as pa

    # Made up: twenty records of a megabyte of zeros each.
    blob = zlib.compress(bytes(1 << 20))
    batch = pa.RecordBatch.from_pydict({"shard_id": ["s"] * 20, "data": [blob] * 20, "kind": ["zlib"] * 20,
                                        "error": pa.nulls(20, pa.string())})
    out = list(U._unbundle_rows([batch], ["shard_id"], True, True))
    assert sum(b.num_rows for b in out) == 20 and max(b.nbytes for b in out) < 6 << 20


def test_records_reach_python_in_small_batches(spark):
    import pyarrow as pa

    from logtide import session

    session.prepare(spark)
    # Made up: thirty records of a megabyte each.
    large = spark.range(30, numPartitions=1).selectExpr("repeat('x', 1 << 20) as data")
    sizes = large.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    found = [r.n for r in sizes.collect()]
    assert sum(found) >= 30 << 20 and max(found) < 6 << 20
