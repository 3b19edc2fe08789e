"""Web pages as WARC archives, written and read in bounded pieces.

Spark's text writer and reader carry the archives, so they may lie in any store that Spark
reaches, and a lost task leaves no half-written file. Payloads longer than a segment are written
as a chain of segment records, as the format provides for oversized records. Reading turns an
archive into a table of chunks: record, chunk number, bytes, and the digest of all bytes of the
record so far. Archives of other tools are read too, whatever their record ids and digests. No step of either holds more of a payload than a segment, beyond the page's own row.

Archives are compressed whole. Such files are never split, so each is read in order by one task.
"""

from __future__ import annotations

import base64
import binascii
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import prepare

SEGMENT_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
# Shorter payloads are stored again rather than referred to.
LEAST_REFERRED = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PAGE = "urn:page:"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id long, url string, record_type string, refers_to long, chunk_no long, chunk binary, "
          "bytes_so_far long, sha256_so_far string, payload_bytes long, payload_digest string, is_last boolean, "
          "record_id string, refers_to_record string")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per page to new archives in the folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is written
    whole and the others as revisits that refer to it. A null html is an empty payload. A null id
    comes last in that order and is read back as null; rows that repeat the smallest id are each
    written whole. A null url is left out. Other columns are ignored.
    """
    rows = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("bytes", F.length("payload").cast("bigint")).withColumn("sha", F.sha2("payload", 256))
    firsts = (
        rows.where(F.col("bytes") >= LEAST_REFERRED).groupBy("sha")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1 and first_id is not null")
        .select("sha", "first_id")
    )
    rows = rows.join(firsts, "sha", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = rows.withColumn("revisit", revisit).withColumn(
        "segments", F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("bytes") / segment_bytes))))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("segments").cast("bigint"))).alias("segment"))
    first = F.col("segment") == 1
    part = F.when(F.col("revisit"), F.lit(b"")).otherwise(
        F.substr("payload", ((F.col("segment") - 1) * segment_bytes + 1).cast("int"), F.lit(segment_bytes)))
    name = F.concat(F.lit("<" + _PAGE), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def header(label: str, value, when=None):
        line = F.concat(F.lit(f"{label}: "), value, F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    parts = F.col("segments") > 1
    rows = rows.withColumn("part", part)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation")),
        header("WARC-Record-ID", F.concat(name, F.when(first, ">").otherwise(F.concat(F.lit("/"), F.col("segment").cast("string"), F.lit(">"))))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", address),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("sha")), first),
        header("WARC-Payload-Length", F.col("bytes").cast("string"), first),
        header("WARC-Profile", F.lit(_SAME), F.col("revisit")),
        header("WARC-Refers-To", F.concat(F.lit("<" + _PAGE), F.col("first_id").cast("string"), F.lit(">")), F.col("revisit")),
        header("WARC-Segment-Number", F.col("segment").cast("string"), parts),
        header("WARC-Segment-Origin-ID", F.concat(name, F.lit(">")), parts & ~first),
        header("WARC-Segment-Total-Length", (F.col("bytes") + len(_HTTP)).cast("string"), parts & (F.col("segment") == F.col("segments"))),
        header("Content-Type", F.lit("application/http;msgtype=response"), first & ~F.col("revisit")),
        header("Content-Length", (F.length("part") + F.when(first & ~F.col("revisit"), len(_HTTP)).otherwise(0)).cast("string")),
        F.lit("\r\n"), F.when(first & ~F.col("revisit"), _HTTP).otherwise(""))
    # The writer ends each row by the last of a record's closing characters.
    lines = rows.select(F.concat(record.cast("binary"), F.col("part"), F.lit("\r\n\r").cast("binary")).cast("string").alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _digest(text: str):
    """A WARC digest as (algorithm's hash or None if unknown, hex digest); its value may be hex or base 32."""
    name, _, value = text.rpartition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None, value
    new = hashlib.new(name)
    if len(value) == 2 * new.digest_size:
        return new, value.lower()
    try:
        return new, base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    except binascii.Error:
        return None, value


class _Records:
    """Reads an archive line by line; :meth:`feed` yields the chunks that a line completes."""

    def __init__(self, chunk_bytes: int, strict: bool = True):
        self.strict = strict
        self.chunk_bytes, self.left, self.fields, self.http, self.page = chunk_bytes, None, {}, False, None

    def feed(self, line: bytes):
        if self.left is None:
            text = line.rstrip(b"\r\n")
            if text.startswith(b"WARC/") and not self.fields:
                self.fields = {b"": text}
            elif text and self.fields:
                key, _, value = text.partition(b":")
                self.fields[key.strip().lower()] = value.strip()
            elif self.fields:
                yield from self._open()
            return
        body, rest = line[: self.left], line[self.left :]
        self.left -= len(body)
        if self.http:
            self.http = body not in (b"\r\n", b"\n")
        elif body:
            yield from self._add(body)
        if not self.left:
            yield from self._close()
            if rest.strip():
                raise ValueError(f"bytes after the end of record {self.page['name']!r}")

    def _open(self):
        get = self.fields.get
        kind = get(b"warc-type", b"").decode()
        self.left = int(get(b"content-length", b"0"))
        self.http = get(b"content-type", b"").startswith(b"application/http") and self.left > 0
        # A file may also start with later segments of a record that began in another one.
        if kind != "continuation" or self.page is None:
            name, refers = (get(key, b"").strip(b"<>").decode("utf-8", "replace") or None for key in (b"warc-record-id", b"warc-refers-to"))
            page_id = lambda uri: int(uri.removeprefix(_PAGE)) if uri and uri.startswith(_PAGE) and uri != _PAGE else None
            url, length = get(b"warc-target-uri"), get(b"warc-payload-length")
            check, digest = _digest(get(b"warc-payload-digest", b"").decode("utf-8", "replace"))
            self.page = {
                "name": name, "refers_name": refers, "type": kind, "id": page_id(name), "refers": page_id(refers),
                "url": url.decode("utf-8", "replace") if url is not None else None, "digest": digest or None,
                "check": None if kind in ("revisit", "continuation") else check, "length": int(length) if length else None,
                "seen": 0, "sha": hashlib.sha256(), "chunk": bytearray(), "no": 0}
        if not self.left:
            yield from self._close()

    def _add(self, body: bytes):
        page = self.page
        for at in range(0, len(body), self.chunk_bytes):
            piece = body[at : at + self.chunk_bytes]
            if page["chunk"] and len(page["chunk"]) + len(piece) > self.chunk_bytes:
                yield self._chunk(False)
            page["chunk"] += piece

    def _close(self):
        page, fields = self.page, self.fields
        self.left, self.fields, self.http = None, {}, False
        if b"warc-segment-number" not in fields or b"warc-segment-total-length" in fields:
            yield self._chunk(True)

    def _chunk(self, last: bool):
        page = self.page
        chunk, page["chunk"] = bytes(page["chunk"]), bytearray()
        page["sha"].update(chunk)
        if page["check"]:
            page["check"].update(chunk)
        page["seen"] += len(chunk)
        page["no"] += 1
        revisit = page["type"] == "revisit"
        sha = page["sha"].hexdigest()
        if last and self.strict and page["check"] and page["check"].hexdigest() != page["digest"]:
            raise ValueError(f"the payload of record {page['name']!r} does not match its digest")
        return (page["id"], page["url"], page["type"], page["refers"], page["no"] - 1, chunk, page["seen"], sha,
                page["length"] if revisit else page["seen"], page["digest"] if revisit else sha, last, page["name"], page["refers_name"])


def _read_lines(batches, chunk_bytes: int, strict: bool = True, flush_bytes: int = 8 << 20):
    import pyarrow as pa

    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("sha256_so_far", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()),
                       ("record_id", pa.string()), ("refers_to_record", pa.string())])
    records, rows, held = _Records(chunk_bytes, strict), [], 0
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), types)], schema=types)
    for batch in batches:
        for line in batch.column(0):
            for row in records.feed(line.as_py() + b"\n"):
                rows.append(row)
                held += len(row[5]) + 300
                if held >= flush_bytes:
                    yield pack(rows)
                    rows, held = [], 0
    if rows:
        yield pack(rows)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, strict: bool = True) -> DataFrame:
    """The archives in ``path`` as a table of chunks, in order within each record.

    ``sha256_so_far`` and ``bytes_so_far`` cover the payload up to and with the chunk. The row with
    ``is_last`` tells of the full payload: ``payload_bytes`` and ``payload_digest``, which for a
    revisit are those of the record it refers to. A record without payload is one empty chunk.
    ``page_id`` and ``refers_to`` are set for archives written here; ``record_id`` and
    ``refers_to_record`` name any archive's records. Requests and other records are rows like the
    rest, by ``record_type``. A payload that does not match its digest is an error, if ``strict``.
    """
    lines = prepare(spark).read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(lambda batches: _read_lines(batches, chunk_bytes, strict), CHUNKS)
