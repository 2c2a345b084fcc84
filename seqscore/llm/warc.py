"""Web archives: write captures as WARC/1.1 records, read archives back and assemble transactions.

A capture is a request, a response (or a revisit of an earlier equal payload)
and a metadata record, tied together by ``WARC-Concurrent-To``. Archives are
written by Spark's text writer, one gzip file per task: a record is text that
ends in ``CR LF CR``, and the writer's line feed completes the record's end mark.
Reading goes by ``Content-Length`` alone, so payloads may hold anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

RECORD_SCHEMA = (
    "file string, at long, record_id string, type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_status int, payload_bytes long, fields map<string,string>, payload binary"
)
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def base32(digest: Column) -> Column:
    """A 40-digit hexadecimal SHA-1 in upper-case base32: each 5 hex digits give 4 base32 digits."""
    digits = []
    for k in range(8):
        group = F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def _record(kind: str, record_id: Column, headers: list[Column | None], block: Column, content_type: str) -> Column:
    """One record's text; null headers are left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), *headers, F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block, F.lit("\r\n\r"))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def record_id(kind: str, key: Column) -> Column:
    """The id of a capture's record of this kind, derived from the capture's key."""
    return F.concat(F.lit(f"<urn:capture:{kind}:"), key.cast("string"), F.lit(">"))


def write_archive(captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", key_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_from_bytes: int = 0) -> None:
    """Write three records per row of ``captures`` to new archives under ``path``.

    Of rows with equal payloads of at least ``revisit_from_bytes`` bytes, the
    one with the largest key gets the response record and the others revisit it,
    with HTTP headers but no payload. Payloads are text, written in UTF-8; null
    counts as empty. Line ends in a URL are percent-encoded, a null URL is left
    out. Keys must not be null or repeat. Other columns are ignored.
    """
    rows = captures.select(F.col(key_col).alias("key"), F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("uri"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    # Only digests and keys are grouped and joined on the digest, however often one payload occurs.
    holders = rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy(F.col("digest").alias("of")).agg(F.max("key").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    holders = stored(holders, "repeated-payloads")
    rows = rows.join(holders, (rows["digest"] == holders["of"]) & (F.octet_length("payload") >= revisit_from_bytes), "left")
    revisits = F.col("holder").isNotNull() & (F.col("holder") != F.col("key"))
    digest = _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest"))))
    uri, when = _header("WARC-Target-URI", F.col("uri")), F.lit(f"WARC-Date: {date}")
    answer = record_id("response", F.col("key"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END * 2))
    response = _record("response", answer, [uri, when, digest], F.concat(http, F.col("payload")), "application/http;msgtype=response")
    same = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = _record("revisit", answer, [uri, when, digest, same, _header("WARC-Refers-To", record_id("response", F.col("holder")))], http, "application/http;msgtype=response")
    together = _header("WARC-Concurrent-To", answer)
    place = F.coalesce(F.regexp_extract("uri", r"://[^/?#]*([^#]*)", 1), F.lit(""))
    ask = F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract("uri", "://([^/?#]*)", 1), F.lit("")), F.lit(END * 2))
    request = _record("request", record_id("request", F.col("key")), [uri, when, together], ask, "application/http;msgtype=request")
    notes = _record("metadata", record_id("metadata", F.col("key")), [uri, when, together], F.concat(F.lit("captureKey: "), F.col("key").cast("string"), F.lit(END)), "application/warc-fields")
    records = rows.select(F.concat(request, F.lit("\n"), F.when(revisits, revisit).otherwise(response), F.lit("\n"), notes).alias("value"))
    records.write.option("compression", "gzip").text(path)


def _fields(lines: bytes) -> list[tuple[str, str]]:
    """Header lines as (lower-case name, value)."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return [(name.strip().decode("utf-8", "replace").lower(), value.strip().decode("utf-8", "replace")) for name, colon, value in pairs if colon]


def parse_records(stream) -> Iterator[dict]:
    """Every record of an open archive, with its offset in the unpacked stream.

    ``payload`` is the HTTP body, or the whole block where there is no HTTP
    message. Raises ``ValueError`` where a record does not start or end as it must.
    """
    at = 0
    while first := stream.readline():
        if first in (b"\r\n", b"\n"):
            at += len(first)
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        head = [first]
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
        found = _fields(b"".join(head[1:]))
        fields = dict(found)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut short")
        status, http, payload = None, {}, block
        if fields.get("content-type", "").startswith("application/http"):
            message, _, payload = block.partition(b"\r\n\r\n")
            start, _, rest = message.partition(b"\r\n")
            http = dict(_fields(rest))
            if start.startswith(b"HTTP/"):
                status = int(start.split(b" ")[1])
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            size = int(http.get("content-length", 0))
        yield {
            "at": at, "record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "concurrent_to": [v for k, v in found if k == "warc-concurrent-to"], "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
            "http_status": status, "payload_bytes": size, "fields": dict(_fields(block)) if fields.get("content-type") == "application/warc-fields" else http, "payload": payload,
        }
        at += sum(map(len, head)) + 2 + length + 4


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzip archives under ``path``, one task per group of files.

    The payload digest of responses is computed from the bytes read, and a
    record whose header states another one fails the job. Without payloads the
    rows are small however large the pages are.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io

        columns = [c.split()[0] for c in RECORD_SCHEMA.replace("map<string,string>", "map").split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)):
                    if record["type"] == "response":
                        digest = "sha1:" + base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
                        if record["payload_digest"] not in (None, digest):
                            raise ValueError(f"{record['record_id']} in {file}: the payload does not match its digest")
                        record["payload_digest"] = digest
                    if not with_payload:
                        record["payload"] = None
                    held += len(record["payload"] or b"") + 500
                    rows.append(record | {"file": file})
                    if held > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its concurrent request and metadata nested in it.

    Columns: ``capture_id``, ``target_uri``, ``date`` and the structs
    ``response``, ``request`` and ``metadata`` (the last two null where the
    archive has none; with several, that of the smallest record id). Records are linked in either direction: by the
    id that they name, or by the one that the response names. Requests and
    metadata whose response is missing are left out.
    """
    inner = [c for c in records.columns if c not in ("target_uri", "date", "concurrent_to")]
    answers = records.where(F.col("type").isin("response", "revisit"))
    others = records.where(F.col("type").isin("request", "metadata"))
    named = others.select(F.explode("concurrent_to").alias("capture_id"), "type", F.struct("record_id", *[c for c in inner if c != "record_id"]).alias("part"))
    parts = named.select("capture_id", "type", "part")
    naming = answers.where(F.size("concurrent_to") > 0).select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("other"))
    parts = parts.unionByName(naming.join(others, F.col("other") == F.col("record_id")).select("capture_id", "type", F.struct("record_id", *[c for c in inner if c != "record_id"]).alias("part")))
    pick = lambda kind: F.min_by(F.when(F.col("type") == kind, F.col("part")), F.when(F.col("type") == kind, F.col("part.record_id"))).alias(kind)
    parts = parts.groupBy("capture_id").agg(pick("request"), pick("metadata"))
    whole = answers.select(F.col("record_id").alias("capture_id"), "target_uri", "date", F.struct(*inner).alias("response"))
    return whole.join(parts, "capture_id", "left")
