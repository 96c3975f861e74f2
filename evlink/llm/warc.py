"""Web archives (WARC 1.1) that hold each payload once.

Of captures with equal payloads one stays a ``response``; the others become ``revisit`` records that
name it. Who revisits whom is settled on the headers alone: they are shuffled by payload digest and
joined to the capture that keeps the payload. The payloads follow only when the archives are written,
under headers made anew. Captures read from existing archives can be given again, also together with
others, so that archives merge into deduplicated ones.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.llm.hot_keys import join_groups

END = "\r\n\r\n"  # closes the headers of a record, and the record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "id long, url string, date string, payload binary, payload_bytes long, payload_digest string, refers_to long"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 16 << 20


def page_captures(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as captures (see ``CAPTURES``), with the same capture ``date`` for all. A null text is an
    empty payload."""
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    return pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.lit(date).alias("date"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload).alias("payload_digest"), F.lit(None).cast("long").alias("refers_to"))


def resolve_revisits(captures: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The captures with ``refers_to`` set anew: null for those that keep their payload, else the id
    of the capture that holds it.

    Of captures with equal payloads of at least ``least_bytes`` bytes, that with the largest id keeps
    it; shorter payloads always stay. A capture that comes without payload (a revisit) refers to the
    largest id with that payload, at any length, or keeps its reference if none is there. Rows that
    repeat the keeping id and payload all keep it. A capture without id never keeps a payload that
    one with an id has. ``captures`` is read twice, the first time without payloads.
    """
    headers = captures.select("id", "payload_digest", "payload_bytes", F.col("payload").isNotNull().alias("held")).checkpoint()
    groups = (headers.groupBy("payload_digest")
              .agg(F.max(F.when(F.col("held"), F.col("id"))).alias("keeper"), F.count("*").alias("captures"))
              .where("captures > 1 and keeper is not null"))
    movable = headers.where(~F.col("held") | (F.col("payload_bytes") >= least_bytes)).where("payload_digest is not null")
    revisits = (join_groups(movable, groups, "payload_digest", "captures", F.xxhash64("id"))
                .where(~F.col("id").eqNullSafe(F.col("keeper")))
                .select(F.col("id").alias("_id"), F.col("payload_digest").alias("_digest"), "keeper").distinct())
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return (captures.join(revisits, same, "left")
            .withColumn("refers_to", F.coalesce("keeper", F.when(F.col("payload").isNull(), F.col("refers_to"))))
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
            .select(*captures.columns))


def record_id(capture: Column, collection: str) -> Column:
    """A UUID (version 8) that holds the capture's id and a hash of the collection's name."""
    h = F.lpad(F.lower(F.hex(F.coalesce(capture, F.lit(0)))), 16, "0")
    return F.concat(F.lit("<urn:uuid:"), F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-8"),
                    F.substring(h, 13, 3), F.lit("-8"), F.substring(h, 16, 1),
                    F.when(capture.isNull(), F.lit("ff")).otherwise(F.lit("00")),
                    F.lit("-" + hashlib.sha1(collection.encode()).hexdigest()[:12] + ">"))


def _id_of(record: str) -> int | None:
    h = record.strip("<>").removeprefix("urn:uuid:").replace("-", "")
    value = int(h[:12] + h[13:16] + h[17], 16)
    return None if h[18:20] == "ff" else value - (1 << 64 if value >> 63 else 0)


def records_per_archive(captures: DataFrame, archive_bytes: int = 256 << 20) -> int:
    """How many captures of average size fill an archive of ``archive_bytes`` bytes."""
    n, size = captures.agg(F.count("*"), F.sum(F.col("payload_bytes") + 600)).first()
    return max(1, n * archive_bytes // (size or 1))


def write_archives(captures: DataFrame, folder: str, most_records: int, collection: str = "pages",
                   compression: str = "gzip") -> None:
    """Write one record per capture into archives of at most ``most_records`` records in a new ``folder``.

    Spark's file writer commits whole archives, so a lost executor leaves no half or double ones.
    A gzipped archive is one stream; readers that seek to single records need ``compression="none"``.
    Line breaks in addresses are dropped; a capture without address has ``about:blank``.
    """
    revisit = F.col("refers_to").isNotNull()
    digits = [F.lpad(F.conv(F.substring("payload_digest", i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    digest = F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    body = F.coalesce("payload", F.lit(b""))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("id"), collection)),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Date: "), F.coalesce("date", F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to"), collection))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")))
    record = F.concat(F.encode(headers, "UTF-8"), F.lit(END.encode()), F.encode(http, "UTF-8"), body)
    # The text writer writes the bytes as they are, and the line end that closes a record.
    (captures.select(record.cast("string").alias("value")).write
     .option("lineSep", END).option("compression", compression).option("maxRecordsPerFile", most_records).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The captures of all archives in a folder, plain or gzipped. A payload that does not match its
    digest, and a record that breaks off, raise an error. Without ``payloads`` that column is null.

    One task holds one archive in memory at a time, so archives of other origin may be up to 2 GB,
    less where executors are small. Only ids made by ``record_id`` can be read back.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(lambda batches: _captures(batches, payloads), CAPTURES)


def _captures(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for headers, block in records(content.as_buffer()):
                row = _capture(headers, block)
                held += len(block)
                rows.append(row if payloads else (*row[:3], None, *row[4:]))
                if held > _BATCH_BYTES or len(rows) == 10_000:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)


def records(content) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and blocks of an archive's records."""
    data = memoryview(content)
    if bytes(data[:2]) == b"\x1f\x8b":
        parts = []
        while data:
            member = zlib.decompressobj(wbits=31)
            parts.append(member.decompress(data))
            data = memoryview(member.unused_data)
        data = memoryview(b"".join(parts))
    whole, at = pa.py_buffer(data), 0
    while at < len(data):
        size = 1 << 12
        while (end := bytes(data[at:at + size]).find(END.encode())) < 0:
            if at + size >= len(data):
                raise ValueError(f"a record breaks off at byte {at} of {whole.size}")
            size *= 2
        lines = bytes(data[at:at + end]).decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        start = at + end + len(END)
        at = start + int(headers["content-length"])
        if bytes(data[at:at + len(END)]) != END.encode():
            raise ValueError(f"the record that starts with {lines[:3]} breaks off")
        yield headers, bytes(data[start:at])
        at += len(END)


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    http, _, payload = block.partition(END.encode())
    known = headers["warc-record-id"], headers["warc-target-uri"], headers["warc-date"]
    if headers["warc-type"] == "revisit":
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        return _id_of(known[0]), *known[1:], None, size, digest, _id_of(headers["warc-refers-to"])
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {known[0]} does not match its digest")
    return _id_of(known[0]), *known[1:], payload, len(payload), digest, None
