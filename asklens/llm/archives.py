"""Convert legacy ARC web archives to WARC, and read and write both at scale.

Archives are read with Spark's ``binaryFile`` source, one file to a task, and parsed record by
record, so a task holds one compressed file and a few records.  They are written with the
``text`` source: the blank lines that end a WARC record are its line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by the version that the file's first record declares.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = ("record_id string, url string, ip string, date string, content_type string, http_head string, "
              "payload binary, payload_bytes long, payload_digest string, truncated boolean")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to string, "
               "http_head string, payload binary, payload_bytes long, payload_digest string")
#: Payload bytes that a batch of parsed records may hold before it is handed on.
BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the blank line that ends it, and payload; no head if it isn't HTTP."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (b"", block) if end < 0 else (block[:end + 4], block[end + 4:])


def arc_records(content: bytes, name: str = "") -> Iterator[dict]:
    """Every document of one ARC file, plain or gzipped.

    The version block in the file's first record decides how header lines are read; without one
    they are read as version 1.  Fields are taken from the right, so a URL may hold spaces.
    Lines that are no header are skipped.  A last record shorter than declared is truncated.
    """
    f, fields, at = _opened(content), ARC_FIELDS["1"], 0
    while line := f.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        # The version record itself always has the short header.
        short = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4)
        if line.startswith(b"filedesc:") and short[-1].isdigit():
            version = f.read(int(short[-1])).split(b" ", 1)[0].decode("ascii", "replace")
            fields = ARC_FIELDS.get(version, ARC_FIELDS["1"])
            continue
        if len(parts) < len(fields) or not parts[-1].isdigit():
            continue
        head = dict(zip(fields, parts))
        block = f.read(int(head["length"]))
        http, payload = _split_http(block)
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
               "url": head["url"], "ip": head["ip"], "date": head["date"], "content_type": head["content_type"],
               "http_head": http.decode("utf-8", "replace"), "payload": payload, "payload_bytes": len(payload),
               "payload_digest": hashlib.sha1(payload).hexdigest(), "truncated": len(block) < int(head["length"])}
        at += 1


def warc_records(content: bytes, name: str = "") -> Iterator[dict]:
    """Every record of one WARC file, plain or gzipped, with its block split into head and payload.

    Of a revisit, ``payload_bytes`` comes from the length that its HTTP head declares.
    """
    f = _opened(content)
    while line := f.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := f.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.lower()] = value.strip()
        http, payload = _split_http(f.read(int(head.get("content-length", 0))))
        kind, size = head.get("warc-type"), len(payload)
        if kind == "revisit":
            declared = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            payload, size = None, int(declared[-1]) if declared else None
        yield {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
               "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "http_head": http.decode("utf-8", "replace"), "payload": payload, "payload_bytes": size,
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:")}


def _read(spark: SparkSession, path: str, parse, schema: str, payload: bool) -> DataFrame:
    columns = [x.split()[0] for x in schema.split(", ") if payload or not x.startswith("payload ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for name, content in zip(batch.path, batch.content):
                for r in parse(content, name.rsplit("/", 1)[-1]):
                    if not payload:
                        del r["payload"]
                    held.append(r)
                    size += len(r.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=columns)

    fields = ", ".join(x for x in schema.split(", ") if x.split()[0] in columns)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, fields)


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Documents of all ARC files in a folder; without ``payload``, only what describes them."""
    return _read(spark, path, arc_records, ARC_SCHEMA, payload)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all WARC files in a folder; without ``payload``, only what describes them."""
    return _read(spark, path, warc_records, WARC_SCHEMA, payload)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column, least_bytes: int = 1000) -> None:
    """Write the ARC files of one folder as gzipped WARC files into another, new folder.

    HTTP documents become ``response`` records and all others ``resource`` records.  Of HTTP
    documents whose payloads are equal and have ``least_bytes`` or more, the one with the
    greatest ``rank`` (then record id) keeps its payload and the others become ``revisit``
    records that refer to it.  ``rank`` is an expression over the columns of ``read_arc``; a null
    ranks lowest.  Dates that aren't 14 digits become the epoch, as WARC requires a date.
    """
    is_http = F.col("http_head") != ""
    kept = (read_arc(spark, arc_path, payload=False).filter(is_http & (F.col("payload_bytes") >= least_bytes))
            .groupBy(F.col("payload_digest").alias("_digest"))
            .agg(F.max(F.struct(rank.alias("rank"), "record_id")).alias("_kept"), F.count("*").alias("_copies"))
            .filter("_copies > 1").select("_digest", F.col("_kept.record_id").alias("_kept")))
    records = read_arc(spark, arc_path).join(kept, F.col("payload_digest") == F.col("_digest"), "left")
    revisit = is_http & F.col("_kept").isNotNull() & (F.col("_kept") != F.col("record_id"))
    block = F.concat(F.encode("http_head", "UTF-8"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    date = F.coalesce(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), F.timestamp_seconds(F.lit(0)))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def optional(present: Column, name: str, value: Column) -> Column:
        return F.when(present, line(name, value)).otherwise(F.lit(""))

    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        optional(revisit, "WARC-Profile",
                 F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        optional(revisit, "WARC-Refers-To", F.concat(F.lit("<"), "_kept", F.lit(">"))),
        optional(F.col("truncated"), "WARC-Truncated", F.lit("unspecified")),
        line("Content-Type", F.when(is_http, F.lit("application/http; msgtype=response"))
             .otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length("_block").cast("string")), F.lit("\r\n"))
    (records.withColumn("_block", block).select(F.concat(F.encode(head, "UTF-8"), "_block").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))


def stored_payloads(spark: SparkSession, warc_path: str, name: Column) -> DataFrame:
    """``name, payload_bytes, payload_digest, record_type, refers_to`` for every record of a folder of WARC files.

    ``name`` is an expression over the columns of ``read_warc`` that tells records apart.  Of a revisit,
    ``refers_to`` is the name of the record that holds its payload.
    """
    records = read_warc(spark, warc_path, payload=False).withColumn("name", name)
    kept = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("name").alias("_kept"))
    revisits = records.filter("refers_to is not null").join(kept, "refers_to", "left")
    columns = ["name", "payload_bytes", "payload_digest", "record_type"]
    return revisits.select(*columns, F.col("_kept").alias("refers_to")).union(
        records.filter("refers_to is null").select(*columns, F.lit(None).alias("refers_to")))
