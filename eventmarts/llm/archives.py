"""Deduplicated web archives in the WARC format, with revisit records for repeated payloads.

Headers are shuffled by payload digest to find the original response of each
repeated payload. Every other record of that payload joins its original and is
written as a revisit: fresh headers that name the original, and no payload.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import stored
from eventmarts.llm.files import one_task_each, open_file, open_part
from eventmarts.storage import new_run_folder, read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids of pages begin with this; the page id follows.
PAGE = "urn:page:"


def resolve_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide which records are written as revisits of another one.

    `records` has record_id (an integer), uri and payload (binary); null payloads
    are empty. Of records with equal payloads of at least `least_bytes` bytes the
    one with the largest record_id is the original; the others get its id in
    refers_to. Rows that repeat this record_id are originals too, and rows
    without a record_id revisit an original if there is one. Returns record_id,
    uri, payload, digest (hexadecimal SHA-1) and refers_to.
    """
    payload = F.coalesce("payload", F.lit(b""))
    headed = records.select("record_id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    originals = stored(
        headed.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("record_id").alias("_original"), F.count("*").alias("_copies")).where("_copies > 1")
        .drop("_copies"), "originals")
    first = F.when(F.col("record_id") == F.col("_original"), None).otherwise(F.col("_original"))
    return headed.join(originals, F.col("digest") == F.col("_digest"), "left").select(
        "record_id", "uri", "payload", "digest", first.alias("refers_to"))


def _headers(pairs: list[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs).encode("utf-8") + b"\r\n"


def warc_record(record_id, uri: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed record: a response, or a revisit if `refers_to` names another record."""
    response = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"),
                                                  ("Content-Length", str(len(payload)))])
    block = response if refers_to is not None else response + payload
    pairs = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{'' if record_id is None else record_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", "".join((uri or "urn:unknown").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        pairs += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    return gzip.compress(b"WARC/1.1\r\n" + _headers(pairs) + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(resolved: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write resolved records as WARC files, one for each task: path, n_records. `date` is the records' WARC-Date."""

    def write(batches):
        stream, path = open_part(folder, ".warc.gz")
        n = 0
        with stream:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "digest", "refers_to"))):
                    stream.write(warc_record(*(x.as_py() for x in row), date))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    files = resolved.mapInArrow(write, "path string, n_records long").where("n_records > 0").collect()
    return one_task_each(resolved.sparkSession, [tuple(f) for f in files], "path string, n_records long")


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, read as a stream."""
    with open_file(path) as raw, gzip.open(raw) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record does not begin with its version")
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))
            file.read(4)


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def read_archives(files: DataFrame) -> DataFrame:
    """What archives hold: record_id, uri, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the full payload. For a response they are taken
    from the payload itself, which must match its header; for a revisit from the
    record's headers.
    """

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for headers, block in read_records(path):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["warc-payload-digest"].removeprefix("sha1:")
                    size = int(head.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                    if headers["warc-type"] == "response":
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if digest != stated:
                            raise ValueError(f"{path}: the payload of {headers['warc-record-id']} is damaged")
                    rows.append((_page(headers["warc-record-id"]), headers["warc-target-uri"], size, stated,
                                 headers["warc-type"], _page(headers.get("warc-refers-to"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["record_id", "uri", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return files.mapInArrow(read, "record_id long, uri string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of crawled pages: their page_id, url and HTML in UTF-8."""
    return pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").alias("uri"),
                        F.col("html").cast("binary").alias("payload"))


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives and read these back, one row for each page."""
    resolved = resolve_revisits(page_records(read_table(spark, tables_dir, "pages")))
    files = write_archives(resolved, new_run_folder(spark, "corpus/archives"))
    return read_archives(files).withColumnRenamed("record_id", "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")
