"""Write pages as WARC archives with an index, and read selected records back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanframe.llm.scratch import materialize, shared_folder

INDEX = "file string, offset long, length long, url string, digest string, page_id long"


def _record(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    body = "\r\n".join(http).encode() + b"\r\n\r\n" + (b"" if revisit else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}", f"Page-Id: {page_id or ''}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page: {refers_to}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write one gzip member per page (page_id, url, html) below `folder` and return the index.

    Of equal payloads of at least `least_bytes`, the smallest page_id keeps the
    payload and the others refer to it; further rows of that page keep theirs,
    and so do rows without page_id. Every row gives one record. A null payload or
    url counts as empty. A repeated task writes another file, which the index
    then doesn't name.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")).filter(F.col("size") >= least_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    revisits = digests.join(first, "digest").filter("page_id > first").select("page_id", "digest", F.col("first").cast("string").alias("refers_to")).distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(name, compression=None) as out:
            for frame in frames:
                rows = []
                for page_id, url, html, refers_to in frame.itertuples(index=False):
                    data = (html or "").encode()
                    digest = hashlib.sha256(data).hexdigest()
                    record = _record(page_id, url or "", data, digest, refers_to, date)
                    out.write(record)
                    rows.append((name, offset, len(record), url, digest, page_id))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest", "page_id"])

    joined = pages.withColumn("digest", F.sha2(payload, 256)).join(revisits, ["page_id", "digest"], "left")
    # Ids travel as text: beside nulls, pandas would round large numbers.
    rows = joined.select(F.col("page_id").cast("string").alias("page_id"), "url", F.col("html").cast("string").alias("html"), "refers_to")
    return materialize(rows.mapInPandas(write, INDEX.replace("page_id long", "page_id string")).withColumn("page_id", F.col("page_id").cast("long")))


def read_archives(index: DataFrame, folder: str, gap: int = 65536, most: int = 8_000_000) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of the indexed records.

    Records are sorted by place, and those less than `gap` bytes apart are read
    together, up to `most` bytes. A payload that fails its digest stops the job.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            ends = frame["offset"] + frame["length"]
            apart = (frame["file"] != frame["file"].shift()) | (frame["offset"] - ends.shift() > gap)
            group = (apart.cumsum() * 1_000_000 + frame["length"].cumsum() // most)
            for _, part in frame.groupby(group, sort=False):
                low = int(part["offset"].iloc[0])
                with system.open_input_file(part["file"].iloc[0]) as source:
                    data = source.read_at(int(part["offset"].iloc[-1] + part["length"].iloc[-1]) - low, low)
                rows = []
                for page_id, offset, length, digest in part[["page_id", "offset", "length", "digest"]].itertuples(index=False):
                    head, _, rest = gzip.decompress(data[offset - low:offset - low + length]).partition(b"\r\n\r\n")
                    fields = _fields(head)
                    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"page {page_id} is damaged")
                    rows.append((page_id, kind, fields.get("Refers-To-Page"), int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"][7:], body))
                yield pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    placed = index.withColumn("page_id", F.col("page_id").cast("string")).repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    records = placed.mapInPandas(read, "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    return records.withColumn("page_id", F.col("page_id").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report each record as read back."""
    base = shared_folder(spark)
    target = f"{base if '://' in base or base.startswith('file:') else 'file://' + base}/{uuid.uuid4().hex}"
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
