"""WARC archives of web pages with a two-level capture index.

Pages are written as gzip-compressed WARC records, one archive per task.  A
payload that occurs more than once is stored once; the other captures are
revisit records that point to it.  Captures are then sorted by their URL with
the host reversed (``com,example,www)/path``), cut into compressed index blocks,
and a sparse directory keeps the first key and the place of every block.

Finding a URL takes a binary search in the directory, one ranged read of a
block and one ranged read per record; no archive is read whole.  The records found
are dealt over tasks by their place in the archives, so a URL with very many captures
is read by many tasks.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from quayside.llm.scratch import Scratch
from quayside.session import fresh_folder

#: Captures per compressed index block.
BLOCK_CAPTURES = 2000
#: About so many compressed bytes of records are read by one task.
READ_BYTES = 16 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def reversed_host_key(url: str | None) -> str:
    """``https://www.example.com/a?b#c`` becomes ``com,example,www)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL: sorted by its own text
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


@F.pandas_udf(StringType())
def _url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(reversed_host_key)


def _record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP head, which tells the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {json.dumps(url)[1:-1]}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _parse(record: bytes) -> tuple:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields[name] != "<urn:page:>" else None
    size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (size != len(payload) or digest != _digest(payload)):
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return (page("WARC-Record-ID"), json.loads(f'"{fields["WARC-Target-URI"]}"'), fields["WARC-Type"],
            None if response else page("WARC-Refers-To"), size, digest, payload if response else None)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, target: str, revisit_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as archives and their capture index below ``target``.

    Of pages with one payload of at least ``revisit_bytes``, that with the
    largest page_id holds it.  A null html is an empty payload and a null URL an
    empty one.  A page without page_id is stored, too, but none refers to it.
    Rows that repeat a page_id and its payload all become responses.  An empty
    table writes an empty index.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    stored = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(f"{target}/archives")
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0  # a task that runs again writes another file
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page_id, url, html, keeper in zip(batch["page_id"], batch["url"], batch["html"], batch["keeper"]):
                    data = html.encode("utf-8")
                    other = None if keeper == page_id else keeper
                    record = _record(page_id, url, data, _digest(data), other)
                    out.write(record)
                    found.append((reversed_host_key(url), page_id, name, at, len(record)))
                    at += len(record)
                yield pd.DataFrame(found, columns=["key", "page_id", "file", "at", "size"])

    # Identifiers travel as text, since pandas turns numbers beside nulls into floats; a missing one is empty.
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    captures = rows.join(stored, "digest", "left").select(name.alias("page_id"), "url", "html", F.col("keeper").cast("string").alias("keeper")).mapInPandas(
        write, "key string, page_id string, file string, at long, size long")
    # Only what committed tasks report is indexed; archives of lost tasks are never looked at.
    captures.write.parquet(f"{target}/captures")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(f"{target}/index")
        name, at, left = f"{uuid.uuid4().hex}.gz", 0, []
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            def blocks(lines: list) -> Iterator[tuple]:
                nonlocal at
                for first in range(0, len(lines), BLOCK_CAPTURES):
                    block = gzip.compress(json.dumps(lines[first:first + BLOCK_CAPTURES]).encode(), 6, mtime=0)
                    out.write(block)
                    yield lines[first][0], name, at, len(block)
                    at += len(block)
            for batch in batches:
                left += batch.values.tolist()
                full = len(left) // BLOCK_CAPTURES * BLOCK_CAPTURES
                yield pd.DataFrame(blocks(left[:full]), columns=["first_key", "file", "at", "size"])
                left = left[full:]
            yield pd.DataFrame(blocks(left), columns=["first_key", "file", "at", "size"])

    (pages.sparkSession.read.parquet(f"{target}/captures").repartitionByRange("key", "page_id")
     .sortWithinPartitions("key", "page_id")
     .mapInPandas(pack, "first_key string, file string, at long, size long").write.parquet(f"{target}/directory"))


def _reader(system: fs.FileSystem, folder: str):
    """A function that reads a range of a file below ``folder`` and keeps the last file open."""
    held: list = [None, None]

    def read(name: str, at: int, size: int) -> bytes:
        if held[0] != name:
            held[:] = name, system.open_input_file(f"{folder}/{name}")
        return held[1].read_at(size, at)
    return read


def locate_captures(urls: DataFrame, target: str) -> DataFrame:
    """Where the records of the given URLs lie: file, at and size."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(target)
        directory = parquet.read_table(f"{path}/directory", filesystem=system).to_pandas().sort_values(["first_key", "file", "at"])
        firsts, places = directory["first_key"].tolist(), directory[["file", "at", "size"]].values.tolist()
        read, block, captures = _reader(system, f"{path}/index"), -1, []
        for batch in batches:
            found = []
            for key in batch["key"]:
                # The key's first capture may be in the block before the first that starts with it.
                at = max(0, bisect.bisect_left(firsts, key) - 1)
                while at < len(firsts) and firsts[at] <= key:
                    if at != block:  # keys come sorted, so each block is read once
                        block, captures = at, json.loads(gzip.decompress(read(*places[at])))
                    start = bisect.bisect_left(captures, [key])
                    end = bisect.bisect_right(captures, key, lo=start, key=lambda line: line[0])
                    found += [line[2:] for line in captures[start:end]]
                    if len(found) >= BLOCK_CAPTURES:
                        yield pd.DataFrame(found, columns=["file", "at", "size"])
                        found = []
                    at += 1
            yield pd.DataFrame(found, columns=["file", "at", "size"])

    return urls.select(_url_keys("url").alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        locate, "file string, at long, size long")


def find_captures(urls: DataFrame, target: str) -> DataFrame:
    """The captures of the given URLs (column url): one row per record, with its payload.

    A URL stands for all that share its reversed-host key (scheme, port and
    fragment don't count).  URLs without capture give no row, repeated ones no
    second row, and a null URL finds pages without URL.
    """
    names = [column.split()[0] for column in RECORD.split(", ")]

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(target)
        read = _reader(system, f"{path}/archives")
        for batch in batches:
            for first in range(0, len(batch), 500):
                found = [_parse(read(*place)) for place in batch[first:first + 500].itertuples(index=False)]
                yield pd.DataFrame(found, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    places = Scratch(urls.sparkSession, "captures-found").store(locate_captures(urls, target), "places")
    tasks = 1 + (places.agg(F.sum("size")).first()[0] or 0) // READ_BYTES
    return places.repartitionByRange(tasks, "file", "at").sortWithinPartitions("file", "at").mapInPandas(load, RECORD)


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look every one up again: its record type, digest and size."""
    target = fresh_folder(spark, "web-archive")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages, target)
    return find_captures(pages, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
