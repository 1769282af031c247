"""Writing pages to WARC files and merging their captures into one ordered index.

``write_archives`` writes one record per page through Spark's text writer: the
record separator of the format serves as the line separator, so the files are
plain WARC 1.1. Pages with equal payloads are written once in full, as the
``response`` with the largest page id; the others become ``revisit`` records that
refer to it. A revisit's HTTP header still states the length of the full payload.

``read_captures`` parses the files back. Each file gives one run of captures,
sorted by URL key (host labels reversed, then the path) and capture time.
``merge_runs`` deals the runs out by key range and merges the pieces of each
range with a loser tree, so the index is in order from the first range to the
last while each task holds only its own range.

A null page counts as empty. Null URLs are written without a target and come
first in the index. Rows with a null page id are written too; they cannot be
referred to. Repeated rows of the page that is written in full are all written
in full. An empty table gives an empty archive and index.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilescope.operators.sizes import measured

SEPARATOR = "\r\n\r\n"
#: Payloads that one archive holds. Only a single larger page makes a larger archive.
ARCHIVE_BYTES = 1 << 26
#: Pages are written by size, up to each of these numbers of bytes, so that a number of records bounds an archive.
PAGE_BYTES = [1 << 14, 1 << 17, 1 << 20, 1 << 23]
#: Captures that one merging task should hold.
RANGE_ROWS = 200_000
CAPTURE = ("page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, offset long, run long")


def _base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, twenty bits at a time."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _full_copies(pages: DataFrame) -> DataFrame:
    """(digest, keeper) of every payload that occurs more than once."""
    return (pages.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
            .where("n > 1 and keeper is not null").select("digest", "keeper"))


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files into the new folder ``path``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", _base32_sha1(F.col("html")))
    copies = measured(_full_copies(pages.select("page_id", "digest")))
    revisit = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(SEPARATOR))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    target = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    lines = F.array_compact(F.array(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("keeper").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))))
    size = sum((F.octet_length("html") > limit).cast("int") for limit in PAGE_BYTES)
    sizes = sorted(r[0] for r in pages.select(size).distinct().collect()) or [0]
    for i, found in enumerate(sizes):
        records = max(1, ARCHIVE_BYTES // PAGE_BYTES[found]) if found < len(PAGE_BYTES) else 1
        (pages.where(size == found).join(copies, "digest", "left").withColumn("block", block)
         .select(F.concat(F.array_join(lines, "\r\n"), F.lit(SEPARATOR), "block").alias("value"))
         .write.mode("append" if i else "error").option("lineSep", SEPARATOR)
         .option("maxRecordsPerFile", records).text(path))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


_PAGE = re.compile(r"<urn:page:(-?\d+)>")


def _records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bytes]]:
    """Offset, headers, HTTP header and payload of each record of one file."""
    at, mark = 0, SEPARATOR.encode()
    while at < len(data):
        start = data.index(mark, at) + len(mark)
        lines = data[at:start].decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        end = start + int(headers["Content-Length"])
        body = data.index(mark, start, end) + len(mark)
        yield at, headers, data[start:body], data[body:end]
        at = end + len(mark)


def _page_number(value: str | None) -> int | None:
    found = _PAGE.fullmatch(value or "")
    return int(found[1]) if found else None


def _run_of(name: str, data: bytes) -> list[tuple]:
    """The captures of one archive file in index order."""
    rows = []
    for offset, headers, http, payload in _records(data):
        full = headers["WARC-Type"] == "response"
        size = len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = (base64.b32encode(hashlib.sha1(payload).digest()).decode() if full
                  else headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        url = headers.get("WARC-Target-URI")
        rows.append((_page_number(headers["WARC-Record-ID"]), url, url_key(url) if url else "", headers["WARC-Date"],
                     headers["WARC-Type"], _page_number(headers.get("WARC-Refers-To")), size, digest, name, offset,
                     int.from_bytes(hashlib.sha1(name.encode()).digest()[:7], "big")))
    return sorted(rows, key=_index_order)


def _index_order(row: tuple) -> tuple:
    return row[2], row[3], row[0] is not None, row[0] or 0


_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in map(str.split, CAPTURE.split(", "))])


def _as_batches(rows: list[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), size):
        columns = zip(*rows[i:i + size], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)],
                                         schema=_ARROW)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: one sorted run for each archive file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                yield from _as_batches(_run_of(name.as_py().rpartition("/")[2], content.as_py()))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def loser_tree_merge(runs: list[list[tuple]], key=_index_order) -> Iterator[tuple]:
    """Merges sorted runs. Each inner node of the tree keeps the run that lost
    there, so replacing the winner takes one comparison per level."""
    width = len(runs)
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]
    keys = [(row is None, key(row) if row is not None else (), i) for i, row in enumerate(current)]
    losers = [-1] * max(1, width)

    def play(leaf: int) -> None:
        winner, node = leaf, (leaf + width) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = winner
                return
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for leaf in range(width):
        play(leaf)
    while width and current[losers[0]] is not None:
        best = losers[0]
        yield current[best]
        current[best] = row = next(heads[best], None)
        keys[best] = (row is None, key(row) if row is not None else (), best)
        play(best)


def merge_runs(captures: DataFrame, ranges: int) -> DataFrame:
    """Sorted runs of captures to one index ordered by URL key, time and page id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                runs.setdefault(row[-1], []).append(row)
        merged, size = [], 10_000
        for row in loser_tree_merge(list(runs.values())):
            merged.append(row)
            if len(merged) == size:
                yield from _as_batches(merged)
                merged = []
        yield from _as_batches(merged)

    order = ["url_key", "captured_at", "page_id"]
    return (captures.repartitionByRange(ranges, *order).sortWithinPartitions("run", *order)
            .mapInArrow(run, CAPTURE).drop("run"))


def capture_histories(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` to archives under ``path`` and returns their merged index."""
    write_archives(pages, path, captured_at)
    rows = pages.count()
    return merge_runs(read_captures(pages.sparkSession, path), max(1, -(-rows // RANGE_ROWS)))
